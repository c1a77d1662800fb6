"""Exact means and percentages, rounded half up.

Averaging doubles and rounding the result disagrees with exact arithmetic whenever the true
mean sits on a rounding boundary (x.x5) and floating-point error pushes it either way. Here each
value is taken to six decimals as a decimal, the sum is exact, and the rounding is done in
integer arithmetic, so the result is the same on any engine and any partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airsift import settings

VALUE_DECIMAL = f"decimal(18,{settings.MEAN_INPUT_SCALE})"
_UNITS = 10 ** settings.MEAN_INPUT_SCALE


def exact_value(v: Column) -> Column:
    """The value as a six-decimal number; null when missing or beyond the decimal's range."""
    return v.try_cast(VALUE_DECIMAL)


def exact_sum(v: Column) -> Column:
    """Aggregate: exact sum of the six-decimal values (pair with :func:`exact_count`)."""
    return F.sum(exact_value(v))


def exact_count(v: Column) -> Column:
    """Aggregate: number of values that enter :func:`exact_sum`."""
    return F.count(exact_value(v))


def half_up_quotient(numerator: Column, denominator: Column, k: int = 1) -> Column:
    """numerator / (denominator * k) rounded half up to an integer, computed exactly.

    ``numerator`` must be integral. Half-way cases round away from zero, as SQL ``ROUND`` does;
    the result is null when ``denominator`` is not positive.
    """
    d = denominator.cast("decimal(38,0)") * F.lit(k)
    magnitude = F.abs(numerator.cast("decimal(38,0)"))
    top = magnitude * F.lit(2) + d
    bottom = d * F.lit(2)
    # Integer division: subtracting the remainder first makes the decimal division exact.
    q = (top - F.pmod(top, bottom)) / bottom
    return F.when(denominator > 0, F.signum(numerator).cast("long") * q.cast("long"))


def mean_tenths(total: Column, n: Column) -> Column:
    """Exact mean of a six-decimal sum over ``n`` values, in tenths, rounded half up."""
    micro_units = (total * F.lit(_UNITS)).cast("decimal(38,0)")
    return half_up_quotient(micro_units, n, _UNITS // 10)


def tenths_to_double(tenths: Column) -> Column:
    """An integer count of tenths as the nearest double, e.g. 583 -> 58.3."""
    return tenths.cast("double") / F.lit(10.0)


def rounded_mean(total: Column, n: Column) -> Column:
    """Mean to one decimal, half up; null when there are no values."""
    return tenths_to_double(mean_tenths(total, n))


def mean_rank_key(total: Column, n: Column) -> Column:
    """The unrounded mean as a high-precision decimal, for ranking and tie detection."""
    return F.when(n > 0, total / n.cast("decimal(20,0)"))


def percentage(count: Column, total: Column) -> Column:
    """100 * count / total, to one decimal, half up; null when ``total`` is zero."""
    return tenths_to_double(half_up_quotient(count.cast("decimal(38,0)") * F.lit(1000), total))
