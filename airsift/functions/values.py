"""Measured-value coercion and quality flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airsift import settings
from airsift.functions.text import strip_outer_space

# A plain decimal literal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Infinity spelled out, any letter case, optional sign.
INFINITY_WORD = r"^(?i)[+-]?(inf|infinity)$"


def parse_number(c: Column) -> Column:
    """The number written in ``c``, or null when the text is not a decimal literal.

    A bare ``try_cast`` would accept ``NaN``, ``12d`` and ``1f``; NaN compares above every
    number in Spark and would turn a missing value into an outlier, so only literal forms and
    the word infinity are cast.
    """
    text = strip_outer_space(c)
    return F.when(text.rlike(DECIMAL_LITERAL) | text.rlike(INFINITY_WORD), text.try_cast("double"))


def non_negative(v: Column) -> Column:
    """Null for values below zero; zero itself is a valid reading."""
    return F.when(v >= 0, v)


def coerce_pm25(c: Column) -> Column:
    """Text or number to a usable PM2.5 value: non-numeric and negative values become null."""
    if_text = parse_number(c.cast("string"))
    return non_negative(if_text)


def is_missing(v: Column) -> Column:
    return v.isNull()


def is_outlier(v: Column, limit: float = settings.OUTLIER_THRESHOLD) -> Column:
    """Above the plausibility limit; false, never null, when the value is missing."""
    return F.coalesce(v > F.lit(limit), F.lit(False))


def is_finite(v: Column) -> Column:
    """Neither missing, NaN nor infinite."""
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
