"""Readings far out of line with the same site's readings around them.

A fixed limit lets through what is odd for one site but normal for another. Here each reading is held against the median
of its surroundings, and its distance against the median distance there, so that single spikes move neither.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift import settings
from airsift.functions.times import micros_between
from airsift.functions.values import is_finite

# Values are compared as whole millionths, which doubles hold exactly.
_UNITS = 10.0**settings.MEAN_INPUT_SCALE
_DAY = 86_400_000_000
# Readings are judged in blocks of so many times the reach of their surroundings; readings near an edge go to both blocks.
BLOCK = 4


def _middle(values: np.ndarray, counts: np.ndarray) -> float:
    """The sum of the two middle ones of rising ``values`` that occur ``counts`` times; of an odd number, twice the middle one."""
    upto = np.cumsum(counts)
    low, high = np.searchsorted(upto, [(upto[-1] - 1) // 2, upto[-1] // 2], side="right")
    return values[low] + values[high]


def out_of_line(at: np.ndarray, units: np.ndarray, n: np.ndarray, own: np.ndarray, reach: int, factor: float, least: int) -> Iterator[tuple]:
    """Of one site's values sorted by time ``at``, those marked ``own`` that lie too far from the median around them.

    ``units`` are the values in millionths and ``n`` how often each occurs at its time. Readings of one time share their
    surroundings; from one time to the next, only the values that enter or leave are counted anew.
    """
    values, place = np.unique(units, return_inverse=True)
    counts = np.zeros(len(values), np.int64)
    times, first = np.unique(at[own], return_index=True)
    ours = np.flatnonzero(own)
    ends = np.append(first[1:], len(ours))
    begins, stops = np.searchsorted(at, times - reach, "left"), np.searchsorted(at, times + reach, "right")
    low = high = 0
    for begin, stop, a, b in zip(begins, stops, first, ends):
        np.add.at(counts, place[high:stop], n[high:stop])
        np.subtract.at(counts, place[low:begin], n[low:begin])
        low, high = begin, stop
        present = np.flatnonzero(counts)
        around, often = values[present], counts[present]
        readings = int(often.sum())
        if readings < least:
            continue
        median = _middle(around, often)  # doubled
        distances = np.abs(2 * around - median)
        order = np.argsort(distances, kind="stable")
        spread = _middle(distances[order], often[order])  # four times the spread
        for i in ours[a:b]:
            if 2 * abs(2 * units[i] - median) > factor * spread:
                yield at[i], units[i], median / 2 / _UNITS, spread / 4 / _UNITS, readings


def suspect_readings(readings: DataFrame, days: int = 7, factor: float = 5.0, min_readings: int = 10) -> DataFrame:
    """Valid readings that differ from the median around them by more than ``factor`` times the spread there.

    The surroundings are all valid readings of the same city at most ``days`` before or after, the reading itself and
    repeated rows included; the spread is the median distance from their median. Readings with fewer than ``min_readings``
    around them are not judged. Rows that are missing, outliers, without a time or not finite take no part.

    Equal values of one city and time are counted first, so what a task holds (one city for six times ``days``) grows
    with the distinct values and times there, not with repeated rows, and a busy city is spread over many tasks.
    """
    valid = readings.where((F.col("is_missing") == 0) & (F.col("is_outlier") == 0) & F.col("reading_time").isNotNull() & is_finite(F.col("pm2_5")))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    keyed = valid.select("id", "city", "reading_time", "pm2_5", micros_between(epoch, F.col("reading_time")).alias("_at"), _units("pm2_5").alias("_units"))
    counted = keyed.groupBy("city", "_at", "_units").agg(F.count("*").alias("n"))
    reach, length = days * _DAY, BLOCK * days * _DAY
    first, last = (F.floor((F.col("_at") + F.lit(step)) / F.lit(length)) for step in (-reach, reach))
    dealt = counted.withColumn("block", F.explode(F.sequence(first, last)))

    def judge(key: tuple, group: pa.Table) -> pa.Table:
        at, units, n = (group[name].to_numpy() for name in ("_at", "_units", "n"))
        order = np.argsort(at, kind="stable")
        at = at[order]
        own = at // length == key[1].as_py()
        found = list(out_of_line(at, units[order], n[order], own, reach, factor, min_readings)) if own.any() else []
        columns = [[key[0].as_py()] * len(found), *(list(zip(*found)) or [()] * 5)]
        types = [pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["city", "_at", "_units", "local_median", "spread", "readings"])

    schema = "city string, _at long, _units double, local_median double, spread double, readings long"
    suspects = dealt.groupBy("city", "block").applyInArrow(judge, schema).withColumnRenamed("city", "_city")
    same = F.col("city").eqNullSafe(F.col("_city"))
    joined = keyed.join(suspects, [same, keyed["_at"] == suspects["_at"], keyed["_units"] == suspects["_units"]])
    return joined.select("id", "city", "reading_time", "pm2_5", "local_median", "spread", "readings")


def _units(column: str) -> Column:
    return F.rint(F.col(column) * F.lit(_UNITS)) + F.lit(0.0)
