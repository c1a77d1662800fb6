"""Timestamp parsing that does not depend on the session time zone.

Each accepted layout is matched by shape first and then built with ``try_make_timestamp_ntz``,
so impossible calendar values (31 February, hour 24) give null instead of an error, and a
daylight-saving gap in the session zone can never shift a wall-clock time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-first with seconds, one or two digits per field: 2026-07-03 04:00:00, 2026-7-3 4:0:0.
YEAR_FIRST = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"

# Day-first without seconds: 03/07/2026 04:00, 3/7/2026 4:00.
DAY_FIRST = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"

# The feed's hourly stamp: 2026-07-03T04:00.
FEED_HOUR = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def _make(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    # make_timestamp rolls second 60 into the next minute; a typed time must stay below 60.
    return F.when(
        second < 60,
        F.try_make_timestamp_ntz(
            year.cast("int"), month.cast("int"), day.cast("int"),
            hour.cast("int"), minute.cast("int"), second.cast("decimal(8,6)"),
        ),
    )


# Separators of both typed layouts; splitting on them gives the numeric fields in order.
_SEPARATORS = r"[-/ :]"
_YEAR_FIRST_KIND, _DAY_FIRST_KIND = 1, 2


def mixed_timestamp_parts(c: Column) -> tuple[Column, Column]:
    """The fields of a typed time and which layout it has (1 year-first, 2 day-first, else null)."""
    kind = F.when(c.rlike(YEAR_FIRST), F.lit(_YEAR_FIRST_KIND)).when(c.rlike(DAY_FIRST), F.lit(_DAY_FIRST_KIND))
    return F.split(c, _SEPARATORS), kind


def timestamp_from_parts(parts: Column, kind: Column) -> Column:
    """Build the time from :func:`mixed_timestamp_parts`; null for an unknown layout or date."""
    year_first = kind == _YEAR_FIRST_KIND
    year = F.when(year_first, parts[0]).otherwise(parts[2])
    day = F.when(year_first, parts[2]).otherwise(parts[0])
    second = F.when(year_first, parts[5]).otherwise(F.lit("0"))
    return F.when(kind.isNotNull(), _make(year, parts[1], day, parts[3], parts[4], second.cast("int")))


def parse_mixed_timestamp(c: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s``, else day-first ``d/M/yyyy H:m``, else null.

    Month-first text such as ``07/13/2026`` reads as day 7 of month 13 and so gives null, as do
    date-only text, a ``T`` separator and words such as ``unknown``. Over a large table prefer
    :func:`with_mixed_timestamp`, which splits each value once.
    """
    parts, kind = mixed_timestamp_parts(c)
    return timestamp_from_parts(parts, kind)


def with_mixed_timestamp(df, column: str):
    """Replace text ``column`` of ``df`` by its parsed time, splitting each value only once.

    The fields and layout are materialized as columns first, so the split is not repeated for
    every field inside the conditional expressions.
    """
    parts, kind = mixed_timestamp_parts(F.col(column))
    staged = df.withColumn("_time_parts", parts).withColumn("_time_kind", kind)
    parsed = timestamp_from_parts(F.col("_time_parts"), F.col("_time_kind"))
    return staged.withColumn(column, parsed).drop("_time_parts", "_time_kind")


def parse_feed_hour(c: Column) -> Column:
    """Parse the feed's ``yyyy-MM-ddTHH:mm`` hour stamp, else null."""
    p = F.split(c, r"[-T:]")
    return F.when(c.rlike(FEED_HOUR), _make(p[0], p[1], p[2], p[3], p[4], F.lit(0)))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one zone-less time to another, whatever clock changes the session's zone has."""
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def clock_hour(c: Column) -> Column:
    """The start of the clock hour of a zone-less time."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))
