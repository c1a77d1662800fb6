"""Matching misspelt site names with the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions.text import strip_outer_space

# Edits up to which a name is taken for a misspelt registry name.
MAX_DISTANCE = 2


def match_names(cities: DataFrame, sites: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each distinct ``city`` that is no registry name, with its nearest registry name.

    ``distance`` is the smallest number of characters to insert, delete or replace, without regard to letter case and
    outer white space. ``matched_city`` is null if that is more than ``max_distance`` or several names are as near.
    The registry, which one poll asks as a whole, is compared as one array, once per distinct name.
    """
    plain = lambda c: F.lower(strip_outer_space(c))
    known = sites.select("city", plain(F.col("city")).alias("plain")).collect()
    names = F.array(*[F.struct(F.lit(r["city"]).alias("city"), F.lit(r["plain"]).alias("plain")) for r in known])
    unknown = cities.select("city").filter(F.col("city").isNotNull()).distinct().join(sites.select("city"), "city", "left_anti")
    if not known:
        return unknown.select("city", F.lit(None).cast("string").alias("matched_city"), F.lit(None).cast("int").alias("distance"))
    unknown = unknown.withColumn("_plain", plain(F.col("city")))
    distances = F.transform(names, lambda s: F.struct(F.levenshtein(F.col("_plain"), s["plain"]).alias("distance"), s["city"].alias("city")))
    near = unknown.withColumn("_all", distances).withColumn("distance", F.array_min("_all")["distance"])
    nearest = F.filter("_all", lambda s: s["distance"] == F.col("distance"))
    only = (F.col("distance") <= max_distance) & (F.size(nearest) == 1)
    return near.select("city", F.when(only, F.get(nearest, 0)["city"]).alias("matched_city"), "distance")


def misspelt_readings(readings: DataFrame, matches: DataFrame) -> DataFrame:
    """The readings under names of ``matches``, from :func:`match_names`: id, city, matched_city and distance."""
    return readings.select("id", "city").join(matches, "city").select("id", "city", "matched_city", "distance")


def with_matched_names(readings: DataFrame, matches: DataFrame) -> DataFrame:
    """``readings`` with matched names in place of misspelt ones; all else is unchanged."""
    found = matches.filter(F.col("matched_city").isNotNull()).select("city", "matched_city")
    city = F.coalesce("matched_city", "city").alias("city")
    return readings.join(found, "city", "left").select(*[city if c == "city" else c for c in readings.columns])
