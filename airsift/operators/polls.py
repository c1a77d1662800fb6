"""Per-poll views of the registry: which sites failed, how many succeeded, outage stretches.

A registry site fails a poll when it was not decided ``ok`` there, including when the poll has no
row for it at all. Absent (poll, site) pairs are found without pairing every poll with every
site: per site, the gaps between the polls it appears in (in poll order) are expanded into poll
positions, so the work is proportional to the absences, not to polls × sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airsift.operators import feed

# Absence ranges are expanded in chunks so no single array grows with the number of polls.
_CHUNK = 4096


def _expand_ranges(ranges: DataFrame) -> DataFrame:
    """Rows (…, start, end) to one row per position in [start, end], in bounded chunks."""
    starts = ranges.withColumn("_chunk", F.explode(F.sequence("start", "end", F.lit(_CHUNK).cast("long"))))
    last = F.least(F.col("_chunk") + F.lit(_CHUNK - 1), F.col("end"))
    return starts.withColumn("poll_rank", F.explode(F.sequence("_chunk", last))).drop("_chunk", "start", "end")


def _range(start, end):
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _absent_pairs(present: DataFrame, registry: DataFrame, n_polls: int) -> DataFrame:
    """(city, site_order, poll_rank) for every registry site missing from a poll.

    ``present`` holds (city, site_order, poll_rank) for registry sites with rows in a poll. One
    window pass gives each present poll the gap after it (up to the next present poll, or to
    the last poll) and, for a site's first present poll, the gap before it.
    """
    by_site = Window.partitionBy("city").orderBy("poll_rank")
    rank = F.col("poll_rank")
    following = F.coalesce(F.lead("poll_rank").over(by_site), F.lit(n_polls + 1).cast("long"))
    first = F.lag("poll_rank").over(by_site).isNull()
    gaps = present.select(
        "city",
        "site_order",
        F.array(
            F.when(first, _range(F.lit(1), rank - 1)),
            _range(rank + 1, following - 1),
        ).alias("_gaps"),
    )
    ranges = gaps.select("city", "site_order", F.explode("_gaps").alias("_gap")).select(
        "city", "site_order", "_gap.start", "_gap.end"
    )
    never = registry.join(present.select("city").distinct(), "city", "left_anti").select(
        "city", "site_order", F.lit(1).cast("long").alias("start"), F.lit(n_polls).cast("long").alias("end")
    )
    ranges = ranges.unionByName(never).filter(F.col("start").isNotNull() & (F.col("start") <= F.col("end")))
    return _expand_ranges(ranges)


def failed_sites(responses: DataFrame, sites: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Every (poll, registry site) without a reading, and why.

    Columns: poll_id, city, site_order, reason (the resolved outcome, or ``absent``), poll_rank.
    Response rows for cities outside the registry are ignored.
    """
    if resolved is None:
        resolved = feed.resolved_table(responses)
    polls = feed.poll_order(responses)
    registry = sites.select("city", "site_order")
    present = resolved.join(registry, "city").join(polls.select("poll_id", "poll_rank"), "poll_id")
    not_ok = present.filter(F.col("outcome") != "ok").select(
        "poll_id", "city", "site_order", F.col("outcome").alias("reason"), "poll_rank"
    )
    n_polls = polls.agg(F.max("poll_rank")).first()[0] or 0
    absent = _absent_pairs(present.select("city", "site_order", "poll_rank"), registry, n_polls)
    absent = absent.join(polls.select("poll_id", "poll_rank"), "poll_rank").select(
        "poll_id", "city", "site_order", F.lit("absent").alias("reason"), "poll_rank"
    )
    return not_ok.unionByName(absent)


def fetch_summary(responses: DataFrame, sites: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Per poll: registry sites that succeeded and failed, failed names in registry order.

    The names list per poll is bounded by the registry size.
    """
    if resolved is None:
        resolved = feed.resolved_table(responses)
    registry = sites.select("city", "site_order")
    polls = responses.select("poll_id").distinct()
    succeeded = (
        resolved.filter(F.col("outcome") == "ok").join(registry, "city").groupBy("poll_id").agg(F.count(F.lit(1)).alias("succeeded"))
    )
    failed = failed_sites(responses, sites, resolved).groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("failed"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("site_order", "city"))), lambda s: s["city"]), ", "
        ).alias("failed_sites"),
    )
    return polls.join(succeeded, "poll_id", "left").join(failed, "poll_id", "left").select(
        "poll_id",
        F.coalesce(F.col("succeeded"), F.lit(0).cast("long")).alias("succeeded"),
        F.coalesce(F.col("failed"), F.lit(0).cast("long")).alias("failed"),
        "failed_sites",
    )


def site_outage_runs(responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive polls (in poll order) in which a site had no reading.

    Gaps-and-islands: within a site, failing polls whose rank minus their row number is equal are
    consecutive. The window holds one row per failed poll of one site.
    """
    failed = failed_sites(responses, sites)
    by_site = Window.partitionBy("city").orderBy("poll_rank")
    island = F.col("poll_rank") - F.row_number().over(by_site)
    runs = failed.withColumn("_island", island).groupBy("city", "_island").agg(
        F.min_by("poll_id", "poll_rank").alias("first_poll_id"),
        F.max_by("poll_id", "poll_rank").alias("last_poll_id"),
        F.count(F.lit(1)).alias("failed_polls"),
    )
    return runs.select("city", "first_poll_id", "last_poll_id", "failed_polls")
