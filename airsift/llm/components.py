"""Connected components of a graph given as links, by repeated star contraction.

Nothing is gathered on the driver but one count and one checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.session import ensure_checkpoint_dir


def components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest id reachable from every linked id, as (id, component_id); ``links`` has long columns a and b.

    Each round first hangs every larger neighbour of a node on the node's smallest neighbour, then every smaller
    one, until all links point straight at a component's smallest id. Rounds grow with the logarithm of the longest
    chain. Ids linked only with themselves are left out; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = links.where("a != b").select(a.alias("a"), b.alias("b")).distinct().checkpoint()
    state = None
    for _ in range(max_rounds):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = small.where("a != b").distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(edges.select("b", "b").distinct())
    raise RuntimeError(f"links were not contracted in {max_rounds} rounds")
