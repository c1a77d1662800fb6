"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length one are laid on a grid over their leading principal dimensions, with cells as wide as the join
distance, and sorted by cell. Cut into intervals, the sequence is joined with itself: two intervals are compared
only if their bounds in those dimensions come within the distance, and a pair of intervals is halved as long as
that leaves out a part. What remains is compared in full, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.llm.common import order_buckets, read_table, small_side
from airsift.llm.components import components
from airsift.session import stage

MIN_COSINE = 0.9
DIMENSIONS = 6
INTERVAL = 8192
LEAF = 512
# Bounds are widened by this much, so that rounding never leaves out a pair.
SLACK = 1e-6


def is_sound(vector: Column) -> Column:
    """Whether a vector has a direction: not null, empty or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Sound rows of ``vectors`` with ``unit``, the vector scaled to length one, and ``same``, equal for equal units.

    Vectors that are not sound are left out.
    """
    v = F.col("embedding").cast("array<double>")
    sound = vectors.where(is_sound(v)).select("vec_id", v.alias("v"))
    # Divided by the largest component first, squares neither overflow nor vanish.
    peak = F.array_max(F.transform("v", F.abs))
    scaled = sound.withColumn("peak", peak).select("vec_id", F.transform("v", lambda x: x / F.col("peak")).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    units = scaled.withColumn("norm", norm).select("vec_id", F.transform("v", lambda x: x / F.col("norm") + 0.0).alias("unit"))
    return units.withColumn("same", F.struct(F.xxhash64("unit").alias("h"), F.xxhash64(F.lit(1), "unit").alias("g")))


def principal_axes(units: DataFrame, dimensions: int = DIMENSIONS) -> dict[int, np.ndarray]:
    """For each vector size, the directions of most spread over all vectors, from their summed products."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for batch in batches:
            for size, part in batch.groupby(batch["unit"].map(len)):
                x = np.hstack([np.stack(part["unit"]), np.ones((len(part), 1))])
                total[size] = total.get(size, 0) + x.T @ x
        for size, matrix in total.items():
            yield pd.DataFrame({"size": size, "i": range(size + 1), "j": [list(range(size + 1))] * (size + 1), "v": list(matrix)})

    parts = units.mapInPandas(sums, "size int, i int, j array<int>, v array<double>")
    cells = parts.select("size", "i", F.explode(F.arrays_zip("j", "v")).alias("c")).groupBy("size", "i", "c.j").agg(F.sum("c.v").alias("v")).toPandas()
    axes = {}
    for size, part in cells.groupby("size"):
        m = np.zeros((size + 1, size + 1))
        m[part["i"], part["j"]] = part["v"]
        mean = m[-1, :-1] / m[-1, -1]
        axes[size] = np.linalg.eigh(m[:-1, :-1] / m[-1, -1] - np.outer(mean, mean))[1][:, ::-1][:, :dimensions]
    return axes


class Tile:
    """Vectors of one interval with their ids, copies and places on the principal axes."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, units: np.ndarray, axes: np.ndarray):
        self.ids, self.copies, self.units, self.places = ids, copies, units, units @ axes

    def __len__(self) -> int:
        return len(self.ids)


def join_intervals(a: Tile, b: Tile, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between two intervals: how many each vector of ``a`` and of ``b`` has, and a label per connected group.

    ``a`` and ``b`` may be the same object; its pairs then count once. Only labels leave a dense group, not its pairs.
    """
    n, reach = len(a), math.sqrt(2 - 2 * min_cosine) + SLACK
    links_a, links_b = np.zeros(n, dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    labels = np.arange(n + (0 if a is b else len(b)))
    shift = 0 if a is b else n

    def near(i: int, j: int, k: int, m: int) -> bool:
        low_a, high_a = a.places[i:j].min(0), a.places[i:j].max(0)
        low_b, high_b = b.places[k:m].min(0), b.places[k:m].max(0)
        gap = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
        return float(gap @ gap) <= reach * reach

    todo = [(0, n, 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if i == j or k == m or (a is b and k < i) or not near(i, j, k, m):
            continue
        if max(j - i, m - k) > LEAF:
            p, q = (i + j) // 2, (k + m) // 2
            todo += [(i, p, k, q), (i, p, q, m), (p, j, k, q), (p, j, q, m)]
            continue
        x, y = np.nonzero(a.units[i:j] @ b.units[k:m].T >= min_cosine)
        x, y = x + i, y + k
        if a is b:
            x, y = x[x < y], y[x < y]
        if not len(x):
            continue
        links_a += np.bincount(x, b.copies[y], minlength=n).astype(np.int64)
        links_b += np.bincount(y, a.copies[x], minlength=len(b)).astype(np.int64)
        y = y + shift
        while (labels[x] != labels[y]).any():
            one, two = labels[x], labels[y]
            low = np.minimum(one, two)
            np.minimum.at(labels, one, low)
            np.minimum.at(labels, two, low)
            while (labels[labels] != labels).any():
                labels = labels[labels]
    return links_a, links_b, labels[:n], labels[shift:]


def grid_join(units: DataFrame, min_cosine: float = MIN_COSINE, dimensions: int = DIMENSIONS, interval: int = INTERVAL) -> DataFrame:
    """Joins between staged ``units``: rows (a, b, n), where a and b are connected and a has n links more.

    ``b`` is the smallest id of the group that a belongs to within one pair of intervals. The sum of n over a is the
    number of other vectors linked with a, each counted with its copies.
    """
    spark = units.sparkSession
    axes = principal_axes(units, dimensions)
    side = math.sqrt(2 - 2 * min_cosine)
    total = units.count()
    shared = spark.sparkContext.broadcast(axes)

    @F.pandas_udf("size int, key long, place array<double>")
    def cell(values: pd.Series) -> pd.DataFrame:
        rows = []
        for v in values:
            place = v @ shared.value[len(v)]
            # Cells are at most this many on each side of 0, as all places lie within -1 and 1.
            half, key = math.ceil(1 / side) + 1, 0
            for x in place:
                key = key * (2 * half + 1) + math.floor(x / side) + half
            rows.append((len(v), key, place))
        return pd.DataFrame(rows, columns=["size", "key", "place"])

    placed = stage(units.withColumn("_cell", cell("unit")).select("*", "_cell.*").drop("_cell"), "grid-order")
    n = max(1, math.ceil(total / interval))
    # Equal keys are told apart by id, so that no cell, however full, makes an interval of its own size.
    spread = F.col("key") * 4096 + F.pmod(F.xxhash64("rep"), F.lit(4096))
    keyed = placed.withColumn("_order", spread)
    keyed = stage(keyed.withColumn("part", order_buckets(keyed, "_order", n)), "grid-intervals")
    bounds = keyed.select("size", "part", F.posexplode("place").alias("d", "x")).groupBy("size", "part", "d").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    boxes = bounds.groupBy("size", "part").agg(F.sort_array(F.collect_list(F.struct("d", "lo", "hi"))).alias("box"))
    boxes = stage(boxes.withColumns({"lo": F.col("box")[0]["lo"], "hi": F.col("box")[0]["hi"]}), "grid-boxes")
    # Boxes meet in slabs of the first dimension; only the first slab that both touch makes a pair.
    width = max(side, 0.05)
    slabs = boxes.withColumn("first", F.floor((F.col("lo") - side - SLACK) / width)).withColumn("slab", F.explode(F.sequence("first", F.floor(F.col("hi") / width))))
    left, right = slabs.alias("l"), slabs.alias("r")
    gap = F.aggregate(
        F.zip_with("l.box", "r.box", lambda p, q: F.greatest(F.lit(0.0), p["lo"] - q["hi"], q["lo"] - p["hi"])), F.lit(0.0), lambda s, g: s + g * g
    )
    meet = (F.col("l.size") == F.col("r.size")) & (F.col("l.slab") == F.col("r.slab")) & (F.col("l.part") <= F.col("r.part"))
    pairs = left.join(right, meet & (F.col("l.slab") == F.greatest("l.first", "r.first")) & (gap <= (side + SLACK) ** 2))
    pairs = pairs.select(F.col("l.size").alias("size"), F.col("l.part").alias("i"), F.col("r.part").alias("j"))
    pairs = pairs.withColumn("pair", F.concat_ws("-", "size", "i", "j"))
    ends = pairs.select("size", F.col("i").alias("part"), "pair", F.lit(0).alias("end")).unionAll(
        pairs.where("i != j").select("size", F.col("j").alias("part"), "pair", F.lit(1).alias("end"))
    )
    dealt = keyed.select("size", "part", "rep", "copies", "unit").join(small_side(stage(ends, "grid-pairs")), ["size", "part"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rep")
        tiles = []
        for end in (0, 1):
            part = group[group["end"] == end]
            if len(part):
                units = np.stack(part["unit"])
                tile = Tile(part["rep"].to_numpy(), part["copies"].to_numpy(), units, shared.value[units.shape[1]])
                order = np.lexsort(np.floor(tile.places / side).T[::-1])
                tiles.append(Tile(tile.ids[order], tile.copies[order], units[order], shared.value[units.shape[1]]))
        a, b = tiles[0], tiles[-1]
        links_a, links_b, labels_a, labels_b = join_intervals(a, b, min_cosine)
        ids = a.ids if a is b else np.concatenate([a.ids, b.ids])
        links = links_a + links_b if a is b else np.concatenate([links_a, links_b])
        labels = labels_a if a is b else np.concatenate([labels_a, labels_b])
        low = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(low, labels, ids)
        found = pd.DataFrame({"a": ids, "b": low[labels], "n": links})
        return found[links > 0]

    return dealt.groupBy("pair").applyInPandas(compare, "a long, b long, n long")


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept.

    Equal vectors are joined once and counted as often as they occur: they are linked with each other and with all
    that any of them is linked with. Rows whose vector is not sound have no links and are their own component;
    so are rows with a null vec_id, which are never linked.
    """
    vectors = vectors.select("vec_id", "embedding")
    sound = stage(unit_vectors(vectors.where("vec_id IS NOT NULL")), "unit-vectors")
    units = stage(sound.groupBy("same").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.any_value("unit").alias("unit")), "distinct-vectors")
    found = stage(grid_join(units.drop("same"), min_cosine), "vector-links")
    groups = components(found.select("a", "b")).withColumnRenamed("id", "rep")
    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("links"))
    reps = units.drop("unit").join(links, "rep", "left").join(groups, "rep", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    reps = stage(reps.select("same", n_links.alias("n_links"), F.coalesce("component_id", "rep").alias("component_id")), "vector-groups")
    linked = sound.select("vec_id", "same").join(reps, "same").select("vec_id", "n_links", "component_id")
    left_out = F.col("vec_id").isNull() | ~is_sound(F.col("embedding").cast("array<double>"))
    alone = vectors.where(left_out).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
