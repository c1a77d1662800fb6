"""Quality classifier: kernel ridge regression over document statistics, with calibrated scores.

Each text is summed up in a few statistics of its characters, words and lines. Random Fourier features
approximate a Gaussian kernel over them, so the fit is linear: every task sums its rows' part of the normal
equations, and Spark adds the parts. The driver solves a system whose size is the number of features, whatever
the number of documents. Scores are calibrated by isotonic regression on rows that their model did not see.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.llm.common import bound_batches, free_worker_cache, read_table, small_side
from airsift.session import stage

FEATURES = 256
RIDGE = 1e-3
FOLDS = 5
THRESHOLD = 0.3
# Calibration sums labels in this many steps of the raw score, from -0.5 to 1.5.
BINS = 1000

_SPACE, _ALNUM = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ALNUM[[i for i in range(256) if chr(i).isalnum()]] = True
_UPPER = np.array([chr(i).isupper() for i in range(256)])
_DIGIT = np.array([i in range(48, 58) for i in range(256)])
_MARKS = np.array([chr(i) in ".,;:'\"?-()" for i in range(256)])


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text, most of them shares from 0 to 1; zeros for a null or empty text."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, m = max(len(text), 1), max(len(words), 1)
    counts = np.bincount(np.frombuffer(text.encode("latin-1", "replace"), np.uint8), minlength=256)
    space, alnum, marks = counts[_SPACE].sum(), counts[_ALNUM].sum(), counts[_MARKS].sum()
    odd = counts[~(_SPACE | _ALNUM | _MARKS)]
    raw = text.encode("utf-8", "replace")
    again = sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log1p(len(text)) / 12,
        np.log1p(len(words)) / 10,
        min(alnum / m, 20) / 20,
        space / n,
        counts[_UPPER].sum() / n,
        counts[_DIGIT].sum() / n,
        marks / n,
        odd.sum() / n,
        odd.max() / n,
        min(1.0, odd.sum() / m),
        counts[ord(".")] / m,
        counts[ord("!")] / m,
        counts[ord("|")] / m,
        len(set(words)) / m,
        again / m,
        len(zlib.compress(raw, 1)) / (len(raw) + 20),
        len(set(lines)) / max(len(lines), 1),
        np.log1p(len(words) / max(len(lines), 1)) / 8,
        float(text[-1:].isalnum()),
        float(not words),
    ]


def statistics(text: str = "text") -> Column:
    """Column of each text's statistics."""

    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        free_worker_cache()
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return compute(text)


class QualityModel:
    """Scores statistics: Fourier features, linear weights and a rising calibration curve."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, features: int = FEATURES, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        # The kernel's width is the typical distance of two standardised rows.
        self.waves = rng.normal(size=(len(mean), features)) / np.sqrt(len(mean))
        self.phases = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.curve = (np.array([0.0]), np.array([0.5]))

    def features(self, rows: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(rows) - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.waves + self.phases)
        return np.hstack([waves, np.ones((len(x), 1))])

    def score(self, rows: pd.Series) -> np.ndarray:
        """Calibrated scores; a hundredth of the raw score orders texts on the same calibrated step."""
        raw = self.features(rows) @ self.weights
        return 0.99 * np.interp(raw, *self.curve) + 0.01 * np.clip((raw + 0.5) / 2, 0, 1)


def isotonic(x: np.ndarray, total: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising steps nearest to the means ``total / count`` at ``x``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for at, t, c in zip(x, total, count):
        pools.append([t, c, at, at])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            t, c, _, end = pools.pop()
            pools[-1] = [pools[-1][0] + t, pools[-1][1] + c, pools[-1][2], end]
    xs, ys = zip(*((at, t / c) for t, c, lo, hi in pools for at in (lo, hi)))
    return np.array(xs), np.array(ys)


def fit(rows: DataFrame, features: int = FEATURES, ridge: float = RIDGE) -> QualityModel:
    """Fit a model to staged ``rows``: ``stats``, ``label`` (0 or 1) and ``fold``, a small integer.

    Each fold is left out once, and its rows are scored by the model of the others for the calibration. With no
    rows the model gives 0.5 to every text.
    """
    values = rows.select(F.posexplode("stats").alias("i", "v")).groupBy("i").agg(F.avg("v"), F.stddev_pop("v")).collect()
    if not values:
        size = len(text_statistics(None))
        return QualityModel(np.zeros(size), np.ones(size), 1)
    _, mean, scale = map(np.array, zip(*sorted(values)))
    model = QualityModel(mean, np.maximum(scale, 1e-3), features)
    size = features + 2

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, part in batch.groupby("fold"):
                x = np.hstack([model.features(part["stats"]), part[["label"]].to_numpy(float)])
                parts[fold] = parts.get(fold, 0) + x.T @ x
        for fold, matrix in parts.items():
            yield pd.DataFrame({"fold": fold, "i": range(size), "row": list(matrix)})

    summed = rows.mapInPandas(sums, "fold int, i int, row array<double>").groupBy("fold", "i")
    found = summed.agg(vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row")).collect()
    folds = {fold: np.zeros((size, size)) for fold in {r["fold"] for r in found}}
    for r in found:
        folds[r["fold"]][r["i"]] = r["row"]
    whole = sum(folds.values())

    def solve(matrix: np.ndarray) -> np.ndarray:
        penalty = np.eye(size - 1) * (ridge * max(matrix[-2, -2], 1.0) / features)
        penalty[-1, -1] = 1e-9
        return np.linalg.solve(matrix[:-1, :-1] + penalty, matrix[:-1, -1])

    held = {fold: solve(whole - part if len(folds) > 1 else part) for fold, part in folds.items()}

    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, part in batch.groupby("fold"):
                raw = model.features(part["stats"]) @ held[fold]
                yield pd.DataFrame({"bin": np.clip((raw + 0.5) * BINS / 2, 0, BINS - 1).astype(int), "label": part["label"].to_numpy()})

    steps = rows.mapInPandas(bins, "bin int, label int").groupBy("bin").agg(F.sum("label"), F.count("label")).collect()
    at, total, count = map(np.array, zip(*sorted(steps)))
    model.weights, model.curve = solve(whole), isotonic((at + 0.5) * 2 / BINS - 0.5, total, count)
    return model


def fold_of(doc_id: str = "doc_id") -> Column:
    """A fixed fold from 0 to 4 per document; fold 0 is never learned from."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS)).cast("int")


def fit_to_labels(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to the labelled rows of ``stats`` (doc_id, stats) outside fold 0; null labels are left out."""
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("label"))
    rows = stats.join(known, "doc_id").select("stats", "label", fold_of().alias("fold")).where("fold != 0")
    return fit(stage(rows, "quality-rows"))


def with_score(df: DataFrame, model: QualityModel, stats: Column | str = "stats") -> DataFrame:
    """``df`` with ``score``, from 0 to 1: how likely a text of these statistics is of good quality."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(rows) if len(rows) else np.zeros(0))

    return df.withColumn("score", score(stats))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with the columns of ``docs``."""
    bound_batches(docs.sparkSession)
    known = small_side(labels.where("quality IS NOT NULL").select("doc_id").distinct())
    stats = stage(docs.select("doc_id", "text").join(known, "doc_id", "left_semi").select("doc_id", statistics().alias("stats")), "statistics")
    # Statistics and score are computed by one Python worker per task.
    scored = with_score(docs.select(F.struct(*docs.columns).alias("_row")), fit_to_labels(stats, labels), statistics("_row.text"))
    return scored.where(F.col("score") >= threshold).select("_row.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model learned from the labelled ones outside the held-out fold."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    stats = stage(docs.select("doc_id", statistics().alias("stats")), "statistics")
    scored = with_score(stats, fit_to_labels(stats, labels))
    return scored.select("doc_id", (fold_of() == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
