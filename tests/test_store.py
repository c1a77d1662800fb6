"""Folder tables: atomic replace and append, adoption in place, idempotent versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airsift.sources import store

SCHEMA = "k long, v string"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def content(spark, root):
    return sorted(tuple(r) for r in store.read_table(spark, root, rows(spark, []).schema).collect())


def test_new_table_is_empty(spark, scratch):
    assert content(spark, scratch) == []
    assert store.latest_version(spark, scratch) is None


def test_replace_and_append(spark, scratch):
    assert store.commit(spark, scratch, rows(spark, [(1, "a")])) == 0
    assert store.commit(spark, scratch, rows(spark, [(2, "b")]), mode=store.APPEND) == 1
    assert content(spark, scratch) == [(1, "a"), (2, "b")]
    store.commit(spark, scratch, rows(spark, [(3, "c")]))
    assert content(spark, scratch) == [(3, "c")]
    assert [r.version for r in store.commit_log(spark, scratch)] == [0, 1, 2]


def test_failed_write_leaves_the_table_as_it_was(spark, scratch):
    store.commit(spark, scratch, rows(spark, [(1, "a")]))
    failing = rows(spark, [(2, "b")]).select("k", F.when(F.col("k") == 2, F.raise_error(F.lit("boom"))).alias("v"))
    with pytest.raises(Exception):
        store.commit(spark, scratch, failing)
    assert content(spark, scratch) == [(1, "a")]
    assert store.latest_version(spark, scratch) == 0


def test_explicit_versions_are_idempotent(spark, scratch):
    assert not store.has_version(spark, scratch, 7)
    store.commit(spark, scratch, rows(spark, [(1, "a")]), mode=store.APPEND, version=7, info={"max_seq": 9})
    assert store.has_version(spark, scratch, 7)
    assert store.commit_info(spark, scratch) == {"max_seq": 9}


def test_adopt_references_existing_data(spark, scratch, tmp_path):
    existing = str(tmp_path / "existing")
    rows(spark, [(1, "a")]).write.parquet(existing)
    store.adopt(spark, scratch, [existing])
    store.commit(spark, scratch, rows(spark, [(2, "b")]), mode=store.APPEND)
    assert content(spark, scratch) == [(1, "a"), (2, "b")]
    assert sorted(tuple(r) for r in spark.read.parquet(existing).collect()) == [(1, "a")]
    with pytest.raises(ValueError):
        store.adopt(spark, scratch, [existing])
