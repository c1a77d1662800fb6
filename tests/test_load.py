"""Building and changing the stored readings table: dense ids, validation, atomic commits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airsift import schemas
from airsift.operators import conform
from airsift.operators.ids import dense_ids, rank_in_order
from airsift.plans import load
from airsift.sources import store
from airsift.sources.tables import read_live_staged, read_raw_readings, read_readings, read_sites, table_path


def test_dense_ids_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), F.lit("x").alias("v"))
    for parts in (1, 3, 17):
        numbered = dense_ids(df.repartition(parts), ["k"], partitions=parts)
        rows = numbered.select("k", "id").collect()
        assert sorted(r.id for r in rows) == list(range(1, 5001))
        assert all(r.id == r.k + 1 for r in rows)


def test_load_twice_gives_the_same_table(spark, small_dir, scratch):
    args = (read_live_staged(spark, small_dir), read_raw_readings(spark, small_dir), read_sites(spark, small_dir))
    first = load.load_staged_job(spark, *args, scratch).collect()
    second = load.load_staged_job(spark, *args, scratch).collect()
    assert sorted(first) == sorted(second)
    ids = sorted(r.id for r in first)
    assert ids == list(range(1, len(ids) + 1))
    live = sorted((r.id, r.source_reading_id) for r in first if r.source == "live")
    assert [i for i, _ in live] == list(range(1, len(live) + 1))
    assert [s for _, s in live] == list(range(1, len(live) + 1))


def test_null_city_fails_and_leaves_the_table_as_it_was(spark, small_dir, scratch):
    args = (read_live_staged(spark, small_dir), read_raw_readings(spark, small_dir), read_sites(spark, small_dir))
    before = sorted(load.load_staged_job(spark, *args, scratch).collect())
    # A made-up raw line with no site name.
    bad = spark.createDataFrame([(10**9, 10**9, None, "2026-07-01 00:00:00", "10.0")], schemas.RAW_READINGS)
    with pytest.raises(ValueError, match="city"):
        load.load_staged_job(spark, args[0], args[1].unionByName(bad), args[2], scratch)
    with pytest.raises(ValueError, match="city"):
        load.append_cleaned_job(spark, bad, scratch)
    assert sorted(load.read_stored(spark, scratch).collect()) == before


def test_append_keeps_existing_rows_and_continues_ids(spark, small_dir, scratch):
    load.adopt_readings(spark, small_dir, scratch)
    existing = read_readings(spark, small_dir)
    top = existing.agg(F.max("id")).first()[0]
    after = load.append_cleaned_job(spark, read_raw_readings(spark, small_dir), scratch)
    new = after.filter(F.col("id") > top)
    cleaned = read_raw_readings(spark, small_dir).select("reading_id").distinct().count()
    assert new.count() == cleaned
    assert new.agg(F.min("id"), F.max("id")).first()[:] == (top + 1, top + cleaned)
    assert existing.exceptAll(after.filter(F.col("id") <= top)).count() == 0
    fmt, folders = store.current_folders(spark, scratch)
    assert folders[0] == table_path(small_dir, "readings")


def test_upsert_twice_gives_the_same_table(spark, small_dir, scratch):
    load.adopt_readings(spark, small_dir, scratch)
    raw = read_raw_readings(spark, small_dir)
    once = sorted(load.upsert_dirty_job(spark, raw, scratch).collect())
    twice = sorted(load.upsert_dirty_job(spark, raw, scratch).collect())
    assert once == twice
    existing = read_readings(spark, small_dir)
    assert len(once) >= existing.count()
    live_before = existing.filter("source = 'live'")
    assert live_before.exceptAll(spark.createDataFrame(once, schemas.READINGS)).count() == 0


def test_upsert_moves_the_batch_and_the_stored_rows_once(spark, scratch, monkeypatch):
    stored = [(1, 7, "a", None, 1.0, 0, 0, "dirty"), (2, 7, "b", None, 2.0, 0, 0, "dirty"), (3, 8, "c", None, 3.0, 0, 0, "dirty"), (9, 7, "d", None, 4.0, 0, 0, "live")]
    store.commit(spark, scratch, spark.createDataFrame(stored, schemas.READINGS))
    lines = [(5, 30, "x", None, "-1"), (2, 20, "y", None, "600"), (3, 7, "z", None, "5"), (4, 7, "w", None, "6")]
    plans, stage = [], load.stage
    monkeypatch.setattr(load, "stage", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stage(df, name))
    merged = load.upsert_dirty_job(spark, spark.createDataFrame(lines, schemas.RAW_READINGS), scratch).orderBy("id").collect()
    assert [(r.id, r.source_reading_id, r.city, r.pm2_5, r.is_missing, r.is_outlier, r.source) for r in merged] == [
        (1, 7, "Z", 5.0, 0, 0, "dirty"), (2, 7, "Z", 5.0, 0, 0, "dirty"), (3, 8, "c", 3.0, 0, 0, "dirty"), (9, 7, "d", 4.0, 0, 0, "live"),
        (10, 20, "Y", 600.0, 0, 1, "dirty"), (11, 30, "X", None, 1, 0, "dirty"),
    ]
    assert len(plans) == 1 and "FullOuter" in plans[0] and plans[0].count("Exchange hashpartitioning") == 2
    with pytest.raises(ValueError, match="city"):
        load.upsert_dirty_job(spark, spark.createDataFrame([(6, 7, None, None, "1")], schemas.RAW_READINGS), scratch)
    assert load.read_stored(spark, scratch).orderBy("id").collect() == merged


def test_enforce_schema_defaults_absent_flags(spark):
    df = spark.createDataFrame([(1, 1, "a", None, 1.0, "dirty")], "id long, source_reading_id long, city string, reading_time timestamp_ntz, pm2_5 double, source string")
    row = conform.enforce_schema(df).first()
    assert (row.is_missing, row.is_outlier) == (0, 0)


def test_an_absent_required_column_fails_the_load(spark, small_dir, scratch):
    table = read_readings(spark, small_dir).limit(5)
    load.replace_table(spark, table.drop("is_outlier"), scratch)
    with pytest.raises(ValueError, match="city"):
        load.replace_table(spark, table.drop("city"), scratch)
    assert load.read_stored(spark, scratch).count() == 5


def test_ranks_follow_sparse_keys(spark):
    keys = [i**5 for i in range(300)] + [7] * 20 + [None]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    found = rank_in_order(rows.repartition(7), F.col("k"), ["k", "i"], "place").collect()
    expected = sorted(range(len(keys)), key=lambda i: (keys[i] is not None, keys[i] or 0, i))
    assert [r.i for r in sorted(found, key=lambda r: r.place)] == expected and {r.place for r in found} == set(range(1, len(keys) + 1))
    assert rank_in_order(rows.limit(0), F.col("k"), ["k", "i"], "place").collect() == []
