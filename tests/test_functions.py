"""Column expressions: name clean-up, time parsing, value coercion and exact rounding."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from airsift.functions import means
from airsift.functions.text import clean_site_name
from airsift.functions.times import parse_feed_hour, parse_mixed_timestamp
from airsift.functions.values import coerce_pm25


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_site_names_are_stripped_and_title_cased_per_letter_run(spark):
    raw = ["  PUNE ", "\tpune\t", " Pune ", "pimpri-chinchwad", "o'valley", "sector 9a", "lower  fenpel", "ÖSTFORD", None, "   ", ""]
    assert one_column(spark, raw, clean_site_name) == [
        "Pune", "Pune", "Pune", "Pimpri-Chinchwad", "O'Valley", "Sector 9A", "Lower  Fenpel", "Östford", None, "", "",
    ]


def test_mixed_timestamps(spark):
    feb3 = datetime.datetime(2024, 2, 3, 4, 0)
    raw = [
        "2024-02-03 04:00:00", "03/02/2024 04:00", "3/2/2024 4:00", "2024-2-3 4:0:0",
        "31/02/2024 10:00", "07/13/2024 10:00", "2024-02-03", "2024-02-03T04:00:00",
        "unknown", "n/a", "", None, "2024-02-03 24:00:00", "2024-02-03 04:00:60", " 2024-02-03 04:00:00",
    ]
    assert one_column(spark, raw, parse_mixed_timestamp) == [feb3] * 4 + [None] * 11


def test_feed_hours(spark):
    raw = ["2026-07-14T09:00", "2026-07-14 09:00", "2026-7-14T09:00", "x", None]
    assert one_column(spark, raw, parse_feed_hour) == [datetime.datetime(2026, 7, 14, 9, 0), None, None, None, None]


def test_values_coerced_to_numbers(spark):
    raw = ["", "N/A", "NaN", "nan", "12d", "1f", "12,5", "--", "NULL", "-0.1", "-5.0", None,
           "0", "15.0", "1e2", "500.0", "500.1", "inf", "Infinity", " 12.5 ", "5.", ".5"]
    got = one_column(spark, raw, coerce_pm25)
    assert got[:12] == [None] * 12
    assert got[12:] == [0.0, 15.0, 100.0, 500.0, 500.1, float("inf"), float("inf"), 12.5, 5.0, 0.5]


@pytest.mark.parametrize(
    "values, expected",
    [([20.01], 20.0), ([20.04], 20.0), ([20.05], 20.1), ([0.05], 0.1), ([1.0, 2.0], 1.5), ([0.1, 0.2], 0.2),
     ([10.25, 10.0], 10.1), ([58.15], 58.2)],
)
def test_exact_mean_rounds_half_up(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = df.agg(means.exact_sum(F.col("v")).alias("s"), means.exact_count(F.col("v")).alias("n")).first()
    got = df.sparkSession.range(1).select(
        means.rounded_mean(F.lit(row["s"]).cast("decimal(28,6)"), F.lit(row["n"]))
    ).first()[0]
    assert got == expected


def test_mean_of_nothing_is_null(spark):
    got = spark.range(1).select(means.rounded_mean(F.lit(None).cast("decimal(28,6)"), F.lit(0))).first()[0]
    assert got is None


def test_percentages_round_half_up(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (2, 3), (0, 5), (5, 5), (1, 0)], "c long, t long")
    got = [r[0] for r in df.select(means.percentage(F.col("c"), F.col("t"))).collect()]
    assert got == [6.3, 33.3, 66.7, 0.0, 100.0, None]
