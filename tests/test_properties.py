"""Column rules checked against plain-Python statements of the same rules on generated text."""

from __future__ import annotations

import datetime
import math
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airsift.functions.text import clean_site_name
from airsift.functions.times import parse_mixed_timestamp
from airsift.functions.values import coerce_pm25

# Letters without special case mappings, digits, separators and white space (tab, no-break space).
NAME_CHARS = "abcxyzABCXYZéÉöÖñÑçøØåæœ0123456789-'./ \t "
SPACE = set(" \t\n\x0b\x0c\r\x85") | {chr(c) for c in range(0x10000) if unicodedata.category(chr(c)).startswith("Z")}


def expected_name(text):
    if text is None:
        return None
    start, end = 0, len(text)
    while start < end and text[start] in SPACE:
        start += 1
    while end > start and text[end - 1] in SPACE:
        end -= 1
    out, previous_letter = [], False
    for ch in text[start:end]:
        letter = unicodedata.category(ch).startswith("L")
        out.append((ch.lower() if previous_letter else ch.upper()) if letter else ch)
        previous_letter = letter
    return "".join(out)


LITERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INFINITY = re.compile(r"[+-]?(inf|infinity)", re.IGNORECASE)


def expected_value(text):
    if text is None:
        return None
    stripped = expected_name_strip(text)
    if not (LITERAL.fullmatch(stripped) or INFINITY.fullmatch(stripped)):
        return None
    value = float(stripped)
    return value if value >= 0 else None


def expected_name_strip(text):
    start, end = 0, len(text)
    while start < end and text[start] in SPACE:
        start += 1
    while end > start and text[end - 1] in SPACE:
        end -= 1
    return text[start:end]


def spark_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=NAME_CHARS, max_size=24)), min_size=1, max_size=60))
def test_site_names_follow_the_rule(spark, names):
    assert spark_column(spark, names, clean_site_name) == [expected_name(n) for n in names]


VALUE_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?[ \t]?\Z"),
    st.sampled_from(["N/A", "NULL", "NaN", "nan", "--", "12,5", "12d", "1f", "inf", "-inf", "Infinity", "", " "]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(VALUE_TEXT, min_size=1, max_size=60))
def test_values_follow_the_rule(spark, texts):
    got = spark_column(spark, texts, coerce_pm25)
    want = [expected_value(t) for t in texts]
    assert len(got) == len(want)
    for g, w, t in zip(got, want, texts):
        assert (g is None and w is None) or (g == w) or (math.isinf(g) and math.isinf(w)), t


TIME_PARTS = st.tuples(
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.booleans(), st.booleans(),
)


def render(parts):
    y, mo, d, h, mi, s, year_first, padded = parts
    f = (lambda v: f"{v:02d}") if padded else str
    if year_first:
        return f"{y}-{f(mo)}-{f(d)} {f(h)}:{f(mi)}:{f(s)}"
    return f"{f(d)}/{f(mo)}/{y} {f(h)}:{f(mi)}"


def expected_time(parts):
    y, mo, d, h, mi, s, year_first, _ = parts
    try:
        return datetime.datetime(y, mo, d, h, mi, s if year_first else 0)
    except ValueError:
        return None


@settings(max_examples=15, deadline=None)
@given(st.lists(TIME_PARTS, min_size=1, max_size=60))
def test_times_follow_the_rule(spark, parts):
    texts = [render(p) for p in parts]
    assert spark_column(spark, texts, parse_mixed_timestamp) == [expected_time(p) for p in parts]
