"""Feed extraction: from landed responses to the latest reading per site and poll.

A poll asks every registry site for its hourly PM2.5 series; each attempt lands as one row of
``responses``. All steps are column expressions over the body (JSON parsed in the JVM, array
functions instead of explode) and a single aggregate per (poll, site) that holds at most three
small attempt records, so nothing scales with the length of a body or the number of polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift import settings
from airsift.functions.times import micros_between
from airsift.operators.ids import rank_in_order

# The body as an object whose ``hourly`` member is kept as a variant; parsing fails (and the
# corrupt-record field is set) for anything that is not a JSON object.
OBJECT_SCHEMA = "struct<hourly: variant, _corrupt: string>"

# The two hourly arrays as text: strings are unquoted and JSON null becomes SQL null.
ARRAYS_SCHEMA = "struct<hourly: struct<time: array<string>, pm2_5: array<string>>>"

# A JSON string, or a number that stands outside of strings.
STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*)'

RETRYABLE = ("timeout", "connection_error", "http_error")
NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def quote_numbers(body: Column) -> Column:
    """The body with its numbers as strings, so that parsing leaves their spelling (12.50, 1e2) alone.

    Numbers and strings are matched together, so digits within strings stay as they are. Each match is followed by the
    number between two control characters, which valid JSON never holds as such: empty pairs go, the others become quotes.
    """
    marked = F.regexp_replace(body, STRING_OR_NUMBER, "$1\u0001$2\u0001")
    return F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))


def parse_payload(body: Column) -> tuple[Column, Column]:
    """The body's two parses: as an object whose ``hourly`` is a variant (with a corrupt-record
    field set for anything that is not a JSON object), and as the hourly arrays in text form, numbers as
    they are written. A missing key gives a null array; other keys are ignored."""
    obj = F.from_json(body, OBJECT_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"})
    return obj, F.from_json(quote_numbers(body), ARRAYS_SCHEMA, {"allowSingleQuotes": "false"})


def _is_one_value(body: Column) -> Column:
    """Whether nothing follows the body's first JSON value; the parser alone would ignore it."""
    return F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<variant>", {"allowSingleQuotes": "false"})) == 1


def latest_non_null(df: DataFrame, times: Column, texts: Column, types: Column) -> DataFrame:
    """Add ``_latest``: the last position holding a non-null value, arrays aligned at their ends.

    ``_latest`` is a struct (t, v, ty) or null; positions present in only one array are ignored.
    The reversed, equal-length arrays are materialized first and zipped in one pass; those of times and
    values stay as ``t`` and ``v``.
    """
    k = F.least(F.size(times), F.size(texts))
    staged = df.select(
        "*",
        F.slice(F.reverse(times), 1, k).alias("t"),
        F.slice(F.reverse(texts), 1, k).alias("v"),
        F.slice(F.reverse(types), 1, k).alias("ty"),
    )
    zipped = F.arrays_zip(F.col("t"), F.col("v"), F.col("ty"))
    latest = F.get(F.filter(zipped, lambda x: x["v"].isNotNull()), 0)
    return staged.select("*", latest.alias("_latest")).drop("ty")


def _empty(arr: Column) -> Column:
    """True for an absent, null or empty array."""
    return F.coalesce(F.size(arr), F.lit(-1)) <= 0


def classify_responses(responses: DataFrame, hours: bool = False) -> DataFrame:
    """Name the outcome of every attempt and carry the latest value of successful ones.

    Outcome, first rule that applies: the transport error; ``http_error`` for status 400 or
    above; ``malformed`` if the body is not a JSON object; ``no_data`` if either hourly array is
    absent, null or empty; ``all_null`` if no aligned position holds a value; else ``ok``.
    Adds ``reading_time``, ``pm2_5`` (the value's JSON text) and ``value_is_number``; with ``hours`` also
    the ``hours`` themselves, an array of (t, v) texts from the last to the first.
    """
    obj, arrays = parse_payload(F.col("body"))
    # Each step is its own column so the parsed body and the array scan are computed once per
    # row rather than once per reference.
    df = responses.select(
        "poll_id", "city", "attempt", "fetched_at", "transport_error", "http_status",
        obj.alias("_obj"), arrays.alias("_arr"), _is_one_value(F.col("body")).alias("_one"),
    )
    value_types = F.transform(
        F.try_variant_get(F.col("_obj.hourly"), "$.pm2_5", "array<variant>"),
        lambda e: F.schema_of_variant(e),
    )
    times, texts = F.col("_arr.hourly.time"), F.col("_arr.hourly.pm2_5")
    df = df.select(
        "*",
        (F.col("_obj").isNotNull() & F.col("_obj._corrupt").isNull() & F.coalesce("_one", F.lit(False))).alias("_is_object"),
        (_empty(times) | _empty(texts)).alias("_no_data"),
        F.coalesce(value_types, F.array().cast("array<string>")).alias("_types"),
    )
    df = latest_non_null(df, times, texts, F.col("_types")).drop("_obj", "_arr", "_types")
    error = F.col("transport_error")
    outcome = (
        F.when(error.isNotNull(), error)
        .when(F.col("http_status") >= 400, F.lit("http_error"))
        .when(~F.col("_is_object"), F.lit("malformed"))
        .when(F.col("_no_data"), F.lit("no_data"))
        .when(F.col("_latest").isNull(), F.lit("all_null"))
        .otherwise(F.lit("ok"))
    )
    df = df.withColumn("outcome", outcome)
    ok = F.col("outcome") == "ok"
    latest = F.col("_latest")
    return df.select(
        "poll_id",
        "city",
        "attempt",
        "fetched_at",
        "outcome",
        (F.col("outcome").isin(*RETRYABLE) | error.isNotNull()).alias("retryable"),
        F.when(ok, latest["t"]).alias("reading_time"),
        F.when(ok, latest["v"]).alias("pm2_5"),
        F.when(ok, F.coalesce(latest["ty"].rlike(NUMBER_TYPES), F.lit(False))).alias("value_is_number"),
        *([F.when(ok, F.arrays_zip("t", "v")).alias("hours")] if hours else []),
    )


def attempt_outcomes(responses: DataFrame) -> DataFrame:
    """Audit view: one row per distinct (poll, site, attempt) with its outcome.

    Repeated landings of a poll file are identical copies. They are dropped after the bodies were
    classified where they lie, so that no body is shuffled.
    """
    classified = classify_responses(responses).select("poll_id", "city", "attempt", "outcome", "retryable")
    return classified.dropDuplicates(["poll_id", "city", "attempt"])


def resolve_attempts(responses: DataFrame, max_attempts: int = settings.MAX_ATTEMPTS, hours: bool = False) -> DataFrame:
    """Per (poll, site): the first final outcome within ``max_attempts``, else ``exhausted``.

    Each group holds at most ``max_attempts`` distinct attempts, so the per-group list is bounded
    and the decision is made with array functions on it. Columns: poll_id, city, outcome,
    attempt (null when exhausted), attempts, fetched_at, reading_time, pm2_5, value_is_number and, with ``hours``,
    all hours of the deciding response.
    """
    classified = classify_responses(responses, hours)
    extra = ["hours"] if hours else []
    record = F.struct(
        "attempt", "retryable", "outcome", "fetched_at", "reading_time", "pm2_5", "value_is_number", *extra
    )
    # Only the first attempts enter the set (collect_set skips the nulls), so a group holds at
    # most max_attempts records however often a site was retried or its poll file re-landed;
    # a site with no early attempt still gets its row, as exhausted.
    counted = F.when(F.col("attempt").between(1, max_attempts), record)
    grouped = classified.groupBy("poll_id", "city").agg(F.array_sort(F.collect_set(counted)).alias("_tries"))
    tries = F.col("_tries")
    finals = F.filter(tries, lambda r: ~r["retryable"])
    decided = F.get(finals, 0)
    attempts = F.when(
        decided.isNull(), F.size(F.array_distinct(F.transform(tries, lambda r: r["attempt"])))
    ).otherwise(
        F.size(F.array_distinct(F.transform(F.filter(tries, lambda r: r["attempt"] <= decided["attempt"]), lambda r: r["attempt"])))
    )
    return grouped.select(
        "poll_id",
        "city",
        F.coalesce(decided["outcome"], F.lit("exhausted")).alias("outcome"),
        decided["attempt"].alias("attempt"),
        attempts.alias("attempts"),
        decided["fetched_at"].alias("fetched_at"),
        decided["reading_time"].alias("reading_time"),
        decided["pm2_5"].alias("pm2_5"),
        decided["value_is_number"].alias("value_is_number"),
        *[decided[name].alias(name) for name in extra],
    )


def resolved_table(responses: DataFrame, max_attempts: int = settings.MAX_ATTEMPTS) -> DataFrame:
    """:func:`resolve_attempts`, checkpointed to the shared folder.

    Reports that use the resolved sites several times (alerts, warnings, counts) read this
    small table, one row per (poll, site) without bodies, instead of parsing every body again.
    """
    from airsift.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(responses.sparkSession)
    return resolve_attempts(responses, max_attempts).checkpoint(eager=True)


def live_snapshot(resolved: DataFrame) -> DataFrame:
    """One reading per site decided ``ok``, stamped with the deciding attempt's fetch time."""
    return resolved.filter(F.col("outcome") == "ok").select(
        "poll_id", "city", "reading_time", "pm2_5", "fetched_at"
    )


def extract_live(responses: DataFrame) -> DataFrame:
    """The latest PM2.5 value per site and poll, keeping only sites that succeeded."""
    return live_snapshot(resolve_attempts(responses))


def poll_order(responses: DataFrame) -> DataFrame:
    """Every poll with its position: by earliest fetch time, then poll id.

    Columns: poll_id, first_fetch, poll_rank (1..n, dense).
    """
    polls = responses.groupBy("poll_id").agg(F.min("fetched_at").alias("first_fetch"))
    age = micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("first_fetch"))
    return rank_in_order(polls, age, ["first_fetch", "poll_id"], "poll_rank")


def poll_places(responses: DataFrame) -> DataFrame:
    """Every poll with its place in poll order, for sorting and comparing polls.

    As :func:`poll_order`, but ``poll_rank`` is the sort key itself, (first_fetch, poll_id), not a position: no
    window over all polls is needed.
    """
    polls = responses.groupBy("poll_id").agg(F.min("fetched_at").alias("first_fetch"))
    return polls.withColumn("poll_rank", F.struct("first_fetch", "poll_id"))


def latest_poll(responses: DataFrame) -> int | None:
    """Id of the last poll in poll order; None without responses."""
    last = poll_places(responses).orderBy(F.desc("poll_rank")).first()
    return last["poll_id"] if last else None


def poll_landing_delays(responses: DataFrame) -> DataFrame:
    """Per poll: its fetch span, when its file landed, how late, and how many copies landed.

    A re-landed file repeats its rows exactly, so the copies are the largest number of identical
    rows for one (site, attempt) of the poll. One aggregate per key, then one per poll.
    """
    per_key = responses.groupBy("poll_id", "city", "attempt").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("fetched_at").alias("_fetched"),
        F.max("landed_at").alias("_landed"),
    )
    polls = per_key.groupBy("poll_id").agg(
        F.min("_fetched").alias("first_fetch"),
        F.max("_fetched").alias("last_fetch"),
        F.max("_landed").alias("landed_at"),
        F.max("_copies").alias("copies"),
    )
    delay = micros_between(F.col("last_fetch"), F.col("landed_at")).cast("double") / F.lit(6e7)
    return polls.select("poll_id", "first_fetch", "last_fetch", "landed_at", delay.alias("delay_minutes"), "copies")
