"""Folder tables with atomic, append-only commits.

A stored table is a folder::

    <root>/data/<version>-<token>/      data files written by one commit
    <root>/_commits/<version>-<token>/  one JSON row describing that commit

A commit's data is written first and its commit row last, so a reader sees either the whole
commit or none of it; a job that dies half-way leaves only folders no commit row refers to.
Each table has one writer at a time. A streaming batch is told by the stream and batch id in its
commit's ``info``, not by its version, so other jobs may commit in between. ``replace`` commits start a new file set and ``append`` commits add to it.
Nothing is ever deleted or overwritten: a failed job leaves at most an unreferenced data folder,
and the table keeps its last committed content. Existing Parquet data can be adopted as the
first version without copying it.

The commit log is the only thing read on the driver; it holds one small row per commit.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("folders", T.ArrayType(T.StringType())),
        T.StructField("info", T.StringType()),
    ]
)

REPLACE = "replace"
APPEND = "append"


def _ignore_missing(error: AnalysisException) -> None:
    """A table without commits has no commit folder yet; any other failure is one."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def _version_name(version: int) -> str:
    return f"{version:020d}"


def commit_log(spark: SparkSession, root: str) -> list:
    """All committed rows of the table, oldest first; empty for a new table."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits/*")
        rows = log.collect()
    except AnalysisException as error:
        _ignore_missing(error)
        return []
    return sorted(rows, key=lambda r: r.version)


def latest_version(spark: SparkSession, root: str) -> int | None:
    log = commit_log(spark, root)
    return log[-1].version if log else None


def has_version(spark: SparkSession, root: str, version: int) -> bool:
    """Whether ``version`` is committed; reads only that version's commit rows."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits/{_version_name(version)}-*").collect()
    except AnalysisException as error:
        _ignore_missing(error)
        return False
    return any(r.version == version for r in rows)


def commit_info(spark: SparkSession, root: str, version: int | None = None) -> dict | None:
    """The ``info`` payload of a commit (the latest by default), or None."""
    log = commit_log(spark, root)
    if version is not None:
        log = [r for r in log if r.version == version]
    if not log or not log[-1].info:
        return None
    return json.loads(log[-1].info)


def commit_infos(spark: SparkSession, root: str) -> list[dict]:
    """The ``info`` payloads of all commits that have one, oldest first."""
    return [json.loads(r.info) for r in commit_log(spark, root) if r.info]


def current_folders(spark: SparkSession, root: str) -> tuple[str | None, list[str]]:
    """Format and data folders that make up the table's current content."""
    fmt, folders, seen = None, [], set()
    for row in commit_log(spark, root):
        if row.version in seen:
            continue
        seen.add(row.version)
        if row.mode == REPLACE:
            folders = list(row.folders)
        else:
            folders.extend(row.folders)
        fmt = row.format
    return fmt, folders


def read_since(
    spark: SparkSession, root: str, schema: T.StructType, first_version: int, options: dict | None = None
) -> DataFrame:
    """Rows appended by the commits from ``first_version`` on (all of them must be appends)."""
    fmt, folders, seen = None, [], set()
    for row in commit_log(spark, root):
        if row.version < first_version or row.version in seen:
            continue
        if row.mode != APPEND:
            raise ValueError(f"version {row.version} of {root} replaced the table")
        seen.add(row.version)
        fmt = row.format
        folders.extend(row.folders)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(folders)


def read_table(
    spark: SparkSession, root: str, schema: T.StructType, options: dict | None = None
) -> DataFrame:
    """The table's current content; an empty frame of ``schema`` when nothing is committed."""
    fmt, folders = current_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(folders)


def _write_commit(
    spark: SparkSession, root: str, version: int, mode: str, fmt: str, folders: list[str], info
) -> None:
    row = (version, mode, fmt, folders, json.dumps(info) if info is not None else None)
    (
        spark.createDataFrame([row], COMMIT_SCHEMA)
        .coalesce(1)
        .write.mode("errorifexists")
        .json(f"{root}/_commits/{_version_name(version)}-{uuid.uuid4().hex[:12]}")
    )


def commit(
    spark: SparkSession,
    root: str,
    df: DataFrame,
    mode: str = REPLACE,
    fmt: str = "parquet",
    options: dict | None = None,
    version: int | None = None,
    info=None,
) -> int:
    """Write ``df`` as a new commit and return its version.

    ``version`` defaults to one past the latest; passing it explicitly makes the call idempotent
    together with :func:`has_version`.
    """
    if mode not in (REPLACE, APPEND):
        raise ValueError(f"unknown commit mode {mode!r}")
    if version is None:
        latest = latest_version(spark, root)
        version = 0 if latest is None else latest + 1
    folder = f"{root}/data/{_version_name(version)}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(folder)
    _write_commit(spark, root, version, mode, fmt, [folder], info)
    return version


def adopt(spark: SparkSession, root: str, paths: Sequence[str], fmt: str = "parquet") -> int:
    """Start a table whose first version is existing data, referenced in place, not copied."""
    if latest_version(spark, root) is not None:
        raise ValueError(f"{root} already holds a table")
    _write_commit(spark, root, 0, REPLACE, fmt, list(paths), None)
    return 0
