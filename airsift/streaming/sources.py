"""Streaming sources: landed files read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airsift import schemas

# Poll files read in one micro-batch, so that a backlog does not make one huge batch.
MAX_POLL_FILES = 500


def landed_files(spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """A stream of the files landing under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(path)


def landed_responses(spark: SparkSession, path: str, max_files: int = MAX_POLL_FILES) -> DataFrame:
    """Landed feed responses, at most ``max_files`` polls in a micro-batch.

    A poll file lands atomically, so each micro-batch holds whole polls. A file may land again at any
    time; the sinks tell polls that they have handled by id, so no landing time makes a poll too late.
    """
    return landed_files(spark, path, schemas.RESPONSES, max_files=max_files)
