"""Readers of the input tables, with fixed schemas.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables folder. Reading with
an explicit schema keeps column pruning and filter pushdown, and makes a retyped column an error at
the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from airsift import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def landed_glob(tables_dir: str, name: str) -> str:
    """A one-name glob for a table's dataset, so a streaming file source lists exactly it.

    The streaming file source takes folders or globs, not a single file path.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_whole_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """:func:`read_table` for loads: a column that the files lack is an error, where the scan alone would read nulls."""
    absent = set(schema.fieldNames()) - set(spark.read.parquet(table_path(tables_dir, name)).columns)
    if absent:
        raise ValueError(f"{name} lacks required columns: {sorted(absent)}")
    return read_table(spark, tables_dir, name, schema)


def read_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site registry: the sites every poll asks, in registry order."""
    return read_table(spark, tables_dir, "sites", schemas.SITES)


def read_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_whole_table(spark, tables_dir, "raw_readings", schemas.RAW_READINGS)


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses", schemas.RESPONSES)


def read_live_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_whole_table(spark, tables_dir, "live_staged", schemas.LIVE_STAGED)


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings", schemas.READINGS)
