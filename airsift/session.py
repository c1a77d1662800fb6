"""Session helpers: a sensibly configured session and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "airsift", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    The session time zone is pinned to UTC: fetch times are UTC and every timestamp column is
    zone-less, so no conversion may depend on where the driver runs. AQE stays on so shuffle
    partitions are coalesced and skewed joins are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``); a job
    that needs one fails loudly when neither is configured rather than falling back to a
    machine-local folder that other executors cannot see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
        "folder every executor can reach."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/airsift/{name}-{uuid.uuid4().hex[:12]}"


def stage(df, name: str):
    """Write ``df`` once as a Parquet table under the shared folder and return it read back.

    Used where a job passes over the same derived rows more than once: the rows are computed a
    single time, later passes read columnar files, and a lost executor never forces the
    upstream work (scans, shuffles, parsing) to run again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
