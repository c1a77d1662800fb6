"""Exactly-once micro-batch sinks into store tables.

``foreachBatch`` may run a batch again after a failure. Each commit names the stream and the batch
that it holds, and a batch that is already committed is skipped, so a replay adds nothing and a
restart continues where the checkpoint left off, whatever other jobs committed in between.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.sources import store


def is_committed(infos: list[dict], stream: str, batch_id: int) -> bool:
    return any(i.get("stream") == stream and i.get("batch") == batch_id for i in infos)


def without_known_polls(batch: DataFrame, infos: list[dict]) -> DataFrame:
    """``batch`` without polls that earlier commits handled, however long ago they first landed.

    Commits keep the ids of their polls as Parquet; only the range of ids in the batch is read.
    """
    folders = [i["polls"] for i in infos if i.get("polls")]
    if not folders:
        return batch
    low, high = batch.agg(F.min("poll_id"), F.max("poll_id")).first()
    known = batch.sparkSession.read.schema("poll_id long").parquet(*folders)
    return batch.join(known.where(F.col("poll_id").between(low, high)).distinct(), "poll_id", "left_anti").select(batch.columns)


def commit_each_batch(
    root: str,
    stream: str,
    compute: Callable[[DataFrame, int], DataFrame],
    mode: str = store.APPEND,
    info: Callable[[DataFrame, int], dict] | None = None,
    echo: Callable[[DataFrame], None] | None = None,
    after: Callable[[int], None] | None = None,
    polls: bool = False,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function committing ``compute(batch, batch_id)`` to the table at ``root``.

    ``stream`` names the stream for good; its checkpoint folder serves. With ``polls`` the batch holds
    feed responses: polls that a former batch handled are dropped, and the ids of the others, failed
    polls too, are part of the commit. The batch is persisted while it is used, since computing it may
    take several actions; ``after(batch_id)`` runs once the batch is done, to release anything
    ``compute`` cached.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        infos = store.commit_infos(spark, root)
        if is_committed(infos, stream, batch_id):
            return
        landed = batch.persist()
        fresh = result = None
        try:
            if landed.isEmpty():
                return
            details = {"stream": stream, "batch": batch_id}
            if polls:
                fresh = without_known_polls(landed, infos).persist()
                if fresh.isEmpty():
                    return
                details["polls"] = f"{root}/polls/{uuid.uuid4().hex}"
                fresh.select("poll_id").distinct().write.parquet(details["polls"])
            result = compute(fresh if polls else landed, batch_id).persist()
            details |= info(result, batch_id) if info else {}
            store.commit(spark, root, result, mode=mode, info=details)
            if echo is not None:
                echo(result)
        finally:
            for frame in (result, fresh, landed):
                if frame is not None:
                    frame.unpersist()
            if after is not None:
                after(batch_id)

    return run
