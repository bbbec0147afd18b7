"""Run checkpointed streaming queries with ``foreachBatch``."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.settings import Settings

BatchHandler = Callable[[DataFrame, int], None]

# Sentinel id for the empty batch passed to a handler when no data has arrived.
NO_BATCH = -1

# Serializes two operations that are not thread-safe: starting the Py4J callback server, which
# happens on first use, and temporarily overriding a session setting.
_query_start_lock = threading.Lock()


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
    state_partitions: int | None = None,
    follows_clock: bool = False,
) -> None:
    """Run the stream, passing each micro-batch and its id to ``handler``.

    The query runs until all available input is processed, or until stopped if a trigger interval is
    set. A batch is committed only after ``handler`` returns; an interrupted batch is replayed with
    the same id and rows, so ``handler`` must be idempotent. If no data has arrived, it receives one
    empty batch so that missing tables are created. With ``follows_clock``, it also receives an
    empty batch at every interval, since an idle source triggers none.

    A stateful query commits one state store per shuffle partition in every batch. Use
    ``state_partitions`` to lower the partition count for queries with little state.
    """
    spark = stream.sparkSession
    handler_called = threading.Event()
    handler_lock = threading.Lock()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with handler_lock:
            handler_called.set()
            handler(batch, batch_id)

    def process_empty_batch() -> None:
        process_batch(spark.createDataFrame([], stream.schema).limit(0), NO_BATCH)

    interval = Settings.of(spark).trigger_interval
    heartbeat_seconds = (
        _interval_to_seconds(spark, interval) if interval and follows_clock else None
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _query_start_lock:
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    with (
        _override_shuffle_partitions(spark, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        query = (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
    try:
        while heartbeat_seconds and not query.awaitTermination(heartbeat_seconds):
            process_empty_batch()
        query.awaitTermination()
    finally:
        query.stop()
    if not handler_called.is_set():
        process_empty_batch()


def _interval_to_seconds(spark: SparkSession, interval: str) -> int:
    duration = spark.range(1).select(F.expr(f"INTERVAL '{interval}'")).first()[0]
    return max(math.ceil(duration.total_seconds()), 1)


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the shuffle partition count, which a query copies when it starts."""
    key = "spark.sql.shuffle.partitions"
    with _query_start_lock:
        original_count = spark.conf.get(key)
        spark.conf.set(key, count)
        try:
            yield
        finally:
            spark.conf.set(key, original_count)
