"""Streaming jobs that ingest the event channels, individually or together.

With ``report_written``, a job returns the number of rows ``written`` by the current run per
``channel`` and ``source`` instead of its usual result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.analytics.traffic import aggregate_daily_traffic
from wattlake.operators import events, messages, polls, webhooks
from wattlake.schemas import EVENT_FIELDS
from wattlake.session import run_concurrently
from wattlake.settings import Settings
from wattlake.sources.event_store import EventStore
from wattlake.sources.inputs import read_input, stream_input
from wattlake.sources.lakehouse import Lakehouse
from wattlake.sources.queues import Queue
from wattlake.streaming import channels


def webhook_intake_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_written: bool = False,
) -> DataFrame:
    """Verify, ingest and publish ticket webhooks as they arrive; return the tickets in Bronze."""
    lake = Lakehouse(spark, output_dir)
    result = channels.ingest_webhooks(
        stream_input(spark, data_dir, "webhook_deliveries"), lake
    )
    if report_written:
        return EventStore(lake).written(result.batches)
    return webhooks.as_tickets(_read_channel_events(lake, webhooks.CHANNEL)).drop(
        "received_at"
    )


def rfi_poll_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    project_ids: Sequence[str] | None = None,
    lookback_hours: float = polls.DEFAULT_LOOKBACK_HOURS,
    report_written: bool = False,
) -> DataFrame:
    """Enqueue recently updated RFIs from poll responses; return the decoded queue messages.

    ``project_ids`` limits the run to a subset of the listed projects; the others are deferred.
    """
    lake = Lakehouse(spark, output_dir)
    projects = read_input(spark, data_dir, "rfi_projects")
    responses = stream_input(spark, data_dir, "rfi_responses")
    queue = _open_queue(lake)
    enqueued_count = channels.enqueue_polled_rfis(
        responses, projects, queue, lake, lookback_hours, project_ids
    )
    if report_written:
        report = [(polls.CHANNEL, events.RFI_SOURCE, enqueued_count)]
        return spark.createDataFrame(
            report, "channel string, source string, written bigint"
        )
    return polls.as_rfis(messages.build_message_arrivals(queue.read()))


def queue_drain_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_written: bool = False,
) -> DataFrame:
    """Drain the integration queue in bounded batches; return its events in Bronze."""
    lake = Lakehouse(spark, output_dir)
    result = channels.drain_queue(stream_input(spark, data_dir, "queue_messages"), lake)
    if report_written:
        return EventStore(lake).written(result.batches)
    return messages.as_messages(_read_channel_events(lake, messages.CHANNEL)).select(
        "message_id", "enqueued_at", *EVENT_FIELDS, "record_json", "batch_id"
    )


def event_hub_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    report_written: bool = False,
) -> DataFrame:
    """Ingest webhooks, polls, the queue and pushes into one Bronze table; summarize its traffic.

    Channels run concurrently with separate checkpoints. A failure in one does not stop the others.
    """
    lake = Lakehouse(spark, output_dir)
    projects = read_input(spark, data_dir, "rfi_projects")
    queue = _open_queue(lake)

    def read_stream(table_name: str) -> DataFrame:
        return stream_input(spark, data_dir, table_name)

    def enqueue_polls() -> None:
        channels.enqueue_polled_rfis(
            read_stream("rfi_responses"), projects, queue, lake
        )

    def drain_polls() -> channels.IngestResult:
        return channels.drain_queue(queue.stream(), lake, polls.CHANNEL)

    def ingest_polls() -> channels.IngestResult:
        if Settings.of(spark).trigger_interval:
            return run_concurrently(spark, enqueue_polls, drain_polls)[-1]
        enqueue_polls()
        return drain_polls()

    results = run_concurrently(
        spark,
        ingest_polls,
        lambda: channels.ingest_webhooks(read_stream("webhook_deliveries"), lake),
        lambda: channels.drain_queue(read_stream("queue_messages"), lake),
        lambda: channels.ingest_pushes(read_stream("envelope_pushes"), lake),
    )
    if report_written:
        return EventStore(lake).written(
            [batch for result in results for batch in result.batches]
        )
    return aggregate_daily_traffic(EventStore(lake).events())


def _open_queue(lake: Lakehouse) -> Queue:
    return Queue.open(lake.spark, lake.path(f"queues/{messages.DEFAULT_QUEUE}"))


def _read_channel_events(lake: Lakehouse, channel: str) -> DataFrame:
    return EventStore(lake).events().filter(F.col("channel") == channel)
