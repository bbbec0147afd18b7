"""Event hub batch jobs: validation, publishing, push ingestion, serving and traffic reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.analytics.traffic import (
    compute_delivery_lag,
    profile_field_usage,
    deduplicate_polled_changes,
)
from wattlake.functions.times import format_compact_timestamp, utc_date
from wattlake.operators import envelopes, events, messages, polls, webhooks
from wattlake.operators.unions import union_all
from wattlake.plans.views import Views
from wattlake.schemas import EVENT_FIELDS
from wattlake.scratch import materialize
from wattlake.session import run_concurrently
from wattlake.settings import Settings
from wattlake.sources.batches import content_hash
from wattlake.sources.event_store import DEFAULT_LIMIT, EventStore
from wattlake.sources.inputs import read_input
from wattlake.sources.lakehouse import Lakehouse
from wattlake.sources.tables import cluster_by


def webhook_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each webhook delivery's signature validity and whether it is accepted or rejected."""
    deliveries = read_input(spark, data_dir, "webhook_deliveries")
    return webhooks.audit_deliveries(deliveries, Settings.of(spark))


def ticket_envelope_outbox(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish an envelope for each accepted ticket to the outbox, and return the outbox."""
    store = EventStore(Lakehouse(spark, output_dir))
    store.publish(envelopes.build_ticket_envelopes(Views(spark, data_dir).tickets))
    return store.outbox.read().drop("event_date")


def envelope_push_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    file_by_first_source: bool = False,
) -> DataFrame:
    """Ingest unprocessed pushes as one batch, and return the stored events of all input pushes.

    Events are partitioned by their own source or, with ``file_by_first_source``, by the source of
    their push's first event. A push is marked as processed only after its events and dead letters
    are written.
    """
    lake = Lakehouse(spark, output_dir)
    pushes = read_input(spark, data_dir, "envelope_pushes")
    store = EventStore(lake)
    seen = lake.table("pushes_seen")
    new_pushes = (
        materialize(pushes.join(seen.read(), "push_id", "anti"))
        if seen.exists()
        else pushes
    )
    latest_ts = new_pushes.select(
        format_compact_timestamp(F.max("received_at"))
    ).first()[0]
    batch_id = F.lit(
        f"batch_{latest_ts}_pushes_{content_hash(new_pushes.select('push_id'))}"
    )
    partition_col = "push_source" if file_by_first_source else "source"
    pushed_events = events.accepted(envelopes.build_push_arrivals(new_pushes))
    run_concurrently(
        spark,
        lambda: store.land_missing(pushed_events, batch_id, partition_col),
        lambda: store.keep_newly_refused(
            envelopes.get_malformed_pushes(new_pushes), "pushes"
        ),
    )
    seen.append(new_pushes.select("push_id"))

    landed = envelopes.as_envelopes(
        store.events().filter(F.col("channel") == envelopes.CHANNEL)
    )
    return landed.join(pushes.select("push_id"), "push_id", "semi").select(
        "push_id", "envelope_index", "push_source", *EVENT_FIELDS, "record_json"
    )


def latest_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    source: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the first rows of each source's latest batch. Seeds an empty store from the queue."""
    lake_dir = _ensure_events_landed(spark, data_dir, output_dir)
    return serve_latest_events(spark, lake_dir, source=source, limit=limit)


def serve_latest_events(
    spark: SparkSession,
    lake_dir: str,
    *,
    source: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the first rows of the latest stored batch for one or all sources. Read-only."""
    page = EventStore(Lakehouse(spark, lake_dir)).latest(source, limit)
    return messages.as_messages(page).select(
        "source",
        "row_position",
        "batch_id",
        "record_count",
        "message_id",
        "enqueued_at",
        "event_type",
        "subject",
        "status",
        "record_json",
    )


def event_source_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Summarize the records and batches of each source. Seeds an empty store from the queue."""
    lake_dir = _ensure_events_landed(spark, data_dir, output_dir)
    return serve_event_summary(spark, lake_dir, source=source).drop("latest_arrival")


def serve_event_summary(
    spark: SparkSession, lake_dir: str, *, source: str | None = None
) -> DataFrame:
    """Summarize the stored events and batches for one or all sources. Read-only."""
    return EventStore(Lakehouse(spark, lake_dir)).summary(source)


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each source's queue messages, with their types and dates seen."""
    return profile_field_usage(read_input(spark, data_dir, "queue_messages"))


def event_delivery_lag(
    spark: SparkSession, data_dir: str, *, late_after_hours: float = 1
) -> DataFrame:
    """Report the lag from source change to hub arrival per channel and day, to detect backlogs.

    A polled change is counted once, when first seen, even if that was outside the lookback window.
    """
    views = Views(spark, data_dir)
    webhook_arrivals = webhooks.build_webhook_arrivals(
        views.input("webhook_deliveries"), views.settings
    )
    projects = views.input("rfi_projects")
    poll_arrivals = polls.build_poll_arrivals(
        views.input("rfi_responses"), projects, lookback_hours=math.inf
    )
    other_events = [
        deduplicate_polled_changes(events.accepted(poll_arrivals)),
        views.queued_events,
        views.pushed_events,
    ]
    return compute_delivery_lag(
        union_all([events.accepted(webhook_arrivals), *other_events]), late_after_hours
    )


def _ensure_events_landed(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Seed an empty event store from the queue in daily batches, and return the lake directory."""
    lake = Lakehouse(spark, output_dir)
    store = EventStore(lake)
    if not store.bronze.partitions():
        queued = Views(spark, data_dir).queued_events.withColumn(
            "day", utc_date("arrived_at")
        )
        store.land(
            cluster_by(queued, ["day"]),
            F.date_format("day", "'batch_'yyyyMMdd'_000000'"),
        )
    return lake.folder
