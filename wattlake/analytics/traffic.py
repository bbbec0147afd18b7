"""Event traffic reports: volume, delivery lag and field usage per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import with_column_once
from wattlake.functions.documents import member_types
from wattlake.functions.text import empty_to_null
from wattlake.functions.times import hours_between, parse_instant, utc_date
from wattlake.operators.events import extract_source
from wattlake.operators.joins import null_safe_join
from wattlake.operators.messages import parse_messages
from wattlake.operators.ranking import deduplicate
from wattlake.schemas import EVENT_FIELDS
from wattlake.scratch import materialize


def aggregate_daily_traffic(events: DataFrame) -> DataFrame:
    """Count events, distinct tickets and distinct RFIs per channel, source and UTC arrival date."""
    rfi_key = empty_to_null("project_id"), empty_to_null("rfi_id")
    return events.groupBy(
        "channel", "source", utc_date("arrived_at").alias("arrival_date")
    ).agg(
        F.count("*").alias("records"),
        F.count_distinct(empty_to_null("ticket_id")).alias("tickets"),
        F.count_distinct(*rfi_key).alias("rfis"),
    )


def deduplicate_polled_changes(polled_events: DataFrame) -> DataFrame:
    """Keep the earliest polled record of each RFI change. Later polls are duplicates."""
    changes = polled_events.withColumn("_changed_at", parse_instant("updated_at"))
    deduplicated = deduplicate(
        changes, ["project_id", "rfi_id", "_changed_at"], ["arrived_at"]
    )
    return deduplicated.drop("_changed_at")


def compute_delivery_lag(events: DataFrame, late_after_hours: float = 1) -> DataFrame:
    """Summarize the lag from source update to hub arrival per channel and UTC arrival date.

    Only ``timed_events``, those with a parseable ``updated_at``, have a lag. ``early_events``
    arrived before their update time, which suggests clock skew or a wrong offset at the source.
    """
    lag = hours_between(parse_instant("updated_at"), "arrived_at")
    return (
        with_column_once(events, "lag", lag)
        .groupBy("channel", utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("events"),
            F.count("lag").alias("timed_events"),
            F.count_if(F.col("lag") < 0).alias("early_events"),
            F.count_if(F.col("lag") > late_after_hours).alias("late_events"),
            F.avg("lag").alias("mean_lag_hours"),
            F.max("lag").alias("max_lag_hours"),
        )
    )


def profile_field_usage(messages: DataFrame) -> DataFrame:
    """Report frequency and first and last occurrence per source, top-level field and JSON type.

    Redelivered messages count once. Each payload is reduced to its layout (field names and types)
    before any shuffle, and only the few distinct layouts are exploded.
    """
    seen_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    layouts = materialize(
        parse_messages(messages)
        .filter("reason IS NULL")
        .select(
            "message_id",
            "enqueued_at",
            extract_source("body").alias("source"),
            member_types("body").alias("layout"),
        )
        .distinct()
        .groupBy("source", "layout")
        .agg(
            F.count("*").alias("events"),
            F.min("enqueued_at").alias("first_seen"),
            F.max("enqueued_at").alias("last_seen"),
        )
    )
    fields = (
        layouts.select("*", F.inline("layout"))
        .groupBy("source", "field_name", "json_type")
        .agg(F.sum("events").alias("events"), *seen_aggs)
    )
    totals = layouts.groupBy("source").agg(F.sum("events").alias("source_events"))
    return null_safe_join(fields, totals, ["source"]).select(
        "source",
        "field_name",
        "json_type",
        "events",
        F.expr("events / source_events AS share"),
        "first_seen",
        "last_seen",
        F.col("field_name").isin(*EVENT_FIELDS).alias("is_declared"),
    )
