"""Support-ticket reports: current state, resolution times, backlog and channel reconciliation."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import with_column_once
from wattlake.functions.text import fold
from wattlake.functions.times import hours, hours_between, parse_instant, utc_clock
from wattlake.operators.events import TICKET_SOURCE
from wattlake.operators.joins import null_safe_join
from wattlake.operators.ranking import exact_percentiles, deduplicate
from wattlake.scratch import materialize

ACTIVE_STATUSES = ("open", "pending")
DONE_STATUSES = ("resolved", "closed")

# A frequent-items sketch of this size has a count error of at most 0.03% of all events.
_TRACKED_REQUESTERS = 10_000


def has_ticket_id() -> Column:
    """Return a predicate that matches events with a valid ticket ID."""
    return F.expr("ticket_id NOT IN ('', '0')")


def ticket_versions(tickets: DataFrame) -> DataFrame:
    """Parse ``updated_at`` and keep the events with a valid ticket ID and timestamp.

    A ticket's versions are ordered by ``updated_at``, then by ``delivery_id``.
    """
    events_with_id = tickets.filter(has_ticket_id())
    parsed = with_column_once(events_with_id, "updated_at", parse_instant("updated_at"))
    return parsed.filter("updated_at IS NOT NULL")


def last_version_struct(*columns: str) -> Column:
    """Return an aggregate that selects ``columns`` from a ticket's latest version as a struct."""
    return F.max_by(F.struct(*columns), F.struct("updated_at", "delivery_id"))


def compute_resolution_times(versions: DataFrame) -> DataFrame:
    """Summarize tickets, reopenings and hours to first resolution by current group and priority."""
    key = ["group_name", "priority"]
    updated_at = F.col("updated_at")
    first_resolved_at = F.min(F.when(fold("status").isin(*DONE_STATUSES), updated_at))
    last_active_at = F.max(F.when(fold("status").isin(*ACTIVE_STATUSES), updated_at))
    resolution_hours = hours_between(F.min("created_at"), first_resolved_at)
    tickets = materialize(
        versions.withColumn("created_at", parse_instant("created_at"))
        .groupBy("ticket_id")
        .agg(
            last_version_struct(*key).alias("last"),
            F.when(resolution_hours >= 0, resolution_hours).alias("hours"),
            (last_active_at > first_resolved_at).alias("is_reopened"),
        )
        .select("last.*", "hours", "is_reopened")
    )
    totals = tickets.groupBy(*key).agg(
        F.count("*").alias("tickets"),
        F.count("hours").alias("timed_tickets"),
        F.count_if("is_reopened").alias("reopened_tickets"),
        F.avg("hours").alias("mean_hours"),
    )
    percentiles = exact_percentiles(
        tickets, key, "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return null_safe_join(totals, percentiles, key, "left")


def compute_daily_backlog(
    versions: DataFrame, start_date: date, end_date: date, stale_hours: int = 168
) -> DataFrame:
    """Count open and pending tickets per group at the end of each UTC day in a date range.

    Tickets are deduplicated to their latest version per day, which is carried forward until the
    next version. Versions from before the range are clamped to ``start_date`` before deduplication.
    """
    start, end = F.lit(start_date), F.lit(end_date)
    dated = versions.withColumn("clock", utc_clock("updated_at")).withColumn(
        "since", F.greatest(F.to_date("clock"), start)
    )
    latest_first = [F.desc("updated_at"), F.desc("delivery_id")]
    states = deduplicate(
        dated.filter(F.col("since") <= end), ["ticket_id", "since"], latest_first
    )
    next_version_date = F.lead("since").over(
        Window.partitionBy("ticket_id").orderBy("since")
    )
    end_of_day = F.date_add("backlog_date", 1).cast("timestamp_ntz")
    return (
        states.withColumn("until", F.coalesce(F.date_sub(next_version_date, 1), end))
        .withColumn("status", fold("status"))
        .filter(F.col("status").isin(*ACTIVE_STATUSES))
        .withColumn("backlog_date", F.explode(F.sequence("since", "until")))
        .groupBy("backlog_date", "group_name")
        .agg(
            F.count("*").alias("backlog"),
            F.expr("count_if(status = 'pending') AS pending"),
            F.expr("count_if(coalesce(agent_email, '') = '') AS unassigned"),
            F.count_if(F.col("clock") + hours(stale_hours) < end_of_day).alias("stale"),
        )
    )


def reconcile_channels(
    webhook_tickets: DataFrame, pushed_events: DataFrame
) -> DataFrame:
    """Count each ticket's changes received by webhook, broker or both, and flag which is ahead."""
    change_key = ["ticket_id", "updated_at"]
    pushed_tickets = pushed_events.filter(F.col("source") == TICKET_SOURCE)
    all_events = webhook_tickets.select(
        *change_key, F.lit(True).alias("by_webhook")
    ).union(pushed_tickets.select(*change_key, F.lit(False)))
    sync_state = (
        F.when(F.isnull("push_updated_at"), "webhook_only")
        .when(F.isnull("webhook_updated_at"), "push_only")
        .when(F.expr("webhook_updated_at > push_updated_at"), "webhook_ahead")
        .when(F.expr("webhook_updated_at < push_updated_at"), "push_ahead")
        .otherwise("level")
    )
    return (
        ticket_versions(all_events)
        .groupBy(*change_key)
        .agg(
            F.expr("bool_or(by_webhook) AS webhook"),
            F.expr("bool_or(NOT by_webhook) AS push"),
        )
        .groupBy("ticket_id")
        .agg(
            F.expr("count_if(NOT push) AS webhook_only_changes"),
            F.expr("count_if(NOT webhook) AS push_only_changes"),
            F.expr("count_if(webhook AND push) AS shared_changes"),
            F.expr("max(updated_at) FILTER (WHERE webhook) AS webhook_updated_at"),
            F.expr("max(updated_at) FILTER (WHERE push) AS push_updated_at"),
        )
        .withColumn("sync_state", sync_state)
    )


def requester_events(tickets: DataFrame) -> DataFrame:
    """Add the normalized email address as ``requester`` and drop events without one."""
    normalized = with_column_once(tickets, "requester", fold("requester_email"))
    return normalized.filter("requester IS NOT NULL")


def find_frequent_requesters(tickets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return requesters accounting for at least ``min_share`` of events, with estimated counts.

    A single pass builds a fixed-size sketch per task, so the long tail is never shuffled. The
    threshold is 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = F.expr(
        f"approx_top_k(requester, {math.ceil(1 / threshold) + 1}, {_TRACKED_REQUESTERS})"
    )
    return (
        requester_events(tickets)
        .agg(top_k.alias("top"), F.count("*").alias("total_events"))
        .select(F.inline("top").alias("requester", "estimated_events"), "total_events")
        .filter(F.col("estimated_events") >= F.col("total_events") * threshold)
    )
