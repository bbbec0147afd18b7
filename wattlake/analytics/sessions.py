"""Sessionization of ticket activity per requester.

Events are bucketed into time slots as long as the session gap. Events in the same slot always
share a session, so sessionization runs on slots: at most 48 rows per requester and day, even
during an alert storm. ``session_window`` would sort all of those events in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.analytics.tickets import has_ticket_id, requester_events
from wattlake.functions.text import fold
from wattlake.functions.times import MICROS_PER_MINUTE

SESSION_GAP_MINUTES = 30
SLOTS_PER_DAY = 24 * 60 // SESSION_GAP_MINUTES

_SESSION_GAP_MICROS = SESSION_GAP_MINUTES * MICROS_PER_MINUTE


def extract_session_events(tickets: DataFrame) -> DataFrame:
    """Select the columns needed for sessionization from ticket events that have a requester."""
    return requester_events(tickets).select(
        "requester",
        "received_at",
        F.when(has_ticket_id(), F.col("ticket_id")).alias("ticket_id"),
        (fold("priority") == "urgent").alias("is_urgent"),
    )


def aggregate_slot_activity(events: DataFrame) -> DataFrame:
    """Aggregate :func:`extract_session_events` output by requester, time slot and ticket."""
    slot = F.floor(F.unix_micros("received_at") / _SESSION_GAP_MICROS).alias("slot")
    return events.groupBy("requester", slot, "ticket_id").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("events"),
        F.count_if("is_urgent").alias("urgent_events"),
    )


def build_daily_sessions(activity: DataFrame) -> DataFrame:
    """Sessionize :func:`aggregate_slot_activity` output within each ``event_date`` for storage.

    Sessions within one session gap of midnight are flagged ``may_continue`` and keep one row per
    ticket, so distinct tickets can be counted across days. This keeps each day independent.
    """
    day_key = ["requester", "event_date"]
    session_ids = _assign_session_ids(activity, day_key)
    is_boundary_slot = F.pmod("slot", F.lit(SLOTS_PER_DAY)).isin(0, SLOTS_PER_DAY - 1)
    may_continue = F.bool_or(is_boundary_slot).over(
        Window.partitionBy(*day_key, "session")
    )
    return (
        activity.join(
            session_ids.withColumn("may_continue", may_continue), [*day_key, "slot"]
        )
        .withColumn("open_ticket", F.expr("IF(may_continue, ticket_id, NULL)"))
        .groupBy(*day_key, "session", "may_continue", "open_ticket")
        .agg(*_build_session_aggregates())
    )


def merge_daily_sessions(daily_sessions: DataFrame) -> DataFrame:
    """Merge :func:`build_daily_sessions` output across midnight into one row per session."""
    partial_sessions = daily_sessions.filter("may_continue").selectExpr(
        "requester",
        "session AS slot",
        "open_ticket AS ticket_id",
        "session_start AS first_at",
        "session_end AS last_at",
        "events",
        "urgent_events",
    )
    merged = (
        partial_sessions.join(
            _assign_session_ids(partial_sessions, ["requester"]), ["requester", "slot"]
        )
        .groupBy("requester", "session")
        .agg(*_build_session_aggregates())
        .drop("session")
    )
    return (
        daily_sessions.filter("NOT may_continue").select(*merged.columns).union(merged)
    )


def _assign_session_ids(activity: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Map each active ``slot`` to its ``session`` ID, which is the session's first slot."""
    window = Window.partitionBy(*partition_cols).orderBy("slot")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(window))
    return (
        activity.groupBy(*partition_cols, "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "opens", F.when(gap <= _SESSION_GAP_MICROS, None).otherwise(F.col("slot"))
        )
        .select(*partition_cols, "slot", F.max("opens").over(window).alias("session"))
    )


def _build_session_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("events").alias("events"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.sum("urgent_events").alias("urgent_events"),
    ]
