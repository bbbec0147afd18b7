"""Jobs for support tickets and construction RFIs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.analytics import rfis, tickets
from wattlake.plans.views import Views
from wattlake.scratch import materialize
from wattlake.sources.lakehouse import Lakehouse
from wattlake.sources.tables import get_date_partitions

_RFI_BUCKETS = 32


def ticket_channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ticket's webhook and broker events to find missed updates."""
    views = Views(spark, data_dir)
    return tickets.reconcile_channels(views.tickets, views.pushed_events)


def ticket_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticket resolution times and reopens by group and priority."""
    return tickets.compute_resolution_times(Views(spark, data_dir).ticket_versions)


def ticket_backlog_daily(
    spark: SparkSession, data_dir: str, *, days: int = 35
) -> DataFrame:
    """Compute each support group's end-of-day backlog for the last ``days`` days."""
    views = Views(spark, data_dir)
    run_date = views.run_time.date()
    return tickets.compute_daily_backlog(
        views.ticket_versions, run_date - timedelta(days=days - 1), run_date
    )


def frequent_requesters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requesters that account for at least 1% of all ticket events."""
    return tickets.find_frequent_requesters(Views(spark, data_dir).tickets)


def rfi_status_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge queued RFI events, then polled events, into the status history table."""
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    merge_rfi_events(lake, views.queued_events)
    return merge_rfi_events(lake, views.polled_events)


def rfi_open_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of open RFIs and the time to close for closed RFIs, per project."""
    views = Views(spark, data_dir)
    events = rfis.extract_status_events(views.queued_events).union(
        rfis.extract_status_events(views.polled_events)
    )
    return rfis.summarize_rfi_aging(rfis.build_status_history(events), views.run_time)


def merge_rfi_events(lake: Lakehouse, events: DataFrame) -> DataFrame:
    """Merge a batch of events into the RFI status history table and return it.

    Deduplicated events are stored alongside the history because a late-arriving event can split a
    status period. They are bucketed by RFI key hash, so a batch reads only the buckets for its own
    RFIs. Periods are recomputed only for RFIs with new events, and the events are appended last,
    so the merge is idempotent and a rerun completes an interrupted merge.
    """
    key_cols = list(rfis.RFI_KEY)
    events_table = lake.table("rfi_status_events")
    history = lake.change_log("rfi_status_history", key_cols)
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_RFI_BUCKETS))
    status_events = rfis.extract_status_events(events).distinct()
    new_df = affected_df = materialize(status_events.withColumn("rfi_bucket", bucket))
    if events_table.exists():
        existing_df = events_table.read(get_date_partitions(new_df, "rfi_bucket"))
        new_df = materialize(new_df.subtract(existing_df))
        affected_df = existing_df.join(new_df, key_cols, "semi").unionByName(new_df)
    history.put(
        rfis.build_status_history(affected_df.drop("rfi_bucket")), history.next_number()
    )
    events_table.append(new_df)
    return history.read()
