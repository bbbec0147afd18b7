"""Storage layout of the output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from wattlake.scratch import new_scratch_path
from wattlake.sources.batches import BatchLog, BucketedLog, ChangeLog
from wattlake.sources.tables import Table

# Partition columns by table. Unlisted tables are unpartitioned. A table that is refreshed
# incrementally from a bucketed log is partitioned by that log's date and bucket instead.
PARTITION_COLUMNS = {
    "bronze_capacity": ("export_date",),
    "bronze_billing": ("export_date",),
    "bronze_events": ("source_key", "batch_id"),
    "event_rejects": ("batch_id",),
    "ticket_outbox": ("event_date",),
    "quarantine_energy": ("quarantine_batch",),
    "silver_energy": ("measurement_date",),
    "silver_capacity": ("report_date",),
    "gold_facility_energy_kpis": ("measurement_date",),
    "gold_regional_performance": ("measurement_date",),
    "gold_capacity_summary": ("report_date",),
    "gold_facility_daily_scorecard": ("date",),
    "energy_batch_quality": ("pull_date",),
    "energy_feed_activity": ("log_batch",),
    "capacity_alerts": ("window_date",),
    "demand_cooling_matches": ("hour_date",),
    "facility_power": ("power_date",),
    "energy_feed_silences": ("alert_date",),
    "ticket_sessions": ("event_date",),
    "pending_polls": ("batch_id",),
    "silver_energy_merges": ("merge",),
    "rfi_status_events": ("rfi_bucket",),
}


class Lakehouse:
    """The tables, batch logs and streaming checkpoints under one root directory.

    The root defaults to a new directory in the session's shared scratch space.
    """

    def __init__(self, spark: SparkSession, root_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            new_scratch_path(spark) if root_dir is None else str(root_dir).rstrip("/")
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named table."""
        return Table(self.spark, self.path(name), PARTITION_COLUMNS.get(name, ()))

    def log(self, name: str, date_column: str) -> BatchLog:
        """Return a batch log partitioned by ``date_column``."""
        return BatchLog(self.spark, self.path(name), date_column)

    def cell_log(self, name: str, date_column: str, key: str) -> BucketedLog:
        """Return a batch log partitioned by ``date_column`` and hash-bucketed by ``key``."""
        return BucketedLog(self.spark, self.path(name), date_column, key)

    def change_log(self, name: str, key: Sequence[str]) -> ChangeLog:
        """Return a change log that stores each batch's upserts by ``key``."""
        return ChangeLog(self.spark, self.path(name), key)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.path(f"checkpoints/{stream_name}")

    def path(self, name: str) -> str:
        """Resolve a path relative to the root directory."""
        return f"{self.folder}/{name}"
