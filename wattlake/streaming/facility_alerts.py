"""Streaming jobs for cooling and load alerts. Duplicate and corrected reports are all counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.columns import (
    ColumnLike,
    all_not_null,
    as_column,
    with_column_once,
)
from wattlake.functions.numbers import sum_or_zero
from wattlake.functions.times import hour_start, hours
from wattlake.operators.facilities import filter_known_facilities
from wattlake.operators.silver_capacity import add_flags, cast_reports
from wattlake.operators.silver_energy import HIGH_DEMAND_MWH, cast_readings
from wattlake.sources.inputs import read_input, stream_input
from wattlake.sources.lakehouse import Lakehouse
from wattlake.streaming.runner import run_batches

ALERT_WINDOW_HOURS = 3
MIN_REPORTS = 3
COOLING_LAG_HOURS = 2


def capacity_alert_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Alert on facilities mostly reporting high heat or utilization in a sliding 3-hour window."""
    lake = Lakehouse(spark, output_dir)
    facilities = read_input(spark, data_dir, "facilities")
    counts_log = lake.log("capacity_alerts_log", "window_date")
    alerts_table = lake.table("capacity_alerts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_dates = counts_log.append(aggregate_sliding_windows(batch), batch_id)
        alerts_table.rebuild_partitions(
            build_alerts(counts_log.read(affected_dates), facilities), affected_dates
        )

    signals = build_load_signals(stream_input(spark, data_dir, "capacity_reports"))
    run_batches(signals, process_batch, lake.checkpoint("capacity_alerts"))
    return alerts_table.read().drop("window_date")


def demand_cooling_join_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track high-demand hours that are closely followed by a cooling alert at the same facility.

    The two streams are matched by grouping their union on facility and hour. A stream-stream join
    would hold both sides in state and pair every reading of a large site with every alert.
    """
    lake = Lakehouse(spark, output_dir)
    facilities = read_input(spark, data_dir, "facilities")
    signals_log = lake.log("demand_cooling_log", "hour_date")
    matches_table = lake.table("demand_cooling_matches")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_dates = signals_log.append(aggregate_hourly_signals(batch), batch_id)
        matches = aggregate_hourly_signals(signals_log.read(affected_dates)).filter(
            "high_readings > 0 AND alert_lines > 0"
        )
        valid_matches = filter_known_facilities(
            matches, facilities, "hour_start"
        ).select(matches.columns)
        matches_table.rebuild_partitions(valid_matches, affected_dates)

    demand = build_high_demand_signals(stream_input(spark, data_dir, "energy_readings"))
    cooling = build_cooling_signals(stream_input(spark, data_dir, "capacity_reports"))
    signals = demand.unionByName(cooling, allowMissingColumns=True)
    run_batches(signals, process_batch, lake.checkpoint("demand_cooling"))
    return matches_table.read().drop("hour_date")


def build_load_signals(bronze: DataFrame) -> DataFrame:
    """Convert each timestamped capacity report to 0/1 counters keyed by facility and hour."""
    reports = add_flags(cast_reports(bronze)).filter(
        all_not_null("facility_id", "report_timestamp")
    )
    return reports.select(
        "facility_id",
        hour_start("report_timestamp").alias("window_start"),
        F.lit(1).alias("reports"),
        F.expr("int(is_cooling_alert) AS hot_reports"),
        F.expr("int(is_high_utilization) AS busy_reports"),
        F.col("cooling_temp_celsius").alias("max_temp_celsius"),
    )


def aggregate_sliding_windows(signals: DataFrame) -> DataFrame:
    """Aggregate :func:`build_load_signals` rows into every sliding window covering their hour."""
    window_starts = _explode_trailing_hours("window_start", ALERT_WINDOW_HOURS)
    return _merge_window_counts(signals.withColumn("window_start", window_starts))


def build_alerts(counts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Merge window counts across batches and return the alerts for known facilities."""
    is_cooling_alert = F.expr("2 * hot_reports > reports")
    is_high_utilization = F.expr("2 * busy_reports > reports")
    alert_type = (
        F.when(is_cooling_alert & is_high_utilization, "both")
        .when(is_cooling_alert, "cooling")
        .otherwise("utilization")
    )
    windows = _merge_window_counts(counts).filter(
        (F.col("reports") >= MIN_REPORTS) & (is_cooling_alert | is_high_utilization)
    )
    return filter_known_facilities(windows, facilities, "window_start").select(
        "facility_id",
        "window_start",
        (F.col("window_start") + hours(ALERT_WINDOW_HOURS)).alias("window_end"),
        "reports",
        "hot_reports",
        "busy_reports",
        "max_temp_celsius",
        alert_type.alias("alert"),
        "window_date",
    )


def build_high_demand_signals(bronze: DataFrame) -> DataFrame:
    """Return one row per high-demand reading, keyed by facility and hour."""
    demand = F.col("energy_demand_mwh")
    readings = with_column_once(cast_readings(bronze), "energy_demand_mwh", demand)
    high_readings = readings.filter(demand > HIGH_DEMAND_MWH)
    return high_readings.filter(
        all_not_null("facility_id", "measurement_timestamp")
    ).select(
        "facility_id",
        hour_start("measurement_timestamp").alias("hour_start"),
        F.lit(1).alias("high_readings"),
        F.col("energy_demand_mwh").alias("peak_demand_mwh"),
    )


def build_cooling_signals(bronze: DataFrame) -> DataFrame:
    """Explode each cooling alert into one row per hour whose demand may have caused it."""
    alerts = add_flags(cast_reports(bronze)).filter("is_cooling_alert")
    return alerts.filter(all_not_null("facility_id", "report_timestamp")).select(
        "facility_id",
        _explode_trailing_hours(
            hour_start("report_timestamp"), COOLING_LAG_HOURS
        ).alias("hour_start"),
        F.lit(1).alias("alert_lines"),
        F.col("cooling_temp_celsius").alias("max_temp_celsius"),
        F.col("report_timestamp").alias("first_alert_at"),
    )


def aggregate_hourly_signals(signals: DataFrame) -> DataFrame:
    """Aggregate demand and cooling signals, or their partial aggregates, by facility and hour."""
    totals = signals.groupBy("facility_id", "hour_start").agg(
        sum_or_zero("high_readings").alias("high_readings"),
        F.max("peak_demand_mwh").alias("peak_demand_mwh"),
        sum_or_zero("alert_lines").alias("alert_lines"),
        F.max("max_temp_celsius").alias("max_temp_celsius"),
        F.min("first_alert_at").alias("first_alert_at"),
    )
    return totals.withColumn("hour_date", F.to_date("hour_start"))


def _merge_window_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("facility_id", "window_start").agg(
        *[
            F.sum(name).alias(name)
            for name in ("reports", "hot_reports", "busy_reports")
        ],
        F.max("max_temp_celsius").alias("max_temp_celsius"),
    )
    return totals.withColumn("window_date", F.to_date("window_start"))


def _explode_trailing_hours(hour: ColumnLike, num_hours: int) -> Column:
    """Generate one row for each of the ``num_hours`` hours up to and including ``hour``."""
    return F.explode(
        F.array(*[as_column(hour) - hours(offset) for offset in range(num_hours)])
    )
