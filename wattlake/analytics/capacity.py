"""Capacity reports: cooling incidents, SLA compliance, rack headroom and utilization context."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import all_not_null
from wattlake.functions.times import day_of_month_bit, hour_start, hours, month_start
from wattlake.operators.joins import asof_join
from wattlake.operators.ranking import compute_value_ranks
from wattlake.operators.silver_energy import READING_KEY
from wattlake.scratch import materialize

SLA_TIERS = ("platinum", "gold", "at_risk", "unknown")


def find_cooling_episodes(reports: DataFrame) -> DataFrame:
    """Return one row per facility and streak of consecutive hours with a cooling alert."""
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    row_number = F.row_number().over(Window.partitionBy("facility_id").orderBy("hour"))
    return (
        reports.filter("is_cooling_alert")
        .groupBy("facility_id", hour_start("report_timestamp").alias("hour"))
        .agg(
            F.count("*").alias("reports"),
            F.max("cooling_temp_celsius").alias("max_temp"),
            F.sum("server_utilization_pct").alias("utilization"),
        )
        .withColumn("episode", F.col("hour") - hours(row_number))
        .groupBy("facility_id", "episode")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count("*").alias("alert_hours"),
            F.sum("reports").alias("alert_reports"),
            F.max("max_temp").alias("max_temp_celsius"),
            F.expr("sum(utilization) / sum(reports) AS avg_utilization_pct"),
        )
        .drop("episode")
    )


def summarize_monthly_sla(summary: DataFrame) -> DataFrame:
    """Summarize SLA tier days, availability and longest at-risk streak per facility and month."""
    risk_bit = F.when(
        F.col("sla_tier") == "at_risk", day_of_month_bit("report_date")
    ).otherwise(0)
    # The bitmask has one bit per day, so consecutive ones are at-risk streaks.
    streaks = F.split(F.bin(F.bit_or(risk_bit)), "0")
    return summary.groupBy(
        "facility_id", month_start("report_date").alias("month")
    ).agg(
        F.count("*").alias("reported_days"),
        *[
            F.expr(f"count_if(sla_tier = '{tier}') AS {tier}_days")
            for tier in SLA_TIERS
        ],
        F.avg("avg_availability_pct").alias("avg_availability_pct"),
        F.min("avg_availability_pct").alias("worst_availability_pct"),
        F.length(F.array_max(streaks)).cast("bigint").alias("longest_at_risk_run"),
    )


def find_reporting_gaps(
    summary: DataFrame, facilities: DataFrame, today: date
) -> DataFrame:
    """Return one row per date range without a valid report, after each facility's first report.

    These days have no SLA tier. ``is_open`` marks gaps with no later report. Today never counts as
    missing because its export may still arrive. A listed facility with no valid reports gets one
    open gap, starting at the first report of any facility or yesterday, whichever is earlier.
    """
    reported = summary.filter(F.col("report_date") <= today)
    reported = materialize(reported.select("facility_id", "report_date"))
    first_due = F.least(
        reported.select(F.min("report_date")).scalar(), F.date_sub(F.lit(today), 1)
    )
    never_reported = facilities.join(reported, "facility_id", "anti")
    next_date = F.lead("report_date").over(
        Window.partitionBy("facility_id").orderBy("report_date")
    )
    end_exclusive = F.coalesce(next_date, F.lit(today))
    return (
        reported.union(never_reported.select("facility_id", F.date_sub(first_due, 1)))
        .select(
            "facility_id",
            F.date_add("report_date", 1).alias("gap_start"),
            F.date_sub(end_exclusive, 1).alias("gap_end"),
            (F.date_diff(end_exclusive, "report_date") - 1).alias("missing_days"),
            next_date.isNull().alias("is_open"),
        )
        .filter("missing_days > 0")
    )


def compute_rack_headroom(
    reports: DataFrame, peak_window_hours: int = 168
) -> DataFrame:
    """Return the latest free rack units per facility and rack type, ranked within each region."""
    valid_reports = reports.filter(
        "rack_type IS NOT NULL AND occupied_rack_units IS NOT NULL AND total_rack_units > 0"
    )
    latest = materialize(
        _get_latest_reports_with_peak(valid_reports, peak_window_hours)
    )
    partition_cols = ["facility_region", "rack_type"]
    ranks = compute_value_ranks(latest, partition_cols, "free_rack_units")
    return latest.join(ranks, [*partition_cols, "free_rack_units"], "left").select(
        *latest.columns, F.expr("int(above + 1) AS region_rank")
    )


def _get_latest_reports_with_peak(reports: DataFrame, window_hours: int) -> DataFrame:
    rack_key = ["facility_id", "rack_type"]
    unit_cols = ["total_rack_units", "occupied_rack_units"]
    reports = reports.withColumn("day", F.to_date("report_timestamp")).filter(
        all_not_null("day")
    )
    latest = reports.groupBy(*rack_key, "facility_region").agg(
        F.max("report_timestamp").alias("report_timestamp"),
        *[F.max_by(column, "report_timestamp").alias(column) for column in unit_cols],
    )
    # Adding the day to the join key reduces skew from large sites and prunes out-of-window days.
    window_start = F.col("report_timestamp") - hours(window_hours)
    window_days = F.explode(
        F.sequence(F.to_date(window_start), F.to_date("report_timestamp"))
    )
    loads = reports.selectExpr(
        *rack_key, "day", "report_timestamp AS at", "server_utilization_pct"
    )
    free_units = F.try_subtract(*unit_cols)
    return (
        latest.withColumn("day", window_days)
        .join(loads, [*rack_key, "day"])
        .filter(F.col("at") >= window_start)
        .groupBy(*latest.columns)
        .agg(
            free_units.alias("free_rack_units"),
            (free_units < 0).alias("is_overcommitted"),
            F.max("server_utilization_pct").alias("peak_utilization_7d_pct"),
        )
    )


def attach_latest_report(
    readings: DataFrame, reports: DataFrame, tolerance_hours: int = 3
) -> DataFrame:
    """As-of join each demand reading to its facility's latest report within ``tolerance_hours``."""
    metric_cols = [
        "server_utilization_pct",
        "cooling_temp_celsius",
        "cooling_efficiency_pue",
    ]
    return asof_join(
        readings.select(*READING_KEY, "energy_demand_mwh"),
        reports.select("facility_id", "line_id", "report_timestamp", *metric_cols),
        key="facility_id",
        left_time="measurement_timestamp",
        right_time="report_timestamp",
        tolerance_hours=tolerance_hours,
        tie_breaker="line_id",
    )
