"""The four Gold tables: daily energy KPIs, regional cost, capacity summary and model features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import ColumnLike, as_column
from wattlake.functions.numbers import percent, round_half_even

# The electricity price, and the minimum mean daily availability for each SLA tier.
USD_PER_KWH = 0.08
PLATINUM_AVAILABILITY_PCT = 99.9
GOLD_AVAILABILITY_PCT = 99.0

AUDIT_COLUMNS = ("_gold_layer", "_gold_table", "_gold_build_timestamp")

# Feature columns selected from the energy KPIs and the capacity summary.
ENERGY_FEATURES = (
    "total_energy_mwh",
    "avg_hourly_demand_mwh",
    "peak_demand_mwh",
    "peak_to_avg_ratio",
    "demand_volatility",
    "high_demand_hour_count",
    "peak_hour_count",
    "weekend_hour_count",
)
CAPACITY_FEATURES = (
    "avg_server_utilization_pct",
    "avg_pue",
    "avg_network_throughput_gbps",
    "avg_availability_pct",
    "high_utilization_hours",
    "cooling_alert_hours",
)


def energy_cost(mwh: ColumnLike, usd_per_kwh: float = USD_PER_KWH) -> Column:
    """Return the estimated energy cost in USD, without rounding."""
    return as_column(mwh) * 1000 * usd_per_kwh


def sla_tier(availability_pct: Column) -> Column:
    """Classify availability as ``platinum``, ``gold`` or ``at_risk``, or ``unknown`` if null."""
    return (
        F.when(availability_pct >= PLATINUM_AVAILABILITY_PCT, "platinum")
        .when(availability_pct >= GOLD_AVAILABILITY_PCT, "gold")
        .when(availability_pct.isNotNull(), "at_risk")
        .otherwise("unknown")
    )


def facility_energy_kpis(readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Aggregate Silver energy into daily KPIs per known facility, across all its grid regions."""
    mean_col = "avg_hourly_demand_mwh"
    return (
        readings.groupBy("facility_id", "measurement_date")
        .agg(
            F.sum("energy_demand_mwh").alias("total_energy_mwh"),
            F.avg("energy_demand_mwh").alias(mean_col),
            F.max("energy_demand_mwh").alias("peak_demand_mwh"),
            F.min("energy_demand_mwh").alias("min_demand_mwh"),
            F.stddev_samp("energy_demand_mwh").alias("demand_std_dev"),
            F.count_if("is_peak_hour").alias("peak_hour_count"),
            F.count_if("is_weekend").alias("weekend_hour_count"),
            F.expr("count_if(demand_tier = 'high') AS high_demand_hour_count"),
            F.count("*").alias("data_points"),
        )
        .withColumns(
            {
                "peak_to_avg_ratio": round_half_even(
                    F.try_divide("peak_demand_mwh", mean_col), 3
                ),
                "demand_volatility": round_half_even(
                    F.try_divide("demand_std_dev", mean_col), 3
                ),
                "data_completeness_pct": percent("data_points", F.lit(24), 1),
            }
        )
        .transform(_join_facilities, facilities)
    )


def regional_performance(
    kpis: DataFrame, usd_per_kwh: float = USD_PER_KWH
) -> DataFrame:
    """Aggregate daily energy and estimated cost per business region.

    Averages weight all facilities equally.
    """
    cost = round_half_even(energy_cost("total_regional_energy_mwh", usd_per_kwh), 2)
    return (
        kpis.groupBy("facility_region", "measurement_date")
        .agg(
            F.sum("total_energy_mwh").alias("total_regional_energy_mwh"),
            F.avg("avg_hourly_demand_mwh").alias("avg_facility_demand_mwh"),
            F.max("peak_demand_mwh").alias("peak_facility_demand_mwh"),
            F.count("*").alias("facility_count"),
            _fixed_point_mean("peak_to_avg_ratio", 3).alias("avg_peak_to_avg_ratio"),
            _fixed_point_mean("data_completeness_pct", 1).alias(
                "avg_data_completeness_pct"
            ),
        )
        .withColumns(
            {
                "estimated_daily_cost_usd": cost,
                "cost_per_facility_usd": round_half_even(
                    cost / F.col("facility_count"), 2
                ),
            }
        )
    )


def capacity_summary(reports: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return :func:`aggregate_daily_capacity` for known facilities, enriched with their metro."""
    return _join_facilities(
        aggregate_daily_capacity(reports), facilities.drop("facility_region")
    )


def aggregate_daily_capacity(reports: DataFrame) -> DataFrame:
    """Aggregate Silver capacity into daily utilization, cooling, network and SLA tier per facility.

    The ``*_hours`` columns count reports, so they can exceed 24 with multiple rack types. Server
    totals use the daily maximum, since every report is a snapshot of the same servers.
    """
    report_date = F.to_date("report_timestamp").alias("report_date")
    return (
        reports.groupBy("facility_id", report_date)
        .agg(
            F.avg("server_utilization_pct").alias("avg_server_utilization_pct"),
            F.max("server_utilization_pct").alias("max_server_utilization_pct"),
            F.avg("cooling_temp_celsius").alias("avg_cooling_temp_celsius"),
            F.max("cooling_temp_celsius").alias("max_cooling_temp_celsius"),
            F.avg("cooling_efficiency_pue").alias("avg_pue"),
            F.avg("network_throughput_gbps").alias("avg_network_throughput_gbps"),
            F.max("network_throughput_gbps").alias("peak_network_throughput_gbps"),
            _fixed_point_mean("availability_pct", 2).alias("avg_availability_pct"),
            F.count_if("is_high_utilization").alias("high_utilization_hours"),
            F.count_if("is_cooling_alert").alias("cooling_alert_hours"),
            F.count_if("is_pue_efficient").alias("pue_efficient_hours"),
            F.max("active_servers").alias("total_active_servers"),
            F.max("failed_servers").alias("total_failed_servers"),
        )
        .withColumn("sla_tier", sla_tier(F.col("avg_availability_pct")))
    )


def join_energy_and_capacity(kpis: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join energy features to capacity features on facility and ``date``."""
    energy = kpis.selectExpr(
        "facility_id", "measurement_date AS date", *ENERGY_FEATURES
    )
    capacity = summary.selectExpr(
        "facility_id", "report_date AS date", *CAPACITY_FEATURES
    )
    return energy.join(capacity, ["facility_id", "date"], "left")


def add_demand_history(days: DataFrame) -> DataFrame:
    """Add lag features, a rolling mean and the next-day target for each facility's daily total.

    Offsets count rows, not calendar days, so missing dates are skipped. Each window partition has
    one row per day, regardless of the facility's size.
    """
    total_col = "total_energy_mwh"
    facility_window = Window.partitionBy("facility_id").orderBy("date")
    rolling_window = facility_window.rowsBetween(-6, Window.currentRow)
    return days.withColumns(
        {
            "energy_demand_lag_1d": F.lag(total_col, 1).over(facility_window),
            "energy_demand_lag_7d": F.lag(total_col, 7).over(facility_window),
            "demand_rolling_7d_avg": round_half_even(
                F.avg(total_col).over(rolling_window), 2
            ),
            "target_next_day_demand_mwh": F.lead(total_col).over(facility_window),
        }
    )


def ml_features(kpis: DataFrame, summary: DataFrame) -> DataFrame:
    """Build the feature table for next-day demand forecasting. Row order is not guaranteed."""
    return add_demand_history(join_energy_and_capacity(kpis, summary))


def add_gold_audit(df: DataFrame, table_name: str, run_time: datetime) -> DataFrame:
    """Add the Gold audit columns: layer, table name and build timestamp."""
    audit_values = "gold", table_name, run_time.isoformat()
    return df.withColumns(
        dict(zip(AUDIT_COLUMNS, map(F.lit, audit_values), strict=True))
    )


def _join_facilities(days: DataFrame, facilities: DataFrame) -> DataFrame:
    """Inner-join daily aggregates to the facility dimension, with the facility columns first.

    The join runs after aggregation, so a dimension that is too large to broadcast causes a shuffle
    of daily rows rather than individual readings.
    """
    daily_cols = days.drop("facility_id").columns
    return days.join(facilities, "facility_id").selectExpr(
        *facilities.columns, *daily_cols
    )


def _fixed_point_mean(column: str, decimal_places: int) -> Column:
    """Average fixed-point values, scaling them to whole numbers so that the sum is exact.

    A plain ``avg`` depends on summation order, enough to move a day across an SLA threshold.
    """
    scale = 10.0**decimal_places
    return F.try_divide(F.sum(F.rint(F.col(column) * scale)), F.count(column) * scale)
