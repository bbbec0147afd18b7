"""Energy reports across facilities: cost, peaks, load profiles, lineage and feature quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.numbers import sum_or_zero
from wattlake.functions.times import day_of_month_bit, hour_start, month_start
from wattlake.operators.gold import energy_cost
from wattlake.operators.joins import null_safe_join
from wattlake.operators.ranking import top_n_per_key
from wattlake.scratch import materialize

_HIERARCHY = ("facility_region", "facility_metro", "facility_id")
_LEVELS = ("company", "region", "metro", "facility")

# The rank error of an approximate percentile is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 2000

MAIN_FEATURES = (
    "total_energy_mwh",
    "peak_demand_mwh",
    "energy_demand_lag_1d",
    "energy_demand_lag_7d",
    "demand_rolling_7d_avg",
    "avg_server_utilization_pct",
    "avg_pue",
    "avg_network_throughput_gbps",
)


def compute_cost_rollup(kpis: DataFrame) -> DataFrame:
    """Roll up monthly energy and cost at the facility, metro, region and company levels.

    Each node includes its share of its parent's energy and the change in its average daily energy
    from the previous calendar month.
    """
    nodes = materialize(_rollup_monthly_totals(kpis))
    parents = nodes.selectExpr(
        "month", "path AS parent", "total_energy_mwh AS parent_mwh"
    )
    window = Window.partitionBy("path").orderBy("month")
    daily_mwh = F.expr("total_energy_mwh / days")
    prev_daily_mwh = F.when(
        F.lag("month").over(window) == F.add_months("month", -1),
        F.lag(daily_mwh).over(window),
    )
    return (
        nodes.withColumn(
            "daily_change_pct", (F.try_divide(daily_mwh, prev_daily_mwh) - 1) * 100
        )
        .withColumn(
            "parent", F.expr("IF(size(path) > 0, slice(path, 1, size(path) - 1), NULL)")
        )
        .join(parents, ["month", "parent"], "left")
        .select(
            "month",
            F.get(F.lit(list(_LEVELS)), F.size("path")).alias("level"),
            *_HIERARCHY,
            "total_energy_mwh",
            energy_cost("total_energy_mwh").alias("estimated_cost_usd"),
            "facility_count",
            "days",
            F.try_divide("total_energy_mwh", "parent_mwh").alias("share_of_parent"),
            "daily_change_pct",
        )
    )


def _rollup_monthly_totals(kpis: DataFrame) -> DataFrame:
    """Compute monthly totals per hierarchy node. Day bitmasks avoid two distinct counts."""
    return (
        kpis.groupBy(month_start("measurement_date").alias("month"), *_HIERARCHY)
        .agg(
            F.sum("total_energy_mwh").alias("mwh"),
            F.bit_or(day_of_month_bit("measurement_date")).alias("day_set"),
        )
        .rollup("month", *_HIERARCHY)
        .agg(
            F.sum("mwh").alias("total_energy_mwh"),
            F.count("*").alias("facility_count"),
            F.bit_count(F.bit_or("day_set")).cast("bigint").alias("days"),
        )
        .filter("month IS NOT NULL")
        .withColumn("path", F.array_compact(F.array(*_HIERARCHY)))
    )


def find_peak_hours(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hours by total demand per region and month, with their top facility."""
    top_facility = F.min_by("facility_id", F.struct(F.negative("mwh"), "facility_id"))
    metrics = {
        "regional_demand_mwh": F.sum("mwh"),
        "facility_count": F.count("*"),
        "top_facility_id": top_facility,
        "top_facility_share": F.try_divide(F.max("mwh"), F.sum("mwh")),
    }
    region_hours = (
        readings.withColumn("hour_start", hour_start("measurement_timestamp"))
        .groupBy("hour_start", "facility_region", "facility_id")
        .agg(F.sum("energy_demand_mwh").alias("mwh"))
        .groupBy("hour_start", "facility_region")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .withColumn("month", month_start(F.to_date("hour_start")))
    )
    key = ["facility_region", "month"]
    order_by = [F.desc("regional_demand_mwh"), "hour_start"]
    peaks = top_n_per_key(region_hours, key, order_by, top_n, "peak_rank")
    return peaks.select(*key, "peak_rank", "hour_start", *metrics)


def compute_demand_percentiles(readings: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 demand per region and hour of day."""
    percentiles = F.percentile_approx(
        "energy_demand_mwh", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        readings.groupBy("facility_region", "measurement_hour")
        .agg(F.count("*").alias("readings"), percentiles.alias("p"))
        .selectExpr(
            "* EXCEPT (p)", "p[0] AS p50_mwh", "p[1] AS p95_mwh", "p[2] AS p99_mwh"
        )
    )


def build_batch_lineage(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the rows received and used from each Bronze batch for each Gold facility-day.

    ``bronze`` holds all typed Bronze rows, and ``silver`` the readings derived from them.
    """
    day_key = ["facility_id", "measurement_date"]
    key = [*day_key, "bronze_batch_id"]
    received = bronze.withColumn(
        "measurement_date", F.to_date("measurement_timestamp")
    ).select(*key, F.lit(True).alias("is_offer"))
    batches = materialize(
        received.unionByName(
            silver.select(*key, "energy_demand_mwh"), allowMissingColumns=True
        )
        .groupBy(*key)
        .agg(
            F.count("is_offer").alias("rows_offered"),
            F.count("energy_demand_mwh").alias("rows_used"),
            sum_or_zero("energy_demand_mwh").alias("energy_mwh"),
        )
    )
    totals = (
        batches.filter("rows_used > 0")
        .groupBy(*day_key)
        .agg(F.sum("energy_mwh").alias("total"))
    )
    share = F.try_divide("energy_mwh", "total").alias("energy_share")
    return null_safe_join(batches, totals, day_key).select(*batches.columns, share)


def compute_feature_correlations(features: DataFrame) -> DataFrame:
    """Compute each main feature's null count and correlation with next-day demand, per facility."""
    target = "target_next_day_demand_mwh"
    is_complete_pair = F.isnotnull("value") & F.isnotnull(target)
    x = F.when(is_complete_pair, F.col("value"))
    y = F.when(is_complete_pair, F.col(target))
    is_defined = (F.count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # In ANSI mode, ``corr`` raises on a constant column before any guard condition applies.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        features.unpivot(
            ["facility_id", target], list(MAIN_FEATURES), "feature", "value"
        )
        .groupBy("facility_id", "feature")
        .agg(
            F.count_if(F.isnull("value")).alias("null_rows"),
            F.count(x).alias("pairs"),
            F.when(is_defined, correlation).alias("correlation"),
        )
    )
