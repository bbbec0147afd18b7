"""Data quality reports for demand time series: gaps, anomalies and revisions.

A series consists of the readings for one facility from one grid region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import all_not_null, with_column_once
from wattlake.functions.times import hour_start, hours, whole_hours_between
from wattlake.operators.history import build_version_history
from wattlake.operators.joins import null_safe_join
from wattlake.operators.silver_energy import (
    READING_KEY,
    SERIES_KEY,
    is_valid_reading,
    get_latest_readings,
)


def find_gaps(bronze: DataFrame) -> DataFrame:
    """Return one row per range of hours missing from a Silver series between two valid hours.

    ``rejected_hours`` counts the hours in the gap that exist in Bronze, i.e. the delivered hours
    between the two valid ones. The remaining hours were never delivered.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    delivered = (
        get_latest_readings(bronze.filter(all_not_null(*READING_KEY)))
        .groupBy(*SERIES_KEY, hour_start("measurement_timestamp").alias("hour"))
        .agg(F.bool_or(is_valid_reading()).alias("is_present"))
        .withColumn("delivery", F.row_number().over(window).cast("bigint"))
    )
    previous_hour = F.lag("hour").over(window)
    gaps = delivered.filter("is_present").select(
        *SERIES_KEY,
        (previous_hour + hours(1)).alias("gap_start"),
        (F.col("hour") - hours(1)).alias("gap_end"),
        (whole_hours_between(previous_hour, "hour") - 1).alias("missing_hours"),
        (F.col("delivery") - F.lag("delivery").over(window) - 1).alias(
            "rejected_hours"
        ),
    )
    return gaps.filter("missing_hours > 0")


def fill_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each series to one row per hour, from its first reading to its last.

    ``fill_state`` is ``observed``, ``interpolated`` (linearly, for gaps of at most
    ``max_gap_hours``) or ``missing``.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    hours_to_next = whole_hours_between("hour", F.lead("hour").over(window))
    observed = (
        readings.filter("source_region IS NOT NULL")
        .groupBy(*SERIES_KEY, hour_start("measurement_timestamp").alias("hour"))
        .agg(F.avg("energy_demand_mwh").alias("mwh"))
        .withColumns(
            {
                "next_mwh": F.lead("mwh").over(window),
                "step": F.coalesce(hours_to_next, F.lit(1)),
            }
        )
    )
    # Explode gaps by day, then by hour, so that an outlier date cannot create a huge array.
    daily = observed.selectExpr("*", "explode(sequence(0, step - 1, 24)) AS day")
    hourly = daily.selectExpr(
        "*", "explode(sequence(day, least(day + 23, step - 1))) AS ahead"
    )
    is_observed = F.col("ahead") == 0
    is_short_gap = F.col("step") <= max_gap_hours + 1
    demand = F.when(is_observed, F.col("mwh")).when(
        is_short_gap, F.expr("mwh + (next_mwh - mwh) * ahead / step")
    )
    state = (
        F.when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return hourly.select(
        *SERIES_KEY,
        (F.col("hour") + hours(F.col("ahead"))).alias("hour_start"),
        demand.alias("demand_mwh"),
        state.alias("fill_state"),
    )


def find_anomalies(
    readings: DataFrame,
    baseline_days: int = 14,
    min_points: int = 7,
    max_z: float = 3.0,
) -> DataFrame:
    """Return readings whose absolute z-score exceeds ``max_z``.

    Baselines cover the same hour of the preceding days and are computed from hourly summary
    statistics. Only the few hours with an outlying min or max are joined back to their readings.
    """
    hour_key = [*SERIES_KEY, "measurement_hour", "measurement_date"]
    baseline_cols = ["baseline_points", "baseline_mean_mwh", "baseline_std_mwh"]
    max_deviation = F.expr(
        "greatest(high - baseline_mean_mwh, baseline_mean_mwh - low)"
    )
    candidate_hours = (
        _compute_hourly_baselines(readings, baseline_days)
        .filter(F.col("baseline_points") >= min_points)
        .filter(F.try_divide(max_deviation, "baseline_std_mwh") > max_z)
        .select(*hour_key, *baseline_cols)
    )
    z_score = F.expr(
        "try_divide(energy_demand_mwh - baseline_mean_mwh, baseline_std_mwh)"
    )
    return (
        null_safe_join(readings, candidate_hours, hour_key)
        .select(
            *READING_KEY, "energy_demand_mwh", *baseline_cols, z_score.alias("z_score")
        )
        .filter(F.abs("z_score") > max_z)
        .withColumn("direction", F.expr("IF(z_score > 0, 'spike', 'drop')"))
    )


def _compute_hourly_baselines(readings: DataFrame, baseline_days: int) -> DataFrame:
    """Compute min, max and rolling baseline per series and hour, excluding constant baselines."""
    window = Window.partitionBy(*SERIES_KEY, "measurement_hour").orderBy("day_number")
    lookback_window = window.rangeBetween(-baseline_days, -1)
    # Center the sum of squares on the window mean to avoid catastrophic cancellation.
    sum_squares = (
        "aggregate(days, 0D, (total, day) ->"
        " total + day.n * (day.variance + pow(day.mean - baseline_mean_mwh, 2)))"
    )
    stddev = F.expr(f"sqrt(try_divide({sum_squares}, baseline_points - 1))")
    offset = "aggregate(days, 0D, (sum, day) -> sum + day.n * (day.mean - floor)) / baseline_points"
    return (
        readings.groupBy(*SERIES_KEY, "measurement_hour", "measurement_date")
        .agg(
            F.count("*").alias("n"),
            F.avg("energy_demand_mwh").alias("mean"),
            F.var_pop("energy_demand_mwh").alias("variance"),
            F.min("energy_demand_mwh").alias("low"),
            F.max("energy_demand_mwh").alias("high"),
        )
        .withColumn("day_number", F.unix_date("measurement_date"))
        .withColumns(
            {
                "days": F.collect_list(F.struct("n", "mean", "variance")).over(
                    lookback_window
                ),
                "baseline_points": F.sum("n").over(lookback_window),
                "floor": F.min("low").over(lookback_window),
                "ceiling": F.max("high").over(lookback_window),
            }
        )
        .filter("floor < ceiling")
        .transform(with_column_once, "baseline_mean_mwh", F.expr(f"floor + {offset}"))
        .transform(with_column_once, "baseline_std_mwh", stddev)
    )


def build_revision_history(bronze: DataFrame) -> DataFrame:
    """Return one row per version of each hour's demand, with its validity in ingestion time."""
    demand_col = "energy_demand_mwh"
    ingested_col = "bronze_ingestion_timestamp"
    first_non_null = F.min_by(
        demand_col, F.when(F.isnotnull(demand_col), F.col("reading_id"))
    )
    snapshots = (
        with_column_once(bronze, ingested_col, F.col(ingested_col))
        .filter(all_not_null(*READING_KEY, ingested_col))
        .groupBy(*READING_KEY, ingested_col)
        .agg(first_non_null.alias(demand_col))
        .filter(all_not_null(demand_col))
    )
    return build_version_history(
        snapshots, READING_KEY, ingested_col, demand_col
    ).selectExpr(
        "facility_id",
        "source_region AS eia_region",
        "measurement_timestamp",
        "version_number",
        "valid_from",
        "valid_to",
        demand_col,
        f"{demand_col} - previous_value AS change_mwh",
    )
