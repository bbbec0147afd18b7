"""Energy demand reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.analytics import energy, series
from wattlake.plans.views import Views


def energy_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each hourly demand reading with its validity interval."""
    return series.build_revision_history(Views(spark, data_dir).typed_readings)


def gold_batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Gold facility-day to the Bronze batches of its candidate and selected readings."""
    views = Views(spark, data_dir)
    return energy.build_batch_lineage(views.typed_readings, views.readings)


def energy_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing hours in each demand series, to plan backfills."""
    views = Views(spark, data_dir)
    return views.of_known_facilities(series.find_gaps(views.typed_readings))


def energy_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each demand series to one row per hour, interpolating and flagging short gaps."""
    return series.fill_gaps(Views(spark, data_dir).readings)


def demand_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly demand that deviates from the same hour of day over the previous two weeks."""
    views = Views(spark, data_dir)
    return views.of_known_facilities(series.find_anomalies(views.usable_readings))


def energy_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly energy and cost from facilities to metros, regions and the company."""
    return energy.compute_cost_rollup(Views(spark, data_dir).energy_kpis)


def regional_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's five highest-demand hours per month and the top facility in each."""
    return energy.find_peak_hours(Views(spark, data_dir).readings)


def demand_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand percentiles per region and hour of day, as a load profile for planning."""
    return energy.compute_demand_percentiles(Views(spark, data_dir).readings)


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each main forecasting feature's completeness and target correlation per facility."""
    return energy.compute_feature_correlations(Views(spark, data_dir).features)
