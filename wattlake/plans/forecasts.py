"""Model training and forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.models import (
    backtest,
    baseline,
    cooling,
    daily_demand,
    load_shapes,
    sla_risk,
    smoothing,
)
from wattlake.models.point_in_time import build_training_set
from wattlake.plans.views import Views
from wattlake.sources.lakehouse import Lakehouse


def demand_robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline demand by iteratively removing outliers until none remain."""
    views = Views(spark, data_dir)
    return views.of_known_facilities(
        baseline.compute_robust_baselines(views.usable_readings)
    )


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time forecasting features using only data available at each day's end."""
    views = Views(spark, data_dir)
    return build_training_set(views.typed_readings, views.facilities)


def load_shape_clusters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster daily demand curves into four load shapes, and store the centroids."""
    views = Views(spark, data_dir)
    shapes = views.of_known_facilities(
        load_shapes.compute_daily_shapes(views.usable_readings)
    )
    assignments, centroids = load_shapes.cluster_shapes(shapes)
    Lakehouse(spark, output_dir).table("load_shapes").replace(centroids)
    return assignments


def next_day_demand_forecast(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train and save the next-day demand model, and store its forecasts for the last week."""
    lake = Lakehouse(spark, output_dir)
    features = Views(spark, data_dir).features
    forecast = daily_demand.train_and_forecast(
        features, lake.path("models/next_day_demand")
    )
    return lake.table("demand_forecast").replace(forecast)


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a demand regression, refitted daily, against two baselines over the last week."""
    return backtest.backtest_forecasts(Views(spark, data_dir).features)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' hourly demand for the next 24 hours using exponential smoothing."""
    views = Views(spark, data_dir)
    return views.of_known_facilities(
        smoothing.forecast_hourly_demand(views.usable_readings)
    )


def facility_pue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-facility model of power usage effectiveness (PUE) on load and temperature."""
    views = Views(spark, data_dir)
    return views.of_known_facilities(cooling.fit_pue_models(views.usable_reports))


def sla_risk_forecast(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train and save the SLA risk model, and score each facility's last week."""
    model_dir = Lakehouse(spark, output_dir).path("models/sla_risk")
    return sla_risk.train_and_forecast(
        Views(spark, data_dir).capacity_summary, model_dir
    )
