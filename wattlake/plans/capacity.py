"""Server capacity reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.analytics import capacity
from wattlake.plans.views import Views


def cooling_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hourly cooling alerts into incidents per facility, with duration and severity."""
    views = Views(spark, data_dir)
    return views.of_known_facilities(
        capacity.find_cooling_episodes(views.usable_reports)
    )


def sla_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each facility's monthly availability, days per SLA tier and longest at-risk streak."""
    return capacity.summarize_monthly_sla(Views(spark, data_dir).capacity_summary)


def capacity_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each facility's date ranges with no usable report, to follow up on missing exports."""
    views = Views(spark, data_dir)
    return capacity.find_reporting_gaps(
        views.capacity_summary, views.facilities, views.run_time.date()
    )


def capacity_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report currently available rack space, ranked within each region and rack type."""
    return capacity.compute_rack_headroom(Views(spark, data_dir).reports)


def demand_capacity_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each hourly demand reading to its facility's most recent capacity report."""
    views = Views(spark, data_dir)
    return capacity.attach_latest_report(views.readings, views.reports)
