"""Jobs that build and refresh the Gold tables."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.analytics import power, scorecard
from wattlake.functions.times import wall_clock_literal
from wattlake.operators import gold
from wattlake.operators.changes import diff_kpis
from wattlake.operators.silver_energy import (
    cast_readings,
    select_core_columns,
    usable_readings,
)
from wattlake.plans import stages
from wattlake.plans.views import Views
from wattlake.sources.batches import Scope
from wattlake.sources.lakehouse import Lakehouse


def facility_energy_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily energy KPIs of each facility."""
    views = Views(spark, data_dir)
    return gold.add_gold_audit(
        views.energy_kpis, "facility_energy_kpis", views.run_time
    )


def regional_performance(
    spark: SparkSession, data_dir: str, *, usd_per_kwh: float = gold.USD_PER_KWH
) -> DataFrame:
    """Compute the daily energy use and estimated cost of each business region."""
    views = Views(spark, data_dir)
    regional_kpis = gold.regional_performance(views.energy_kpis, usd_per_kwh)
    return gold.add_gold_audit(regional_kpis, "regional_performance", views.run_time)


def capacity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily utilization, cooling, network and SLA metrics of each facility."""
    views = Views(spark, data_dir)
    return gold.add_gold_audit(
        views.capacity_summary, "capacity_summary", views.run_time
    )


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for next-day demand forecasts, sorted by facility and date."""
    views = Views(spark, data_dir)
    sorted_features = views.features.orderBy("facility_id", "date")
    return gold.add_gold_audit(sorted_features, "ml_features", views.run_time)


def metered_energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power sensor readings into each facility's daily energy, cost and peak load."""
    views = Views(spark, data_dir)
    return views.of_known_facilities(
        power.aggregate_daily_metered_energy(views.sensor_readings, views.run_time)
    )


def facility_daily_scorecard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Gold table of each facility's daily demand, power, capacity and revenue."""
    views = Views(spark, data_dir)
    metered = power.aggregate_daily_metered_energy(
        views.sensor_readings, views.run_time
    )
    daily_scorecard = scorecard.build_daily_scorecard(
        views.energy_kpis,
        views.capacity_summary,
        metered,
        views.billing_lines,
        views.facilities,
    )
    with_audit = gold.add_gold_audit(
        daily_scorecard, "facility_daily_scorecard", views.run_time
    )
    table = Lakehouse(spark, output_dir).table("gold_facility_daily_scorecard")
    return table.replace(with_audit).drop(*gold.AUDIT_COLUMNS)


def gold_late_data_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    recent_days: int = 7,
) -> DataFrame:
    """Incrementally refresh the Gold dates affected by recent ingestion, and return the KPI diff.

    Gold is first built from the readings ingested before the last ``recent_days`` days (counting
    today). Only the partitions affected by readings ingested since then are rebuilt, from a log of
    typed readings. A snapshot of the initial build is kept, so a rerun repeats only the refresh
    and returns the same diff.
    """
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    cutoff = datetime.combine(views.run_time.date(), time.min) - timedelta(
        days=recent_days - 1
    )
    is_recent = (
        F.col("bronze_ingestion_timestamp") >= wall_clock_literal(cutoff)
    ).eqNullSafe(True)
    energy_log = stages.open_energy_log(lake, f"energy_gold_log_{cutoff:%Y%m%d}")
    initial_snapshot = lake.table(f"energy_kpis_before_{cutoff:%Y%m%d}")
    kpis = lake.table("gold_facility_energy_kpis")

    def load_readings(scope: Scope) -> DataFrame:
        return usable_readings(energy_log.read(scope))

    def refresh(scope: Scope) -> None:
        facilities = views.facilities
        run_time = views.run_time
        stages.refresh_energy_gold(
            lake, energy_log, scope, load_readings, facilities, run_time
        )

    def append_to_log(typed_readings: DataFrame, batch_id: str) -> list[str]:
        return energy_log.append(
            stages.to_log_schema(select_core_columns(typed_readings)), batch_id
        )

    if not initial_snapshot.exists():
        append_to_log(views.typed_readings.filter(~is_recent), "earlier")
        refresh(None)
        initial_snapshot.replace(kpis.read())
    # Timestamp strings sort chronologically unless space-padded, so this predicate lets the scan
    # skip older files.
    ingestion_ts = F.col("_ingestion_timestamp")
    may_be_recent = (ingestion_ts >= f"{cutoff:%Y-%m-%d}") | ingestion_ts.startswith(
        " "
    )
    recent = cast_readings(views.input("energy_readings").filter(may_be_recent)).filter(
        is_recent
    )
    refresh(append_to_log(recent, "recent"))
    return diff_kpis(initial_snapshot.read(), kpis.read())
