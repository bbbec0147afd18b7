"""Pipeline jobs that run multiple layers in sequence.

``days_back`` is the lookback window for demand responses. ``export_dir`` is the directory of
delivered CSV exports; if omitted, the exports are first generated from the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.numbers import percent
from wattlake.operators import gold
from wattlake.operators.demand_responses import DEFAULT_DAYS_BACK
from wattlake.operators.profiles import profile_coverage, profile_gold
from wattlake.operators.silver_capacity import cast_reports, usable_reports
from wattlake.operators.silver_energy import cast_readings, usable_readings
from wattlake.operators.unions import union_labelled
from wattlake.plans import stages
from wattlake.plans.ingest import load_exports, load_responses
from wattlake.plans.views import Views
from wattlake.session import run_concurrently
from wattlake.sources.lakehouse import Lakehouse

# The (entity, date, energy) column names for each Gold table.
_GOLD_COLUMNS = {
    "facility_energy_kpis": ("facility_id", "measurement_date", "total_energy_mwh"),
    "regional_performance": (
        "facility_region",
        "measurement_date",
        "total_regional_energy_mwh",
    ),
    "capacity_summary": ("facility_id", "report_date", None),
    "ml_features": ("facility_id", "date", "total_energy_mwh"),
}


def sources_to_silver_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    export_dir: str | None = None,
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Load all three sources, promote energy and capacity, and profile the five output tables."""
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    (bronze_energy, silver_energy), (bronze_capacity, silver_capacity), billing = (
        run_concurrently(
            spark,
            lambda: _build_energy_layers(lake, views, days_back),
            lambda: _build_capacity_layers(lake, views, export_dir),
            lambda: load_exports(lake, views, "bronze_billing", export_dir),
        )
    )
    bronze = _profile_layer(
        energy=bronze_energy, capacity=bronze_capacity, billing=billing
    )
    silver = _profile_layer(energy=silver_energy, capacity=silver_capacity)
    bronze_row_count = F.lag("row_count").over(
        Window.partitionBy("table_name").orderBy("layer")
    )
    profiles = union_labelled("layer", {"bronze": bronze, "silver": silver})
    return profiles.withColumn(
        "retention_pct", percent("row_count", bronze_row_count, 1)
    )


def silver_to_gold_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build and write all four Gold tables, and return their profiles."""
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    tables = stages.store_gold(
        lake, views.energy_kpis, views.capacity_summary, views.run_time
    )
    return _profile_gold(tables)


def sources_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    export_dir: str | None = None,
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Run Bronze, Silver and Gold from responses and exports, and return the ML feature table.

    Bronze and Gold are written to storage. Silver is not materialized, so its deduplication
    shuffles only the columns Gold needs. The ``gold_report`` table records each Gold table's row
    and column counts.
    """
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    energy, capacity = run_concurrently(
        spark,
        lambda: load_responses(lake, views, days_back),
        lambda: load_exports(lake, views, "bronze_capacity", export_dir),
    )
    kpis = gold.facility_energy_kpis(
        usable_readings(cast_readings(energy)), views.facilities
    )
    summary = gold.capacity_summary(
        usable_reports(cast_reports(capacity)), views.facilities
    )
    tables = stages.store_gold(lake, kpis, summary, views.run_time)
    lake.table("gold_report").replace(_profile_gold(tables))
    return tables["ml_features"].orderBy("facility_id", "date")


def _build_energy_layers(
    lake: Lakehouse, views: Views, days_back: int
) -> tuple[DataFrame, DataFrame]:
    bronze = load_responses(lake, views, days_back)
    return bronze, stages.store_silver_energy(
        lake, bronze, views.facilities, views.run_time
    )


def _build_capacity_layers(
    lake: Lakehouse, views: Views, export_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    bronze = load_exports(lake, views, "bronze_capacity", export_dir)
    return bronze, stages.store_silver_capacity(
        lake, bronze, views.facilities, views.run_time
    )


def _profile_layer(**tables: DataFrame) -> DataFrame:
    profiles = {name: profile_coverage(df) for name, df in tables.items()}
    return union_labelled("table_name", profiles)


def _profile_gold(tables: dict[str, DataFrame]) -> DataFrame:
    profiles = {
        name: profile_gold(df, *_GOLD_COLUMNS[name]) for name, df in tables.items()
    }
    return union_labelled("table_name", profiles)
