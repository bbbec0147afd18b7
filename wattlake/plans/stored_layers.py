"""Ingest, quality gate, Silver and Gold as four independently schedulable jobs.

Each job reads its upstream output from ``lake_dir``, fails if it is missing, and writes only its
own tables. Jobs after ingest read only the facility and region lookup tables from ``data_dir``.
Each returns a summary of its output: one row per ``item``, with ``records`` and, where applicable,
``passed``, ``facility_count`` and ``total_energy_mwh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import gold
from wattlake.operators.demand_responses import DEFAULT_DAYS_BACK
from wattlake.operators.quarantine import split_by_flag
from wattlake.operators.unions import union_all, union_labelled
from wattlake.plans import stages
from wattlake.plans.ingest import load_exports, load_responses
from wattlake.plans.views import Views
from wattlake.session import run_concurrently
from wattlake.sources.lakehouse import Lakehouse
from wattlake.sources.tables import MissingTableError

_ENERGY_COLUMNS = {
    "silver_energy": "energy_demand_mwh",
    "facility_energy_kpis": "total_energy_mwh",
    "regional_performance": "total_regional_energy_mwh",
    "ml_features": "total_energy_mwh",
}


def stored_layers_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run ingest, quality gate, Silver and Gold in order on one lakehouse; union their reports."""
    lake_dir = Lakehouse(spark, output_dir).folder
    reports = {
        "ingest": ingest_bronze(spark, lake_dir, data_dir),
        "gate": gate_bronze(spark, lake_dir, data_dir),
        "silver": build_silver(spark, lake_dir, data_dir),
        "gold": build_gold(spark, lake_dir, data_dir),
    }
    return union_labelled("job", reports)


def ingest_bronze(
    spark: SparkSession,
    lake_dir: str,
    data_dir: str,
    *,
    export_dir: str | None = None,
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Overwrite the Bronze energy and capacity tables from demand responses and CSV exports."""
    lake = Lakehouse(spark, lake_dir)
    views = Views(spark, data_dir)
    energy, capacity = run_concurrently(
        spark,
        lambda: load_responses(lake, views, days_back),
        lambda: load_exports(lake, views, "bronze_capacity", export_dir),
    )
    return _summarize_written_tables(bronze_energy=energy, bronze_capacity=capacity)


def gate_bronze(spark: SparkSession, lake_dir: str, data_dir: str) -> DataFrame:
    """Run non-blocking quality checks on the Bronze energy table and quarantine flagged rows."""
    lake = Lakehouse(spark, lake_dir)
    views = Views(spark, data_dir)
    bronze = lake.table("bronze_energy").read()
    report, quarantined_df = run_concurrently(
        spark,
        lambda: stages.store_quality(
            lake, bronze, views.input("grid_regions"), views.run_time
        ),
        lambda: stages.store_quarantine(lake, split_by_flag(bronze)[1], views.run_time),
    )
    check_results = report.selectExpr(
        "check_name AS item", "records_failed AS records", "passed"
    )
    return union_all(
        [check_results, _summarize_written_tables(quarantine=quarantined_df)]
    )


def build_silver(spark: SparkSession, lake_dir: str, data_dir: str) -> DataFrame:
    """Overwrite both Silver tables from the Bronze tables, excluding quarantined rows."""
    lake = Lakehouse(spark, lake_dir)
    views = Views(spark, data_dir)
    valid_energy, _ = split_by_flag(lake.table("bronze_energy").read())
    bronze_capacity = lake.table("bronze_capacity").read()
    if not lake.table("quarantine_energy").exists():
        raise MissingTableError(
            f"the Bronze energy in {lake_dir} has not passed the gate"
        )
    energy, capacity = run_concurrently(
        spark,
        lambda: stages.store_silver_energy(
            lake, valid_energy, views.facilities, views.run_time
        ),
        lambda: stages.store_silver_capacity(
            lake, bronze_capacity, views.facilities, views.run_time
        ),
    )
    return _summarize_written_tables(silver_energy=energy, silver_capacity=capacity)


def build_gold(spark: SparkSession, lake_dir: str, data_dir: str) -> DataFrame:
    """Overwrite the four Gold tables from the Silver tables."""
    lake = Lakehouse(spark, lake_dir)
    views = Views(spark, data_dir)
    kpis = gold.facility_energy_kpis(
        lake.table("silver_energy").read(), views.facilities
    )
    summary = gold.capacity_summary(
        lake.table("silver_capacity").read(), views.facilities
    )
    return _summarize_written_tables(
        **stages.store_gold(lake, kpis, summary, views.run_time)
    )


def _summarize_written_tables(**tables: DataFrame) -> DataFrame:
    def summarize(name: str, df: DataFrame) -> DataFrame:
        facility_count = (
            "count(DISTINCT facility_id)" if "facility_id" in df.columns else "NULL"
        )
        total_energy = (
            f"sum({_ENERGY_COLUMNS[name]})" if name in _ENERGY_COLUMNS else "NULL"
        )
        return df.selectExpr(
            "count(*) AS records",
            "boolean(NULL) AS passed",
            f"bigint({facility_count}) AS facility_count",
            f"double({total_energy}) AS total_energy_mwh",
        )

    return union_labelled(
        "item", {name: summarize(name, df) for name, df in tables.items()}
    )
