"""Bronze ingestion jobs and ingestion reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import demand_responses
from wattlake.operators.demand_responses import DEFAULT_DAYS_BACK, DEFAULT_PAGE_SIZE
from wattlake.operators.export_lines import AUDIT_COLUMNS
from wattlake.operators.profiles import profile_bronze_energy
from wattlake.plans import stages
from wattlake.plans.views import Views
from wattlake.sources.exports import BILLING_EXPORTS, CAPACITY_EXPORTS, write_exports
from wattlake.sources.inputs import read_input
from wattlake.sources.lakehouse import Lakehouse

# Maps each CSV-sourced Bronze table to its input table and export feed.
_CSV_SOURCES = {
    "bronze_capacity": ("capacity_reports", CAPACITY_EXPORTS),
    "bronze_billing": ("billing_records", BILLING_EXPORTS),
}


def energy_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Load the landed demand responses of all regions into the Bronze energy snapshot."""
    return load_responses(
        Lakehouse(spark, output_dir), Views(spark, data_dir), days_back
    )


def capacity_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    export_dir: str | None = None,
    days_back: int | None = None,
) -> DataFrame:
    """Write the daily server-capacity CSV exports and load them into Bronze.

    If ``export_dir`` is set, the existing exports in that directory are loaded instead.
    ``days_back`` limits the load to that many days, including today.
    """
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    bronze = load_exports(
        lake, views, "bronze_capacity", export_dir, days_back, compressed=False
    )
    return bronze.select(*CAPACITY_EXPORTS.schema.names, *AUDIT_COLUMNS)


def billing_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    export_dir: str | None = None,
    days_back: int | None = None,
) -> DataFrame:
    """Write the daily billing CSV exports and load them into Bronze.

    If ``export_dir`` is set, the existing exports in that directory are loaded instead.
    ``days_back`` limits the load to that many days, including today.
    """
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    bronze = load_exports(
        lake, views, "bronze_billing", export_dir, days_back, compressed=False
    )
    return bronze.select(*BILLING_EXPORTS.schema.names, *AUDIT_COLUMNS)


def energy_response_audit(
    spark: SparkSession, data_dir: str, *, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Report each demand response's parse status and the outcome of its records."""
    responses = read_input(spark, data_dir, "energy_responses")
    return demand_responses.audit_responses(responses, days_back)


def energy_first_n(
    spark: SparkSession, data_dir: str, *, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first page of demand records of each grid region, earliest period first."""
    records = demand_responses.extract_demand_records(
        read_input(spark, data_dir, "energy_responses")
    )
    return demand_responses.get_first_page(records, page_size)


def energy_ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile Bronze energy: its size, coverage, period range and valid rows."""
    return profile_bronze_energy(read_input(spark, data_dir, "energy_readings"))


def load_responses(lake: Lakehouse, views: Views, days_back: int) -> DataFrame:
    """Load the input demand responses into Bronze energy, and return that table."""
    responses = views.input("energy_responses")
    grid_regions = views.input("grid_regions")
    return stages.store_bronze_energy(lake, responses, grid_regions, days_back)


def load_exports(
    lake: Lakehouse,
    views: Views,
    table_name: str,
    export_dir: str | None,
    days_back: int | None = None,
    *,
    compressed: bool = True,
) -> DataFrame:
    """Load a Bronze table from a directory of daily exports, and return it.

    If ``export_dir`` is None, the exports are first written from the input table to ``exports``.
    Pass ``compressed=False`` if those files are meant for downstream consumers.
    """
    input_table, feed = _CSV_SOURCES[table_name]
    if export_dir is None:
        export_dir = lake.path("exports")
        write_exports(views.input(input_table), feed, export_dir, compressed=compressed)
    return stages.store_bronze_lines(
        lake, table_name, feed, export_dir, views.run_time, days_back
    )
