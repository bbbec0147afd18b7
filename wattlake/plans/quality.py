"""Jobs that validate Bronze, quarantine invalid rows and report on dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import silver_capacity, silver_energy, suites
from wattlake.operators.export_lines import (
    nullify_non_finite,
    find_duplicate_capacity_lines,
)
from wattlake.operators.facilities import count_unknown_facilities
from wattlake.operators.promotion import compute_promotion_totals
from wattlake.operators.quality import add_failed_checks, add_suite_summary, run_checks
from wattlake.operators.quarantine import (
    add_quarantine_audit,
    reevaluate_quarantined,
    split_by_flag,
)
from wattlake.operators.unions import union_labelled
from wattlake.plans import stages
from wattlake.plans.views import Views
from wattlake.settings import Settings
from wattlake.sources.inputs import read_input, read_input_with_inferred_schema
from wattlake.sources.lakehouse import Lakehouse


def energy_quality_suite(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the Bronze energy checks and report whether the data can be promoted.

    Stores the report, along with each invalid facility id and its row count.
    """
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    bronze = views.input("energy_readings")
    grid_regions = views.input("grid_regions")
    return stages.store_quality(lake, bronze, grid_regions, views.run_time)


def capacity_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capacity checks on each daily export."""
    views = Views(spark, data_dir)
    checks = suites.capacity_checks(views.facilities)
    group_cols = ["export_date"]
    results = run_checks(views.input("capacity_reports"), checks, group_cols)
    return add_suite_summary(results, group_cols).selectExpr(
        *group_cols,
        "check_name",
        "records_failed",
        "passed",
        "records_checked AS lines",
        "overall_passed",
    )


def billing_quality_suite(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the billing lines, quarantine those that fail and report the affected revenue."""
    views = Views(spark, data_dir)
    checks = suites.billing_checks(views.facilities)
    lines = add_failed_checks(
        nullify_non_finite(views.input("billing_records")), checks
    )
    failing = add_quarantine_audit(
        lines.filter("size(failed_checks) > 0"), views.run_time
    )
    quarantine = (
        Lakehouse(spark, output_dir).table("quarantine_billing").replace(failing)
    )
    # The quarantine holds every failing line and all its duplicates, so checking it gives the same
    # failure counts as checking the full input.
    return run_checks(quarantine, checks, amount="daily_revenue_usd").selectExpr(
        "check_name",
        "records_failed",
        "passed",
        "amount_affected AS revenue_affected_usd",
    )


def energy_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine Bronze energy rows flagged as invalid, and return each row's destination."""
    clean, rejected = split_by_flag(
        read_input_with_inferred_schema(spark, data_dir, "energy_readings")
    )
    lake = Lakehouse(spark, output_dir)
    quarantined = stages.store_quarantine(lake, rejected, Settings.of(spark).run_time)
    return union_labelled(
        "destination", {"clean": clean, "quarantine": quarantined}
    ).select(
        *clean.columns, "destination", "_quarantine_reason", "_quarantine_timestamp"
    )


def quarantine_reprocess(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the energy quarantine table and re-evaluate each quarantined row."""
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    clean, rejected = split_by_flag(views.input("energy_readings"))
    stages.store_quarantine(lake, rejected, views.run_time)
    return reevaluate_quarantined(
        lake.table("quarantine_energy").read(), clean, views.facilities
    )


def promotion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile energy and capacity row counts between Bronze and Silver."""
    views = Views(spark, data_dir)
    energy = silver_energy.promotion_report(views.typed_readings, views.facilities)
    capacity = silver_capacity.build_promotion_report(views.typed_reports)
    return union_labelled(
        "dataset",
        {
            "energy": compute_promotion_totals(energy),
            "capacity": compute_promotion_totals(capacity),
        },
    )


def unknown_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facility ids in each feed that are missing from the facilities table."""
    views = Views(spark, data_dir)
    feeds = {
        "energy": "energy_readings",
        "capacity": "capacity_reports",
        "billing": "billing_records",
    }
    unknown_by_feed = {
        name: count_unknown_facilities(views.input(table), views.facilities)
        for name, table in feeds.items()
    }
    return union_labelled("dataset", unknown_by_feed)


def capacity_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines in the capacity exports."""
    return find_duplicate_capacity_lines(
        read_input(spark, data_dir, "capacity_reports")
    )
