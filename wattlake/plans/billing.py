"""Billing and customer reporting jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from wattlake.analytics import accounts, billing
from wattlake.plans.views import Views
from wattlake.sources.inputs import read_input


def billing_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and receivables by region and contract type."""
    views = Views(spark, data_dir)
    return billing.summarize_revenue(views.billing_lines, views.facilities)


def billing_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new, churned, expanding and contracting customers per facility from export to export."""
    views = Views(spark, data_dir)
    return billing.compute_daily_movements(views.billing_lines, _skewed_days(views))


def customer_energy_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each facility's energy and cost to its customers by contracted power."""
    views = Views(spark, data_dir)
    return billing.allocate_energy(
        views.billing_lines, views.energy_kpis, _skewed_days(views)
    )


def revenue_at_sla_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each customer's revenue was billed on days with a missed SLA."""
    views = Views(spark, data_dir)
    lines = views.billing_lines
    return billing.compute_revenue_at_risk(
        lines, views.capacity_summary, _skewed_days(views)
    )


def contract_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each facility's contracted racks, power and revenue over the next 36 months."""
    views = Views(spark, data_dir)
    records = views.input("billing_records")
    return billing.contract_runoff(records, views.facilities, views.run_time.date())


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct counts of billed customer ids per region."""
    views = Views(spark, data_dir)
    return billing.estimate_active_customers(
        views.input("billing_records"), views.facilities
    )


def customer_account_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link billing ids into customer accounts by shared customer names."""
    return accounts.link_accounts(read_input(spark, data_dir, "billing_records"))


def _skewed_days(views: Views) -> Column | None:
    return billing.build_skewed_days_condition(views.input("billing_records"))
