"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from wattlake.jobs import discover_input_jobs
from wattlake.plans.views import Views

JOBS = discover_input_jobs()


def get_final_plan(df):
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("job", "fact_scans"),
    [
        ("regional_performance", 1),
        ("ml_features", 2),
        ("energy_gap_report", 1),
        ("demand_anomaly_alerts", 1),
        ("demand_capacity_asof", 2),
        ("hourly_demand_forecast", 1),
        ("billing_revenue_summary", 1),
        ("customer_energy_allocation", 2),
        ("ticket_backlog_daily", 1),
        ("ticket_channel_reconciliation", 2),
    ],
)
def test_reports_scan_fact_tables_once_and_avoid_slow_operators(
    spark, sample_dir, job, fact_scans
):
    plan = get_final_plan(JOBS[job](spark, sample_dir))
    for operator in ("Python", "CartesianProduct", "NestedLoopJoin", "SinglePartition"):
        assert operator not in plan
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        sum(bool(re.search("eia_|rack_|body", columns)) for columns in scans)
        == fact_scans
    )


@pytest.mark.parametrize(
    "job", ["facility_energy_kpis", "capacity_silver", "energy_first_n"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(JOBS[job](spark, sample_dir))
    )


def test_energy_features_do_not_read_capacity(spark, sample_dir):
    features = Views(spark, sample_dir).features.select(
        "facility_id", "demand_rolling_7d_avg"
    )
    assert "rack_type" not in get_final_plan(features)


def test_gold_prunes_bronze_columns_and_parses_each_once(spark, sample_dir):
    plan = get_final_plan(JOBS["facility_energy_kpis"](spark, sample_dir))
    [columns] = re.findall(r"FileScan parquet \[(reading_id.*?)\]", plan)
    assert len(columns.split(",")) == 6
    assert plan.count("RLIKE(") == len(
        ["eia_period", "eia_value", "_ingestion_timestamp"]
    )


@pytest.mark.parametrize(
    ("job", "tables"), [("webhook_admission", 1), ("ticket_channel_reconciliation", 2)]
)
def test_payloads_are_verified_and_parsed_once(spark, sample_dir, job, tables):
    plan = get_final_plan(JOBS[job](spark, sample_dir))
    assert plan.count("parseJson") == tables
    assert plan.count("unhex(sha2(") == 1
