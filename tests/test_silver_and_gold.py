"""Test Silver and Gold transformations against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    FACILITIES,
    RUN_TIME,
    make_df,
    make_input_df,
    reading,
    report,
    values,
)
from wattlake.operators import gold, silver_capacity, silver_energy

LATER_INGESTION = {"_ingestion_timestamp": "2025-03-11T00:00:00"}


@pytest.fixture
def facilities(spark):
    return make_input_df(spark, "facilities", FACILITIES)


@pytest.fixture
def promote_energy(spark, facilities):
    def promote(*rows):
        typed_df = silver_energy.cast_readings(
            make_input_df(spark, "energy_readings", rows)
        )
        report_df = silver_energy.promotion_report(typed_df, facilities)
        return silver_energy.promote_readings(typed_df, facilities, report_df, RUN_TIME)

    return promote


@pytest.fixture
def promote_capacity(spark, facilities):
    def promote(*rows):
        bronze = make_input_df(spark, "capacity_reports", rows).withColumn(
            "_batch_id", F.lit("csv")
        )
        typed_df = silver_capacity.cast_reports(bronze)
        return silver_capacity.promote_reports(typed_df, facilities, RUN_TIME)

    return promote


def test_calendar_columns_and_tier_bounds(promote_energy):
    demands = {8: 4999, 9: 5000, 18: 15000, 19: 15001}
    silver = promote_energy(
        *[reading(h, f"2025-03-08T{h:02}", mwh) for h, mwh in demands.items()]
    )
    assert values(silver, "measurement_hour", "is_peak_hour", "demand_tier") == [
        (8, False, "low"),
        (9, True, "medium"),
        (18, True, "medium"),
        (19, False, "high"),
    ]
    assert set(values(silver, "day_of_week", "is_weekend")) == {("Saturday", True)}


def test_daily_average_is_computed_before_deduplication(promote_energy):
    silver = promote_energy(
        reading(1, "2025-03-08T01", 100),
        reading(2, "2025-03-08T01", 300, **LATER_INGESTION),
        reading(3, "2025-03-08T02", 200),
    )
    assert values(
        silver, "reading_id", "demand_vs_daily_avg", "_records_in", "_records_out"
    ) == [
        (2, 50.0, 3, 2),
        (3, 0.0, 3, 2),
    ]


def test_energy_promotion_deduplicates_and_drops_invalid_readings(promote_energy):
    silver = promote_energy(
        reading(1, "2025-03-08T01", 100),
        reading(2, "2025-03-08T01:00", None, **LATER_INGESTION),
        reading(3, "2025-03-08T02", 1, _ingestion_timestamp="never"),
        reading(5, "2025-03-08T02", 1),
        reading(4, "2025-03-08T02", 1),
        reading(6, "2025-03-08T03", -1),
        reading(7, "2025-03-09T03", 0),
        reading(8, "2025-03-08T04", 1, facility_id="a-1"),
        reading(9, "2025-03-08T05", 100_001, eia_region=None),
    )
    assert values(silver, "reading_id") == [4, 7, 9]
    assert values(silver.filter("reading_id = 7"), "demand_vs_daily_avg") == [None]


def test_promotion_report_lists_unknown_facilities(spark, facilities):
    rows = [
        reading(n, "2025-03-08T01", 1, facility_id=name)
        for n, name in enumerate(["A-1", "X"] * 2)
    ]
    typed_df = silver_energy.cast_readings(
        make_input_df(spark, "energy_readings", rows)
    )
    columns = (
        "facility_id",
        "is_known_facility",
        "duplicates_removed",
        "invalid_dropped",
    )
    assert values(
        silver_energy.promotion_report(typed_df, facilities), *columns, "records_out"
    ) == [
        ("A-1", True, 1, 0, 1),
        ("X", False, 1, 1, 0),
    ]


def test_capacity_deduplication_keeps_first_line_of_latest_export(promote_capacity):
    later_export = {"export_date": date(2025, 3, 11)}
    silver = promote_capacity(
        report(1, "2025-03-08T01:00:00"),
        report(3, "2025-03-08T01:00:00", **later_export),
        report(2, "2025-03-08T01:00:00", **later_export),
        report(4, "2025-03-08T02:00:00"),
        report(5, "2025-03-08T02:00:00", "n/a", **later_export),
        report(6, "2025-03-08T03:00:00", facility_id="X"),
    )
    assert values(silver, "line_id", "facility_metro", "_batch_id") == [
        (2, "Arden", "csv"),
        (6, None, "csv"),
    ]


def test_capacity_thresholds_are_exclusive_and_availability_requires_servers(
    promote_capacity,
):
    def make_report(line_id, utilization, celsius, pue, active, down):
        measures = {"cooling_temp_celsius": celsius, "cooling_efficiency_pue": pue}
        servers = {
            "active_servers": active,
            "failed_servers": down,
            "maintenance_servers": down,
        }
        return report(
            line_id, f"2025-03-08T0{line_id}", utilization, **measures, **servers
        )

    silver = promote_capacity(
        make_report(1, 80, 25, "1.5", 98, 1),
        make_report(2, 81, 26, "1.4", 0, 0),
        make_report(3, 1, None, None, 5, None),
    )
    flags = "is_high_utilization", "is_cooling_alert", "is_pue_efficient"
    assert values(silver, "line_id", *flags, "availability_pct") == [
        (1, False, False, False, 98.0),
        (2, True, True, True, None),
        (3, False, False, False, None),
    ]


def test_energy_kpis_and_regional_cost(promote_energy, facilities):
    silver = promote_energy(
        reading(0, "2025-03-08T00", 100, facility_id="A-2"),
        *[reading(hour, f"2025-03-08T0{hour}", 100 * hour) for hour in (1, 2, 3)],
    )
    kpis = gold.facility_energy_kpis(silver, facilities)
    ratios = "peak_to_avg_ratio", "demand_volatility", "data_completeness_pct"
    assert values(kpis, "total_energy_mwh", "demand_std_dev", *ratios) == [
        (100, None, 1.0, None, 4.2),
        (600, 100, 1.5, 0.5, 12.5),
    ]
    costs = "estimated_daily_cost_usd", "cost_per_facility_usd"
    regions = gold.regional_performance(kpis)
    assert values(regions, "avg_facility_demand_mwh", *costs) == [(150, 56_000, 28_000)]
    assert values(gold.regional_performance(kpis, usd_per_kwh=0.1), *costs) == [
        (70_000, 35_000)
    ]


def test_daily_availability_exactly_at_threshold_meets_sla(
    promote_capacity, facilities
):
    def make_report(minute, failed):
        servers = {"active_servers": 10_000 - failed, "failed_servers": failed}
        return report(
            minute, f"2025-03-08T00:{minute:02}", maintenance_servers=0, **servers
        )

    silver = promote_capacity(
        *[make_report(minute, (7, 10, 13)[minute % 3]) for minute in range(57)]
    )
    summary = gold.capacity_summary(silver, facilities)
    assert values(
        summary, "avg_availability_pct", "sla_tier", "total_failed_servers"
    ) == [(99.9, "platinum", 13)]


def test_sla_tiers(spark):
    availability = make_df(
        spark, "x double", [(None,), (98.99,), (99.0,), (99.89,), (99.9,)]
    )
    tiers = values(
        availability.withColumn("tier", gold.sla_tier(F.col("x"))), "x", "tier"
    )
    assert [tier for _, tier in tiers] == [
        "unknown",
        "at_risk",
        "gold",
        "gold",
        "platinum",
    ]


def test_features_use_row_based_windows_and_skip_missing_dates(spark):
    totals = [
        ("A-1", date(2025, 3, day), mwh)
        for day, mwh in [(1, 10.0), (2, 20.0), (5, 60.0)]
    ]
    daily_df = make_df(
        spark, "facility_id string, date date, total_energy_mwh double", totals
    )
    columns = (
        "energy_demand_lag_1d",
        "demand_rolling_7d_avg",
        "target_next_day_demand_mwh",
    )
    assert values(gold.add_demand_history(daily_df), *columns) == [
        (None, 10, 20),
        (10, 15, 60),
        (20, 30, None),
    ]
