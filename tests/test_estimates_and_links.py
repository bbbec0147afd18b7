"""Compare approximate reports with exact counts, and account linking with a brute-force search."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    FACILITIES,
    write_input_files,
    assert_same_rows,
    make_input_df,
    load_sql,
    collect_rows,
    run_sql,
    values,
)
from wattlake.analytics import billing, tickets
from wattlake.plans.billing import active_customers_approx, customer_account_linking
from wattlake.plans.energy import demand_percentiles_approx
from wattlake.plans.support import frequent_requesters_approx
from wattlake.sql_specs import compose_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentiles_are_within_rank_error_bounds(spark, data_dir):
    demands = defaultdict(list)
    for row in run_sql(load_sql("energy_silver"), data_dir):
        demands[row["facility_region"], row["measurement_hour"]].append(
            row["energy_demand_mwh"]
        )
    estimates = collect_rows(demand_percentiles_approx(spark, data_dir))
    assert len(estimates) == len(demands)
    for row in estimates:
        group = demands[row["facility_region"], row["measurement_hour"]]
        assert row["readings"] == len(group)
        for quantile, column in [
            (0.5, "p50_mwh"),
            (0.95, "p95_mwh"),
            (0.99, "p99_mwh"),
        ]:
            assert (
                sum(mwh < row[column] for mwh in group)
                <= (quantile + 0.002) * len(group) + 1
            )
            assert (
                sum(mwh <= row[column] for mwh in group)
                >= (quantile - 0.002) * len(group) - 1
            )


def test_customer_estimates_are_close_to_exact_counts(spark, data_dir):
    lines = run_sql(
        "FROM billing_records JOIN facilities USING (facility_id) WHERE customer_id IS NOT NULL",
        data_dir,
    )
    estimates = collect_rows(active_customers_approx(spark, data_dir))
    assert {(row["facility_region"], row["billing_date"]) for row in estimates} == {
        (region, line["billing_date"])
        for line in lines
        for region in (line["facility_region"], None)
    }
    for row in estimates:
        line_ages = [
            ((row["billing_date"] - line["billing_date"]).days, line["customer_id"])
            for line in lines
            if row["facility_region"] in (None, line["facility_region"])
        ]
        assert row["lines"] == sum(age_days == 0 for age_days, _ in line_ages)
        for column, days in [
            ("customers_1d", 1),
            ("customers_7d", 7),
            ("customers_to_date", 999),
        ]:
            exact_count = len(
                {customer for age_days, customer in line_ages if 0 <= age_days < days}
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_customer_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    records = spark.range(300_000).selectExpr(
        "IF(id % 2 = 0, 'A-1', 'B-1') AS facility_id",
        "DATE '2025-03-01' + int(id DIV 100000) AS billing_date",
        "string(id % 150001) AS customer_id",
    )
    estimates = billing.estimate_active_customers(
        records, make_input_df(spark, "facilities", FACILITIES)
    )
    overall = values(estimates.filter("facility_region IS NULL"), "customers_to_date")
    assert overall == pytest.approx([100_000, 150_001, 150_001], rel=0.05)


def assert_frequent_requesters(estimates, exact_counts):
    total = exact_counts.total()
    names = {row["requester"] for row in estimates}
    assert names >= {
        name for name, count in exact_counts.items() if count >= 0.01 * total
    }
    for row in estimates:
        assert row["total_events"] == total
        assert exact_counts[row["requester"]] >= 0.008 * total
        assert (
            abs(row["estimated_events"] - exact_counts[row["requester"]])
            <= 0.002 * total
        )


def test_frequent_requesters_are_found(spark, data_dir):
    counts = Counter(
        row["requester"] for row in run_sql(load_sql("requester_events"), data_dir)
    )
    assert_frequent_requesters(
        collect_rows(frequent_requesters_approx(spark, data_dir)), counts
    )


def test_frequent_requesters_are_found_when_long_tail_exceeds_sketch_size(spark):
    requester_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 200 = 1 THEN 'out' ELSE string(id) END"
    events = spark.range(200_000).select(
        F.expr(requester_expr).alias("requester_email")
    )
    counts = Counter(values(events, "requester_email"))
    assert_frequent_requesters(
        collect_rows(tickets.find_frequent_requesters(events)), counts
    )


def compute_expected_accounts(data_dir):
    lines = run_sql(
        compose_sql(
            "SELECT *, fold(customer_name) AS name FROM billing_records WHERE customer_id <> ''"
        ),
        data_dir,
    )
    while lines:
        component, expanded = [], lines[:1]
        while len(expanded) > len(component):
            component = expanded
            ids = {line["customer_id"] for line in component}
            names = {line["name"] for line in component} - {None}
            expanded = [
                line
                for line in lines
                if line["customer_id"] in ids or line["name"] in names
            ]
        lines = [line for line in lines if line["customer_id"] not in ids]
        dates = [line["billing_date"] for line in component]
        for customer_id in ids:
            yield {
                "customer_id": customer_id,
                "account_id": min(ids),
                "account_ids": len(ids),
                "account_names": len(names),
                "first_billed": min(dates),
                "last_billed": max(dates),
            }


def test_account_linking_matches_brute_force_search(spark, data_dir):
    assert_same_rows(
        collect_rows(customer_account_linking(spark, data_dir)),
        list(compute_expected_accounts(data_dir)),
    )


def test_account_linking_is_transitive_and_ignores_missing_names(spark, tmp_path):
    pairs = [
        (f"id{n}", f"Name {(n + step) * 7 % 41}") for n in range(40) for step in (0, 1)
    ]
    pairs += [("name 0", None), ("lone", " "), (None, "Name 0"), ("", "Other")]
    lines = [
        {
            "customer_id": customer_id,
            "customer_name": name,
            "billing_date": date(2025, 3, 1),
        }
        for customer_id, name in pairs
    ]
    accounts = customer_account_linking(
        spark, write_input_files(tmp_path, billing_records=lines)
    )
    assert set(values(accounts, "account_id", "account_ids", "account_names")) == {
        ("id0", 40, 41),
        ("lone", 1, 0),
        ("name 0", 1, 0),
    }
