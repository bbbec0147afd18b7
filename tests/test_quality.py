"""Test data quality checks and quarantine handling."""

from __future__ import annotations

from datetime import date, datetime

from tests.helpers import (
    FACILITIES,
    write_input_files,
    at,
    list_parquet_files,
    make_df,
    reading,
    collect_rows,
    values,
)
from wattlake.functions.times import wall_clock_literal
from wattlake.operators import quality as checks
from wattlake.operators.quarantine import split_by_flag
from wattlake.plans import quality
from wattlake.sources.lakehouse import Lakehouse


def run(spark, check, inputs):
    """Run a check on columns ``x`` and ``y``; return (failures, flagged row count, details)."""
    df = make_df(spark, "x string, y string", [(x, x) for x in inputs])
    [result] = collect_rows(checks.run_checks(df, [check]))
    flagged_count = (
        checks.add_failed_checks(df, [check]).filter("size(failed_checks) = 1").count()
    )
    assert result["passed"] == (result["records_failed"] == 0)
    return result["records_failed"], flagged_count, result["details"]


def test_not_null_counts_cells_not_rows(spark):
    assert run(spark, checks.NotNull(["x", "y"]), [None, "n/a"]) == (
        2,
        1,
        "Null cells: x=1, y=1",
    )


def test_in_range_accepts_boundary_and_unparseable_values(spark):
    inputs = ["-1", "0", "100", "100.5", None, "n/a"]
    assert run(spark, checks.InRange("x", 0, 100), inputs) == (
        2,
        2,
        "Expected [0, 100]",
    )


def test_unique_fails_all_rows_with_duplicate_key(spark):
    assert run(spark, checks.Unique(["x"]), [*"aaab", None, None]) == (
        5,
        5,
        "Key columns: x",
    )
    assert run(spark, checks.Unique(["x"]), [*"ab", None])[:2] == (0, 0)


def test_unique_flags_duplicates_of_hot_and_regular_keys(spark):
    assert run(spark, checks.Unique(["x", "y"]), [None] * 1500 + [*"aab"])[:2] == (
        1502,
        1502,
    )


def test_foreign_key_counts_and_lists_all_violations(spark):
    check = checks.ForeignKey("x", make_df(spark, "x string", [("ok",), ("ok",)]))
    assert run(spark, check, ["ok", "OK", None]) == (
        2,
        2,
        "Invalid ids: 2, from OK to null",
    )
    df = make_df(spark, "x string", [("ok",), ("OK",), (None,), (None,)])
    assert values(check.offenders(df), "x", "row_count") == [(None, 2), ("OK", 1)]


def test_one_of_requires_exact_match(spark):
    assert run(spark, checks.OneOf("x", ["paid"]), ["paid", "PAID", None])[:2] == (2, 2)


def test_freshness_fails_only_timestamps_exceeding_max_age(spark):
    check = checks.Fresh("x", 25, wall_clock_literal(datetime(2025, 3, 10, 1)))
    inputs = [
        "2025-03-09T00:00:00",
        "2025-03-08T23:59:59",
        "never",
        "2030-01-01T00",
        None,
    ]
    assert run(spark, check, inputs) == (1, 1, "Max allowed age: 25h")


def test_checks_also_apply_to_typed_columns(spark):
    df = make_df(
        spark,
        "t timestamp, n int",
        [(at("2025-03-09T00:00"), 1), (at("2025-03-08"), 9)],
    )
    typed_checks = [
        checks.Fresh("t", 25, wall_clock_literal(datetime(2025, 3, 10, 1))),
        checks.InRange("n", 0, 5),
    ]
    assert values(checks.run_checks(df, typed_checks), "records_failed") == [1, 1]


def test_all_rows_are_valid_when_flag_column_is_missing(spark):
    valid_df, rejected_df = split_by_flag(
        make_df(spark, "reading_id long", [(1,), (2,)])
    )
    assert (valid_df.count(), rejected_df.count()) == (2, 0)


def test_quarantine_retains_earlier_batches_and_is_idempotent(spark, tmp_path):
    lake = Lakehouse(spark, tmp_path / "lake")
    valid_dir = write_input_files(
        tmp_path / "good", energy_readings=[reading(1, "p", 1)]
    )
    first_dir = write_input_files(
        tmp_path / "first", energy_readings=[reading(2, "p", None)]
    )
    second_dir = write_input_files(
        tmp_path / "second", energy_readings=[reading(3, "p", 1, _is_valid=None)]
    )

    quality.energy_quarantine(spark, valid_dir, output_dir=lake.folder)
    assert not list_parquet_files(lake.folder)
    for data_dir in (first_dir, second_dir, first_dir):
        result = quality.energy_quarantine(spark, data_dir, output_dir=lake.folder)
    assert values(result, "reading_id", "destination") == [(2, "quarantine")]
    assert values(lake.table("quarantine_energy").read(), "reading_id") == [2, 3]


def test_reprocessing_covers_earlier_batches_and_deletes_nothing(spark, tmp_path):
    lake = Lakehouse(spark, tmp_path / "lake")
    data_dir = tmp_path / "data"
    write_input_files(
        data_dir,
        facilities=FACILITIES,
        energy_readings=[reading(1, "2025-03-08T01", None)],
    )
    before = quality.quarantine_reprocess(spark, str(data_dir), output_dir=lake.folder)
    assert values(before, "reading_id", "outcome") == [(1, "refetch")]

    write_input_files(
        data_dir,
        energy_readings=[reading(2, "2025-03-08T01", 5), reading(3, "soon", None)],
    )
    after = quality.quarantine_reprocess(spark, str(data_dir), output_dir=lake.folder)
    assert values(after, "reading_id", "outcome") == [
        (1, "superseded"),
        (3, "unusable"),
    ]
    assert values(lake.table("quarantine_energy").read(), "reading_id") == [1, 3]


def test_invalid_billing_records_are_quarantined_with_failed_checks(spark, tmp_path):
    valid = {
        "facility_id": "A-1",
        "billing_date": date(2025, 3, 1),
        "customer_id": "good",
        "daily_revenue_usd": 10.0,
        "invoice_status": "paid",
    }
    duplicate = valid | {"customer_id": "twice"}
    invalid = valid | {"customer_id": "bad", "facility_id": None}
    data_dir = write_input_files(
        tmp_path,
        facilities=FACILITIES,
        billing_records=[valid, duplicate, duplicate, invalid],
    )
    lake = Lakehouse(spark, tmp_path / "lake")
    quality.billing_quality_suite(spark, data_dir, output_dir=lake.folder)
    assert values(
        lake.table("quarantine_billing").read(), "customer_id", "failed_checks"
    ) == [
        ("bad", ["no_null_critical_columns", "valid_facility_ids"]),
        ("twice", ["no_duplicate_records"]),
        ("twice", ["no_duplicate_records"]),
    ]
