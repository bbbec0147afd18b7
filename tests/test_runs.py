"""Test that batch jobs are idempotent, recover from failures and rewrite only affected data."""

from __future__ import annotations

from datetime import date

import pytest

from tests.helpers import (
    FACILITIES,
    RUN_TIME,
    STOP_MESSAGE,
    write_input_files,
    assert_same_rows,
    list_parquet_files,
    make_df,
    make_input_df,
    load_sql,
    reading,
    collect_rows,
    run_sql,
    values,
)
from wattlake.operators.silver_energy import cast_readings
from wattlake.plans import gold, runs, silver, stages, support
from wattlake.sources.lakehouse import Lakehouse

GOLD_TABLES = (
    "facility_energy_kpis",
    "regional_performance",
    "capacity_summary",
    "ml_features",
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, tmp_path / "lake")


@pytest.fixture
def rerun_after_stop(spark, lake, stop_while_writing):
    """Return a helper that runs a job with an injected table write failure, then reruns it."""

    def rerun(job, data_dir, table_name):
        stop_while_writing(lake.table(table_name))
        with pytest.raises(RuntimeError, match=STOP_MESSAGE):
            job(spark, data_dir, output_dir=lake.folder)
        return job(spark, data_dir, output_dir=lake.folder)

    return rerun


def assert_table_matches_sql(lake, table_name, query_name, data_dir):
    assert_same_rows(
        collect_rows(lake.table(table_name).read()),
        run_sql(load_sql(query_name), data_dir),
    )


def test_full_run_builds_gold_from_ingested_bronze(
    rerun_after_stop, odd_dir, tmp_path, lake
):
    features = rerun_after_stop(
        runs.sources_to_gold_run, odd_dir, "gold_capacity_summary"
    )

    records = run_sql(load_sql("energy_bronze_ingest"), odd_dir)
    records.sort(key=lambda record: (record["response_id"], record["record_index"]))
    bronze_dir = write_input_files(
        tmp_path / "bronze",
        facilities=FACILITIES,
        energy_readings=[
            record | {"reading_id": n} for n, record in enumerate(records)
        ],
        capacity_reports=run_sql(load_sql("exported_capacity_lines"), odd_dir),
    )
    assert_same_rows(
        collect_rows(features), run_sql(load_sql("ml_features"), bronze_dir)
    )
    assert_table_matches_sql(lake, "gold_report", "silver_to_gold_run", bronze_dir)
    for name in GOLD_TABLES:
        assert_table_matches_sql(lake, f"gold_{name}", name, bronze_dir)


def test_gold_run_overwrites_existing_tables(spark, sample_dir, odd_dir, lake):
    for data_dir in (sample_dir, odd_dir):
        runs.silver_to_gold_run(spark, data_dir, output_dir=lake.folder)
    for name in GOLD_TABLES:
        assert_table_matches_sql(lake, f"gold_{name}", name, odd_dir)


def test_features_are_sorted_by_facility_and_date(spark, odd_dir):
    keys = [
        (row["facility_id"], row["date"])
        for row in collect_rows(gold.ml_features(spark, odd_dir))
    ]
    assert keys == sorted(keys)


def test_gated_promotion_retry_completes_silver_without_duplicate_outputs(
    rerun_after_stop, odd_dir, lake
):
    rerun_after_stop(silver.gated_silver_promotion, odd_dir, "silver_energy")
    assert_table_matches_sql(
        lake, "energy_quality_report", "energy_quality_suite", odd_dir
    )
    assert_table_matches_sql(lake, "silver_energy", "gated_silver_promotion", odd_dir)
    [sample_row, *_] = run_sql(load_sql("energy_silver"), odd_dir)
    assert set(lake.table("silver_energy").read().columns) == set(sample_row)
    invalid_rows = run_sql("FROM energy_readings WHERE _is_valid IS NOT TRUE", odd_dir)
    assert_same_rows(collect_rows(lake.table("quarantine_energy").read()), invalid_rows)


def test_silver_merge_recovers_from_failure_and_is_idempotent(
    spark, lake, stop_while_writing
):
    facilities = make_input_df(spark, "facilities", FACILITIES)

    def merge(batch_id, *rows):
        typed_df = cast_readings(make_input_df(spark, "energy_readings", rows))
        stages.merge_silver_energy(lake, typed_df, batch_id, facilities, RUN_TIME)
        return collect_rows(lake.table("silver_energy").read())

    merge("first", reading(1, "2025-03-08T01", 100), reading(2, "2025-03-08T02", 200))
    revision = reading(3, "2025-03-08T01", 300, _ingestion_timestamp="2025-03-11T00")
    stop_while_writing(lake.table("silver_energy"))
    with pytest.raises(RuntimeError, match=STOP_MESSAGE):
        merge("second", revision)

    merged = merge("second", revision)
    assert {row["reading_id"]: row["demand_vs_daily_avg"] for row in merged} == {
        3: 50,
        2: 0,
    }
    assert_same_rows(merge("under_another_name", revision), merged)


def test_refresh_rewrites_only_partitions_with_late_data(
    spark, tmp_path, lake, monkeypatch
):
    late = {"_ingestion_timestamp": "2025-03-13T00"}
    rows = [reading(day, f"2025-03-0{day}T01", 100) for day in (1, 2, 3)]
    rows += [
        reading(4, "2025-03-02T01", None, **late),
        reading(5, "2025-03-03T02", 5, **late),
    ]
    data_dir = write_input_files(
        tmp_path / "data", facilities=FACILITIES, energy_readings=rows
    )

    snapshots = []
    original_refresh = stages.refresh_energy_gold

    def refresh_and_snapshot(*args):
        original_refresh(*args)
        snapshots.append(
            {
                file
                for file in list_parquet_files(lake.folder)
                if file.startswith("gold_")
            }
        )

    monkeypatch.setattr(stages, "refresh_energy_gold", refresh_and_snapshot)
    for _ in range(2):
        changes = gold.gold_late_data_refresh(spark, data_dir, output_dir=lake.folder)
        assert values(changes, "measurement_date", "change_type") == [
            (date(2025, 3, 1), "unchanged"),
            (date(2025, 3, 2), "deleted"),
            (date(2025, 3, 3), "restated"),
        ]
        assert_table_matches_sql(
            lake, "gold_regional_performance", "regional_performance", data_dir
        )
    assert {file.split("/")[1] for file in snapshots[0] & snapshots[1]} == {
        "measurement_date=2025-03-01"
    }


def test_late_rfi_event_splits_period_and_replay_is_noop(spark, lake):
    def merge(*changes):
        rows = [
            ("procore", "p", "1", f"2025-03-0{day}T00Z", status)
            for day, status in changes
        ]
        ddl = "source string, project_id string, rfi_id string, updated_at string, status string"
        history = support.merge_rfi_events(lake, make_df(spark, ddl, rows))
        return values(history, "period_number", "status")

    assert merge((2, "open"), (6, "Open")) == [(1, "open")]
    periods = list(enumerate(["draft", "open", "closed", "open"], 1))
    assert merge((4, "closed"), (1, "draft")) == periods
    files = list_parquet_files(lake.folder)
    assert merge((4, "closed"), (1, "draft")) == periods
    assert list_parquet_files(lake.folder) == files
