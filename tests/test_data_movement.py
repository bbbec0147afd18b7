"""Jobs that write lakehouse layers minimize full-row shuffles and compress their output."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import (
    FACILITIES,
    GRID_REGIONS,
    RUN_TIME,
    write_input_files,
    list_parquet_files,
    make_input_df,
    reading,
    report,
    values,
)
from wattlake.jobs import discover_input_jobs
from wattlake.operators import ranking, silver_energy
from wattlake.operators.skew import hot_keys
from wattlake.plans import stages
from wattlake.schemas import INPUT_TABLES
from wattlake.sources.exports import NUMBERED_CAPACITY_EXPORTS, write_exports
from wattlake.sources.lakehouse import Lakehouse

REPORTS = [report(n, f"2025-03-1{n % 2}T00:00:00", n) for n in range(6)]
READINGS = [reading(n, f"2025-03-10T0{n % 2}", 10 * n + 25) for n in range(6)]


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, tmp_path / "lake")


@pytest.fixture
def run(spark, tmp_path, lake):
    dimensions = {"facilities": FACILITIES, "grid_regions": GRID_REGIONS}
    facts = {"capacity_reports": REPORTS, "energy_readings": READINGS}
    data_dir = write_input_files(
        tmp_path, **dict.fromkeys(INPUT_TABLES, ()) | dimensions | facts
    )
    return lambda job: discover_input_jobs()[job](
        spark, data_dir, output_dir=lake.folder
    )


@pytest.fixture
def plans(monkeypatch):
    """Capture each write's physical plan by table, split at keyed shuffles, final stage first."""
    plans_by_table = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        plans_by_table[Path(path).name].append(
            re.split(r"Exchange (?:hash|range)partitioning", plan)
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans_by_table


def count_shuffles(write_plans):
    return [len(plan_stages) - 1 for plan_stages in write_plans]


def get_export_suffixes(lake):
    return {path.suffix for path in Path(lake.path("exports")).rglob("part-*")}


def test_sources_to_silver_shuffles_each_table_once_and_compresses_output(
    run, lake, plans
):
    run("sources_to_silver_run")
    assert (
        count_shuffles(plans["silver_capacity"])
        == count_shuffles(plans["silver_energy"])
        == [1]
    )
    assert values(lake.table("silver_capacity").read(), "server_utilization_pct") == [
        0,
        1,
    ]
    assert len(list_parquet_files(lake.path("silver_capacity"))) == 2
    assert get_export_suffixes(lake) == {".gz"}
    assert all(
        name.endswith(".zstd.parquet") for name in list_parquet_files(lake.folder)
    )


def test_capacity_csv_ingest_writes_uncompressed_exports(run, lake):
    run("capacity_csv_ingest")
    assert get_export_suffixes(lake) == {".csv"}


@pytest.mark.parametrize("max_rows", [1, 4, 100])
def test_skew_handling_preserves_deduplication_and_daily_averages(
    spark, lake, monkeypatch, max_rows
):
    for module in (ranking, silver_energy):
        monkeypatch.setattr(module, "hot_keys", partial(hot_keys, max_rows=max_rows))
    facilities = make_input_df(spark, "facilities", FACILITIES)
    rows_with_nulls = [
        reading(6, "2025-03-10T00", 50, eia_region=None),
        reading(7, None, 9),
    ]
    readings = make_input_df(spark, "energy_readings", [*READINGS, *rows_with_nulls])
    energy = stages.store_silver_energy(lake, readings, facilities, RUN_TIME)
    assert values(energy, "reading_id", "demand_vs_daily_avg") == [
        (0, -50),
        (1, -30),
        (6, 0),
    ]
    lines = make_input_df(
        spark, "capacity_reports", [*REPORTS, report(6, "2025-03-10T01")]
    )
    capacity = stages.store_silver_capacity(lake, lines, facilities, RUN_TIME)
    assert values(capacity, "line_id") == [0, 1, 6]


def test_file_pickup_reads_gzipped_parts_and_shuffles_once_per_layer(
    spark, tmp_path, run, lake, plans
):
    lines = make_input_df(spark, "capacity_reports", REPORTS)
    export_dir = tmp_path / "capacity_exports"
    write_exports(lines, NUMBERED_CAPACITY_EXPORTS, str(export_dir), compressed=True)
    # The corrupt gzip file is synthetic test data.
    (export_dir / "export=server_capacity_20250310.csv" / "broken.csv.gz").write_text(
        "no archive"
    )
    counts = run("capacity_file_pickup_stream")
    assert values(counts, "lines", "silver_lines", "superseded_lines") == [(6, 2, 4)]
    assert count_shuffles(plans["silver_capacity"]) == [1]
    [(after_shuffle, before_shuffle)] = plans["bronze_capacity_log"]
    assert "_row_hash" in after_shuffle and "_row_hash" not in before_shuffle
    [rejected_path] = values(lake.table("capacity_pickup_rejects").read(), "path")
    assert rejected_path.endswith("broken.csv.gz")


def test_standalone_silver_job_shuffles_each_table_once(run, plans):
    write_report = run("stored_layers_run").filter("item = 'silver_capacity'")
    assert values(write_report, "records") == [2]
    assert (
        count_shuffles(plans["silver_capacity"])
        == count_shuffles(plans["silver_energy"])
        == [1]
    )


def test_merge_shuffles_full_rows_once_without_joining_daily_averages(
    spark, lake, plans
):
    facilities = make_input_df(spark, "facilities", FACILITIES)
    for batch_id, batch in enumerate([READINGS[2:], READINGS[:4]]):
        typed_readings = silver_energy.cast_readings(
            make_input_df(spark, "energy_readings", batch)
        )
        stages.merge_silver_energy(lake, typed_readings, batch_id, facilities, RUN_TIME)
    assert count_shuffles(plans["silver_energy"]) == [1, 1]
    first_report_shuffles, second_report_shuffles = count_shuffles(
        plans["energy_promotion_report"]
    )
    assert second_report_shuffles == first_report_shuffles
    assert [
        "".join(plan_stages).count("Join ") for plan_stages in plans["silver_energy"]
    ] == [1, 1]
    silver_df = lake.table("silver_energy").read()
    assert values(silver_df, "reading_id", "demand_vs_daily_avg") == [
        (0, -50),
        (1, -30),
    ]
