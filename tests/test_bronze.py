"""Tests for bronze ingestion of demand responses and CSV exports."""

from __future__ import annotations

import json
import random
from datetime import date

from tests.helpers import (
    GRID_REGIONS,
    write_input_files,
    at,
    make_input_df,
    report,
    collect_rows,
    session_conf,
    values,
)
from wattlake.operators import demand_responses
from wattlake.plans import ingest
from wattlake.sources.exports import (
    BILLING_EXPORTS,
    CAPACITY_EXPORTS,
    read_exports,
    write_exports,
)
from wattlake.sources.lakehouse import Lakehouse


def record(period, value="1", **others):
    return {"period": period, "respondent": "R1", "type": "D", "value": value} | others


def response(response_id, records, region="R1"):
    body = (
        json.dumps({"response": {"data": records}})
        if isinstance(records, list)
        else records
    )
    fetched_at = at("2025-03-16T02:30:00.25")
    return {
        "response_id": response_id,
        "eia_region": region,
        "fetched_at": fetched_at,
        "body": body,
    }


def test_lookback_window_includes_both_boundary_hours(spark):
    periods = [
        "2025-03-09T01",
        "2025-03-09T02",
        "2025-03-16T02",
        "2025-03-16T02:10",
        "soon",
    ]
    other_series = [
        None,
        5,
        record("2025-03-10T00", type="DF"),
        record("2025-03-10T00", respondent="R2"),
    ]
    responses_df = make_input_df(
        spark, "energy_responses", [response(1, [*map(record, periods), *other_series])]
    )
    assert values(
        demand_responses.extract_demand_records(responses_df), "record_index"
    ) == [1, 2]
    assert values(
        demand_responses.extract_demand_records(responses_df, days_back=1),
        "record_index",
    ) == [2]
    count_cols = "records", "other_series", "bad_period", "outside_window", "kept"
    assert values(demand_responses.audit_responses(responses_df), *count_cols) == [
        (9, 4, 1, 2, 2)
    ]


def test_bronze_energy_preserves_raw_values_and_flags_unmapped_regions(spark):
    records = [
        record("2025-03-10T00", value, respondent="ZZ")
        for value in ("n/a", 8850.0, None)
    ]
    bronze_df = demand_responses.bronze_energy(
        make_input_df(spark, "energy_responses", [response(1, records, "ZZ")]),
        make_input_df(spark, "grid_regions", GRID_REGIONS),
    )
    assert values(bronze_df, "eia_value", "_is_valid") == [
        (None, False),
        ("8850.0", True),
        ("n/a", True),
    ]
    assert set(
        values(bronze_df, "facility_id", "_ingestion_timestamp", "_batch_id")
    ) == {("UNKNOWN-ZZ", "2025-03-16T02:30:00.250000", "eia_ZZ_20250316_023000")}


def test_malformed_responses_are_quarantined_and_rerun_overwrites_snapshot(
    spark, tmp_path
):
    # The malformed response bodies are synthetic test data.
    malformed_bodies = [None, "", "null", "[]", "<html>", '{"response": {"data": [']
    responses = [
        response(response_id, body) for response_id, body in enumerate(malformed_bodies)
    ]
    responses += [
        response(10, '{"error": "busy"}'),
        response(11, [record("2025-03-10T00")]),
    ]
    data_dir = write_input_files(
        tmp_path / "data", energy_responses=responses, grid_regions=GRID_REGIONS
    )
    for _ in range(2):
        bronze_df = ingest.energy_bronze_ingest(
            spark, data_dir, output_dir=tmp_path / "lake"
        )
    assert values(bronze_df, "response_id") == [11]
    rejects_df = Lakehouse(spark, tmp_path / "lake").table("energy_rejects").read()
    assert values(rejects_df, "response_id", "body") == list(
        enumerate(malformed_bodies)
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    names = [
        "a,b",
        'say "hi"',
        '"',
        "C:\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        " pad ",
        " ",
        "#1",
        "通信",
    ]
    rows = [
        {"facility_id": name, "billing_date": date(2025, 3, 1), "report_source": name}
        for name in [*names, "x" * 5000]
    ]
    write_exports(
        make_input_df(spark, "billing_records", rows), BILLING_EXPORTS, str(tmp_path)
    )
    result_df = read_exports(spark, BILLING_EXPORTS, str(tmp_path))
    assert values(result_df, "facility_id", "report_source") == sorted(
        (row["facility_id"], row["report_source"]) for row in rows
    )


def test_line_ids_preserve_order_across_part_files(spark, tmp_path):
    ids = random.Random(1).sample(range(10_000), 400)
    rows = [
        report(n, "t", report_hour=n, export_date=date(2025, 3, 1 + (n < 500)))
        for n in ids
    ]
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_exports(
            make_input_df(spark, "capacity_reports", rows),
            CAPACITY_EXPORTS,
            str(tmp_path),
        )
    assert len(list(tmp_path.glob("*20250301.csv/part-*"))) > 1

    with session_conf(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        result_df = read_exports(spark, CAPACITY_EXPORTS, str(tmp_path))
        numbered_rows = values(result_df, "export_date", "line_id", "report_hour")
    assert len({row[:2] for row in numbered_rows}) == len(ids)
    assert [row[2] for row in numbered_rows] == sorted(ids, key=lambda n: (n < 500, n))


def test_reads_single_file_exports_from_source_system(spark, tmp_path):
    header = ",".join(CAPACITY_EXPORTS.schema.names)
    lines = [
        f"{name},2025-03-01T00:00:00,0,9,5,40,blade,hot,1.2,1,0,0,10,30,TOOL"
        for name in "BA"
    ]
    (tmp_path / "server_capacity_20250301.csv").write_bytes(
        "\r\n".join([header, *lines]).encode()
    )
    (tmp_path / "billing_20250301.csv").write_text("another,feed\n1,2\n")
    result_df = read_exports(spark, CAPACITY_EXPORTS, str(tmp_path))
    assert values(
        result_df, "line_id", "facility_id", "cooling_temp_celsius", "report_source"
    ) == [
        (1, "B", None, "TOOL"),
        (2, "A", None, "TOOL"),
    ]
    assert set(values(result_df, "_source_file", "export_date")) == {
        ("server_capacity_20250301.csv", date(2025, 3, 1))
    }


def test_reingest_overwrites_only_affected_day_and_lookback_ends_on_run_date(
    spark, tmp_path
):
    def run_ingest(subdir, days, utilization, **options):
        rows = [
            report(day, "t", utilization, export_date=date(2025, 3, day))
            for day in days
        ]
        data_dir = write_input_files(tmp_path / subdir, capacity_reports=rows)
        return ingest.capacity_csv_ingest(
            spark, data_dir, output_dir=tmp_path / "lake", **options
        )

    initial_rows = collect_rows(run_ingest("first", [17, 18, 19, 20], 1))
    assert len(initial_rows) == 4
    assert len({row["_row_hash"] for row in initial_rows}) == 1
    recent_df = run_ingest("again", [19], 2, days_back=2)
    assert values(recent_df, "_source_file", "server_utilization_pct") == [
        ("server_capacity_20250318.csv", "1"),
        ("server_capacity_20250319.csv", "2"),
    ]
