"""Incremental jobs avoid data loss, duplicates and unnecessary reprocessing."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.helpers import (
    FACILITIES,
    GRID_REGIONS,
    RUN_TIME,
    STOP_MESSAGE,
    write_input_files,
    assert_same_rows,
    at,
    list_parquet_files,
    delivery,
    write_csv_export,
    make_input_df,
    load_sql,
    reading,
    report,
    collect_rows,
    run_sql,
    sign_webhook,
    values,
)
from wattlake import settings
from wattlake.jobs import discover_input_jobs
from wattlake.plans import events, stages, stored_layers
from wattlake.schemas import CAPACITY_LINE, INPUT_TABLES
from wattlake.session import with_conf
from wattlake.sources.batches import BucketedLog
from wattlake.sources.event_store import EventStore, UnknownSourceError
from wattlake.sources.lakehouse import Lakehouse
from wattlake.sources.tables import MissingTableError


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, tmp_path / "lake")


@pytest.fixture
def run(spark, tmp_path, lake):
    """Return a function that appends input rows and runs a job, reusing the output directory."""
    dimensions = {"facilities": FACILITIES, "grid_regions": GRID_REGIONS}
    write_input_files(tmp_path, **dict.fromkeys(INPUT_TABLES, ()) | dimensions)

    def run_job(job, new_inputs=(), **options):
        data_dir = write_input_files(tmp_path, **dict(new_inputs))
        return discover_input_jobs()[job](
            spark, data_dir, output_dir=lake.folder, **options
        )

    return run_job


def poll(response_id, project_id):
    body = json.dumps(
        [{"id": response_id, "updated_at": "2025-03-10T00:30"}, "no record"]
    )
    metadata = {"response_id": response_id, "project_id": project_id}
    return metadata | {"fetched_at": at("2025-03-10T01:00"), "body": body}


def response(response_id, value):
    record = f'{{"period": "2025-03-10T01", "respondent": "R1", "type": "D", "value": {value}}}'
    metadata = {"response_id": response_id, "eia_region": "R1"}
    body = f'{{"response": {{"data": [{record}]}}}}'
    return metadata | {"fetched_at": at(f"2025-03-1{response_id}"), "body": body}


def message(index, body='{"source": "a"}'):
    return {"message_id": f"m{index}", "enqueued_at": at("2025-03-10"), "body": body}


def push(push_id, payload='{"source": "a"}'):
    return {
        "push_id": push_id,
        "received_at": at("2025-03-10"),
        "body": f'[{{"data": {payload}}}, 5]',
    }


def test_polling_projects_sequentially_enqueues_each_rfi_once(run, lake):
    def poll_and_count(new_inputs=(), **options):
        return values(
            run("rfi_poll_stream", new_inputs, report_written=True, **options),
            "written",
        )

    projects = [{"project_id": project, "company_id": "4"} for project in "abc"]
    responses = [
        poll(response_id, project) for response_id, project in enumerate("abcx")
    ]
    assert poll_and_count(
        {"rfi_projects": projects, "rfi_responses": responses}, project_ids=["a"]
    ) == [1]
    assert poll_and_count(project_ids=["b"]) == [1]
    assert values(run("rfi_poll_stream"), "rfi_id") == ["0", "1", "2"]
    assert values(EventStore(lake).rejects.read(), "item_id") == ["0", "1", "2"]


def test_reading_populated_event_store_does_not_modify_files(spark, run, lake):
    write_report = run(
        "queue_drain_stream", {"queue_messages": [message(1)]}, report_written=True
    )
    assert values(write_report, *write_report.columns) == [("queue", "a", 1)]
    files = list_parquet_files(lake.folder)
    assert values(run("latest_events"), "message_id") == ["m1"]
    assert values(run("event_source_summary"), "source", "total_records") == [("a", 1)]
    summary = events.serve_event_summary(spark, lake.folder, source="a")
    assert values(summary, "latest_arrival") == [at("2025-03-10")]
    with pytest.raises(UnknownSourceError):
        events.serve_latest_events(spark, lake.folder, source="b")
    assert list_parquet_files(lake.folder) == files


def test_push_ingest_writes_only_new_pushes(run, lake):
    run("envelope_push_ingest", {"envelope_pushes": [push(1)]})
    assert values(
        run("envelope_push_ingest", {"envelope_pushes": [push(2)]}), "push_id"
    ) == [1, 2]
    assert values(EventStore(lake).summary(), "total_records", "batch_files") == [
        (2, 2)
    ]
    assert values(EventStore(lake).rejects.read(), "item_id") == ["1", "2"]


def test_bronze_preserves_raw_numeric_literals(run):
    literals = ["-0", "0.0001", "1.50", "12345678.5", "12345678901234567.89", "1e999"]
    responses = [
        response(response_id, literal)
        for response_id, literal in enumerate(literals, 1)
    ]
    bronze = run("energy_bronze_ingest", {"energy_responses": responses})
    assert values(bronze, "eia_value") == literals

    payload = f'{{"rfi_id":1.50,"note":"1.50 \\" 2.50]","deep":[{",".join(literals)}]}}'
    push_events = run("envelope_push_ingest", {"envelope_pushes": [push(1, payload)]})
    assert values(push_events, "rfi_id", "record_json") == [("1.50", payload)]
    webhook_inputs = {"webhook_deliveries": [delivery(1, b'{"ticket_id": 12345678.0}')]}
    assert values(run("webhook_intake_stream", webhook_inputs), "ticket_id") == [
        "12345678.0"
    ]


def test_every_invalid_facility_id_is_stored(run, lake):
    rows = [
        reading(n, "2025-03-10T00", 1, facility_id=f"X{n % 50:02}") for n in range(100)
    ]
    checks = run("energy_quality_suite", {"energy_readings": rows})
    [details] = values(checks.filter("check_name = 'valid_facility_ids'"), "details")
    assert details.startswith("Invalid ids: 50, from X00 to X49")
    invalid_ids = lake.table(details.split()[-1]).read()
    assert values(invalid_ids, "facility_id", "row_count") == [
        (f"X{n:02}", 2) for n in range(50)
    ]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    run, lake, stop_while_writing
):
    def run_upsert(new_inputs=()):
        changes = run("energy_silver_upsert", new_inputs).filter(
            "action <> 'unchanged'"
        )
        return values(changes, "action", "previous_demand_mwh", "energy_demand_mwh")

    facility_ids = [facility["facility_id"] for facility in FACILITIES]
    history = [
        reading(n, "2025-03-10T00", 5, facility_id=facility_id)
        for n, facility_id in enumerate(facility_ids)
    ]
    initial_inputs = {"energy_readings": history, "energy_responses": [response(1, 7)]}
    assert run_upsert(initial_inputs) == [("insert", None, 7)]
    files = list_parquet_files(lake.folder)
    silver_files = list_parquet_files(lake.path("silver_energy"))
    assert run_upsert() == [("insert", None, 7)]
    assert list_parquet_files(lake.folder) == files

    stop_while_writing(lake.table("silver_energy"))
    with pytest.raises(RuntimeError, match=STOP_MESSAGE):
        run_upsert({"energy_responses": [response(2, 8)]})
    assert run_upsert({"energy_responses": [response(3, 9)]}) == [("update", 7, 9)]
    assert values(lake.table("silver_energy").read(), "energy_demand_mwh") == [
        5,
        5,
        5,
        5,
        9,
    ]
    assert (
        len(silver_files - list_parquet_files(lake.path("silver_energy")))
        == 1
        < len(silver_files)
    )


def test_energy_stream_preserves_existing_silver_and_idle_run_preserves_report(
    run, lake, spark
):
    existing_readings = make_input_df(
        spark, "energy_readings", [reading(1, "2025-03-10T00", 5)]
    )
    stages.store_silver_energy(
        lake,
        existing_readings,
        make_input_df(spark, "facilities", FACILITIES),
        RUN_TIME,
    )
    run("energy_gold_stream", {"energy_readings": [reading(2, "2025-03-10T01", 6)]})
    assert values(run("energy_gold_stream"), "total_energy_mwh") == [11]
    assert values(lake.table("energy_promotion_report").read(), "records_out") == [2]


def test_file_pickup_preserves_existing_silver_and_reads_only_capacity_exports(
    run, lake, spark, tmp_path
):
    existing_reports = [
        report(hour, f"2025-03-10T0{hour}:00:00", hour) for hour in (1, 2, 3)
    ]
    run("capacity_csv_ingest", {"capacity_reports": existing_reports})
    facilities = make_input_df(spark, "facilities", FACILITIES)
    bronze = lake.table("bronze_capacity").read()
    silver = stages.build_silver_capacity(bronze, facilities, RUN_TIME)
    lake.table("silver_capacity").replace(silver)

    lines = [
        report(0, f"2025-03-10T0{hour}", load)
        for hour, load in [(3, 30), (3, 9), (4, 40)]
    ]
    write_csv_export(
        tmp_path, "server_capacity_20250311.csv", CAPACITY_LINE.names, lines
    )
    write_csv_export(tmp_path, "billing_20250312.csv", CAPACITY_LINE.names, lines)
    write_csv_export(
        tmp_path, "server_capacity_20250313.csv", CAPACITY_LINE.names[::-1], lines
    )
    counts = run("capacity_file_pickup_stream")
    assert values(lake.table("silver_capacity").read(), "server_utilization_pct") == [
        1,
        2,
        30,
        40,
    ]
    assert values(
        counts, "export_date", "lines", "silver_lines", "superseded_lines"
    ) == [
        (date(2025, 3, 10), 3, 2, 1),
        (date(2025, 3, 11), 3, 2, 1),
    ]
    [rejected_path] = values(lake.table("capacity_pickup_rejects").read(), "path")
    assert rejected_path.endswith("server_capacity_20250313.csv")


def test_long_running_session_does_not_increase_rows_read_per_batch(
    spark, tmp_path, monkeypatch
):
    # The email address is synthetic test data.
    body = {"ticket_id": 1, "requester": {"email": "monitor@site.example"}}
    start = datetime(2025, 3, 1)
    for day in range(10):
        delivery_ids = range(48 * day, 48 * day + 48)
        deliveries = [
            delivery(n, body, str(start + timedelta(minutes=30 * n)))
            for n in delivery_ids
        ]
        write_input_files(tmp_path, webhook_deliveries=deliveries)

    rows_read, original_read = [], BucketedLog.read

    def read_and_count(log, partitions):
        rows_read.append(original_read(log, partitions).count())
        return original_read(log, partitions)

    monkeypatch.setattr(BucketedLog, "read", read_and_count)
    rate_limited_spark = with_conf(spark, {settings.MAX_BYTES_PER_BATCH: "1"})
    sessions = discover_input_jobs()["ticket_sessions_stream"](
        rate_limited_spark, str(tmp_path)
    )
    assert values(sessions, "events", "tickets") == [(480, 1)]
    assert rows_read == [48] * 10


def test_keyed_stream_writes_only_changed_keys(run, lake, spark):
    def make_update(delivery_id, ticket_id):
        return delivery(
            delivery_id, {"ticket_id": ticket_id, "ticket_updated_at": "2025-03-10T00"}
        )

    run(
        "ticket_state_upsert",
        {"webhook_deliveries": [make_update(n, n) for n in range(1, 6)]},
    )
    states = run("ticket_state_upsert", {"webhook_deliveries": [make_update(9, 5)]})
    assert values(states, "deliveries") == [1, 1, 1, 1, 2]
    assert spark.read.parquet(lake.path("ticket_state")).count() == 6


def test_running_monitor_alerts_when_feed_goes_stale_after_startup(
    spark, tmp_path, lake
):
    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    last_reading = reading(1, None, None, _ingestion_timestamp="2025-03-19T12")
    data_dir = write_input_files(tmp_path, energy_readings=[last_reading])
    alerts = lake.table("energy_feed_silences")
    streaming_spark = with_conf(spark, {settings.TRIGGER_INTERVAL: "1 second"})
    with ThreadPoolExecutor() as pool:
        job = discover_input_jobs()["energy_feed_silence_stream"]
        job_future = pool.submit(job, streaming_spark, data_dir, output_dir=lake.folder)
        try:
            wait_for(alerts.exists)
            assert not alerts.partitions()
            streaming_spark.conf.set(settings.RUN_TIME, "2025-03-22T12:00:00")
            wait_for(alerts.partitions)
        finally:
            for query in streaming_spark.streams.active:
                query.stop()
        assert values(job_future.result(), "silent_hours", "resumed_at") == [(72, None)]


def test_dead_letter_replay_ingests_newly_valid_events_exactly_once(
    run, lake, spark, tmp_path, monkeypatch
):
    # The retired secret is a dummy test value.
    def make_signed_delivery(delivery_id, body, secret):
        return delivery(delivery_id, body) | {"signature": sign_webhook(body, secret)}

    def fail_publish(store, envelopes):
        raise RuntimeError(STOP_MESSAGE)

    ticket = b'{"ticket_id": 7}'
    rejected = [
        make_signed_delivery(1, ticket, "old"),
        make_signed_delivery(2, b"[", "old"),
        make_signed_delivery(3, ticket, "?"),
    ]
    write_input_files(
        tmp_path,
        webhook_deliveries=rejected,
        rfi_projects=[{"project_id": "a", "company_id": "4"}],
        rfi_project_additions=[
            {"project_id": project, "company_id": "5"} for project in "ab"
        ],
        rfi_responses=[poll(4, "b"), poll(5, "c") | {"body": "[]"}],
        queue_messages=[message(6, "7")] * 2,
    )
    replay_spark = with_conf(spark, {settings.RETIRED_SECRETS: "older old"})

    def replay():
        return discover_input_jobs()["dead_letter_replay"](
            replay_spark, str(tmp_path), output_dir=lake.folder
        )

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=STOP_MESSAGE
    ):
        patch.setattr(EventStore, "publish", fail_publish)
        replay()
    for outcomes in (replay(), replay()):
        columns = (
            "item_id previous_reason reason events_landed ticket_id company_id".split()
        )
        assert values(outcomes, *columns) == [
            ("1", "invalid_signature", None, 1, "7", None),
            ("2", "invalid_signature", "invalid_json", 0, None, None),
            ("3", "invalid_signature", "invalid_signature", 0, None, None),
            ("4", "unlisted_project", None, 1, None, "5"),
            ("4", "wrong_shape", "wrong_shape", 0, None, None),
            ("5", "unlisted_project", "unlisted_project", 0, None, None),
            ("m6", "wrong_shape", "wrong_shape", 0, None, None),
        ]
    assert values(EventStore(lake).events(), "source") == ["freshdesk", "procore"]
    assert values(EventStore(lake).outbox.read(), "subject") == ["tickets/7"]


def test_standalone_jobs_build_each_layer_from_stored_upstream_layer(
    spark, odd_dir, tmp_path, lake
):
    dimensions_dir = write_input_files(
        tmp_path / "lists", facilities=FACILITIES, grid_regions=GRID_REGIONS
    )
    downstream_jobs = (
        stored_layers.gate_bronze,
        stored_layers.build_silver,
        stored_layers.build_gold,
    )
    for job in downstream_jobs:
        with pytest.raises(MissingTableError):
            job(spark, lake.folder, dimensions_dir)
    reports = [stored_layers.ingest_bronze(spark, lake.folder, odd_dir)]
    reports += [job(spark, lake.folder, dimensions_dir) for job in downstream_jobs]
    row_counts = {
        item: count for df in reports for item, count in values(df, "item", "records")
    }

    records = run_sql(load_sql("energy_bronze_ingest"), odd_dir)
    records.sort(key=lambda record: (record["response_id"], record["record_index"]))
    valid_records = [
        row | {"reading_id": n} for n, row in enumerate(records) if row["_is_valid"]
    ]
    lines = run_sql(load_sql("exported_capacity_lines"), odd_dir)
    validated_dir = write_input_files(
        tmp_path / "gated",
        facilities=FACILITIES,
        energy_readings=valid_records,
        capacity_reports=lines,
    )
    assert len(row_counts) == 14
    assert (row_counts["bronze_energy"], row_counts["bronze_capacity"]) == (
        len(records),
        len(lines),
    )
    assert row_counts["quarantine"] == len(records) - len(valid_records)
    for name in (
        "facility_energy_kpis",
        "regional_performance",
        "capacity_summary",
        "ml_features",
    ):
        expected = run_sql(load_sql(name), validated_dir)
        assert_same_rows(collect_rows(lake.table(f"gold_{name}").read()), expected)
        assert row_counts[name] == len(expected)
