"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    FACILITIES,
    STOP_MESSAGE,
    write_input_files,
    at,
    list_parquet_files,
    delivery,
    write_csv_export,
    load_sql,
    reading,
    report,
    run_sql,
    sensor_message,
    session_conf,
    values,
)
from wattlake import settings
from wattlake.jobs import discover_input_jobs
from wattlake.schemas import NUMBERED_CAPACITY_LINE
from wattlake.session import with_conf
from wattlake.sources.event_store import EventStore
from wattlake.sources.inputs import read_input, stream_input
from wattlake.sources.lakehouse import Lakehouse
from wattlake.sources.queues import Queue
from wattlake.streaming import channels

DIMENSIONS = ("facilities", "grid_regions", "rfi_projects")

# Maps each streaming job to the table it writes last or that its other outputs depend on.
STREAM_TABLES = {
    "webhook_intake_stream": "event_rejects",
    "rfi_poll_stream": "event_rejects",
    "queue_drain_stream": "event_rejects",
    "event_hub_run": "bronze_events",
    "energy_gold_stream": "silver_energy",
    "energy_batch_quality_stream": "energy_batch_quality",
    "energy_feed_silence_stream": "energy_feed_silences",
    "capacity_alert_stream": "capacity_alerts",
    "demand_cooling_join_stream": "demand_cooling_matches",
    "webhook_reject_rate_stream": "webhook_reject_rates",
    "ticket_state_upsert": "ticket_state",
    "envelope_dedup_stream": "unique_events",
    "ticket_sessions_stream": "ticket_sessions",
    "power_sensor_stream": "facility_power",
}


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, tmp_path / "lake")


@pytest.fixture
def run(spark, tmp_path, lake):
    """Return a function that writes new input rows and runs a stream from its checkpoint."""

    def run_stream(job, **input_rows):
        return discover_input_jobs()[job](
            spark, write_input_files(tmp_path, **input_rows), output_dir=lake.folder
        )

    return run_stream


def test_revisions_update_and_delete_only_affected_partitions(run, lake):
    history = [reading(day, f"2025-03-0{day}T01", 100) for day in (1, 2, 3, 4)]
    run("energy_gold_stream", facilities=FACILITIES, energy_readings=history)
    unaffected_files = {
        file for file in list_parquet_files(lake.folder) if "2025-03-04" in file
    }

    revisions = [
        reading(11, "2025-03-01T01", 40, _ingestion_timestamp="2025-03-11T00"),
        reading(12, "2025-03-02T01", None, _ingestion_timestamp="2025-03-12T00"),
        reading(13, "2025-03-03T01", 999, _ingestion_timestamp="2025-03-09T00"),
    ]
    run("energy_gold_stream", energy_readings=revisions)
    stale_revision = reading(
        14, "2025-03-02T01", 7, _ingestion_timestamp="2025-03-11T00"
    )
    kpis = run("energy_gold_stream", energy_readings=[stale_revision])

    expected = [
        (date(2025, 3, 1), 40),
        (date(2025, 3, 3), 100),
        (date(2025, 3, 4), 100),
    ]
    assert values(kpis, "measurement_date", "total_energy_mwh") == expected
    regions = lake.table("gold_regional_performance").read()
    assert values(regions, "measurement_date", "total_regional_energy_mwh") == expected
    assert unaffected_files and unaffected_files <= list_parquet_files(lake.folder)


def test_export_files_are_loaded_once_and_latest_export_wins(
    run, tmp_path, lake, stop_while_writing
):
    def write_export(day, *lines):
        filename = f"server_capacity_202503{day}.csv"
        write_csv_export(tmp_path, filename, NUMBERED_CAPACITY_LINE.names, lines)

    job = "capacity_file_pickup_stream"
    first_ts = "2025-03-10T01:00:00"
    second_ts = "2025-03-10T02:00:00"
    write_export(
        11,
        report(5, first_ts, 55, cooling_temp_celsius=30),
        report(6, second_ts, "n/a"),
    )
    run(job, facilities=FACILITIES)
    write_export(
        10, report(1, first_ts, 10), report(2, second_ts, 20), report(3, "unset")
    )
    stop_while_writing(lake.table("silver_capacity"))
    with pytest.raises(StreamingQueryException, match=STOP_MESSAGE):
        run(job)

    counts = run(job)
    assert values(counts, *counts.columns) == [
        (date(2025, 3, 10), 3, 0, 2, 1, 0),
        (date(2025, 3, 11), 2, 1, 0, 1, 1),
    ]
    assert values(lake.table("silver_capacity").read(), "line_id", "_source_file") == [
        (5, "server_capacity_20250311.csv")
    ]


def test_feed_gaps_split_on_late_data_and_extend_to_run_time(spark, run):
    def make_readings(*ingestion_times):
        return [
            reading(0, None, None, _ingestion_timestamp=f"2025-03-{ts}")
            for ts in ingestion_times
        ]

    job = "energy_feed_silence_stream"
    first_batch = make_readings("17T00", "19T02", "21T12")
    assert values(run(job, energy_readings=first_batch), "silent_hours") == [50]
    assert (
        values(run(job, energy_readings=make_readings("18T01")), "silent_hours") == []
    )
    with session_conf(spark, {settings.RUN_TIME: "2025-03-22T14:00:00"}):
        assert values(run(job), "silent_hours", "resumed_at") == [
            (26, None),
            (58, datetime(2025, 3, 21, 12)),
        ]


def test_late_event_merges_multi_day_sessions(run):
    def make_deliveries(steps):
        # The email address is fictitious.
        body = {"ticket_id": 1, "requester": {"email": "monitor@site.example"}}
        start = datetime(2025, 3, 7, 22)
        return [
            delivery(n, body, str(start + timedelta(minutes=30 * n))) for n in steps
        ]

    job = "ticket_sessions_stream"
    initial_sessions = run(
        job, webhook_deliveries=make_deliveries([-40, *range(150), *range(151, 210)])
    )
    assert values(initial_sessions, "events") == [1, 59, 150]
    merged_sessions = run(job, webhook_deliveries=make_deliveries([150]))
    assert values(merged_sessions, "events", "tickets", "session_start") == [
        (1, 1, at("2025-03-07T02:00")),
        (210, 1, at("2025-03-07T22:00")),
    ]


def test_sensor_corrections_update_hourly_metrics_and_invalid_messages_stay_in_bronze(
    run, lake, stop_while_writing
):
    def make_message(offset, sensor, minute, kw, facility="A-1"):
        return sensor_message(
            offset, sensor, f"2025-03-09T02:{minute:02}", kw, facility
        )

    job = "power_sensor_stream"
    first_batch = [
        make_message(1, "s1", 0, 10),
        make_message(2, "s1", 30, 90),
        make_message(3, "s2", 0, 5),
    ]
    run(job, facilities=FACILITIES, sensor_messages=first_batch)
    second_batch = [
        make_message(4, "s1", 30, 30),
        make_message(5, "s2", 5, -1),
        make_message(6, "s3", 0, 1, "X"),
    ]
    stop_while_writing(lake.table("facility_power"))
    with pytest.raises(StreamingQueryException, match=STOP_MESSAGE):
        truncated_message = {"message_offset": 8, "value": "{"}
        run(
            job,
            sensor_messages=[
                *second_batch,
                make_message(7, "s1", 99, 1),
                truncated_message,
            ],
        )

    columns = "hour_start", "sensors", "measurements", "avg_power_kw", "peak_sensor_kw"
    assert values(run(job), *columns) == [(datetime(2025, 3, 9, 2), 2, 3, 25, 30)]
    reasons = values(lake.table("bronze_power_sensors").read(), "reason")
    assert reasons == [*[None] * 5, "invalid_power", "unidentified", "unreadable_time"]


def test_failed_publish_keeps_bronze_rows_and_is_retried_on_restart(
    run, lake, monkeypatch
):
    def fail_publish(store, envelopes):
        raise RuntimeError(STOP_MESSAGE)

    store = EventStore(lake)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=STOP_MESSAGE
    ):
        patch.setattr(EventStore, "publish", fail_publish)
        run(
            "webhook_intake_stream",
            webhook_deliveries=[delivery(1, {}), delivery(2, [])],
        )
    bronze_rows = values(store.events(), "item_id", "batch_id")
    assert [item_id for item_id, _ in bronze_rows] == ["1"]

    run("webhook_intake_stream")
    assert values(store.events(), "item_id", "batch_id") == bronze_rows
    assert values(store.outbox.read(), "delivery_id") == [1]
    assert values(store.rejects.read(), "item_id", "reason") == [("2", "wrong_shape")]


def test_queue_is_drained_in_bounded_batches_with_increasing_ids(spark, tmp_path, lake):
    for index, body in enumerate(["{}", "not json", "{}", "{}"]):
        message = {
            "message_id": f"m{index}",
            "enqueued_at": at("2025-03-10"),
            "body": body,
        }
        write_input_files(tmp_path, queue_messages=[message])
        time.sleep(0.02)
    with session_conf(spark, {settings.MAX_BYTES_PER_BATCH: "1"}):
        stats = channels.drain_queue(
            stream_input(spark, str(tmp_path), "queue_messages"), lake
        )
    assert (stats.rows, len(stats.batches)) == (3, 4)
    batch_ids = [
        batch_id
        for _, batch_id in values(EventStore(lake).events(), "item_id", "batch_id")
    ]
    assert batch_ids == sorted(set(batch_ids))


def test_file_with_old_modification_time_is_still_read(run, tmp_path):
    message = {"message_id": "m", "enqueued_at": at("2025-03-10"), "body": "{}"}
    run("queue_drain_stream", queue_messages=[message])
    write_input_files(tmp_path, queue_messages=[message])
    os.utime(tmp_path / "queue_messages.parquet/part-1.parquet", (1e9, 1e9))
    assert run("queue_drain_stream").count() == 2


def test_small_state_uses_few_partitions_and_preserves_session_conf(
    spark, odd_dir, tmp_path
):
    session = with_conf(spark, {"spark.sql.shuffle.partitions": "500"})
    discover_input_jobs()["webhook_reject_rate_stream"](
        session, odd_dir, output_dir=tmp_path
    )
    assert len(list(tmp_path.glob("checkpoints/*/state/0/[0-9]*"))) == 4
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"


def test_polling_counts_only_messages_from_current_run(spark, odd_dir, lake):
    queue = Queue.open(spark, lake.path("a queue"))
    projects = read_input(spark, odd_dir, "rfi_projects")

    def poll():
        responses = stream_input(spark, odd_dir, "rfi_responses")
        return channels.enqueue_polled_rfis(responses, projects, queue, lake)

    assert poll() == len(run_sql(load_sql("rfi_poll_stream"), odd_dir))
    assert poll() == 0
    bodies = [json.loads(body) for body in values(queue.read(), "body")]
    assert {len(body) for body in bodies} == {11}
    assert any(None in body.values() for body in bodies)


def test_stream_keeps_running_with_trigger_interval(spark, run, tmp_path, lake):
    def make_message(index):
        return {
            "message_id": f"m{index}",
            "enqueued_at": at("2025-03-10"),
            "body": "{}",
        }

    with session_conf(
        spark, {settings.TRIGGER_INTERVAL: "1 second"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(
            run, "queue_drain_stream", queue_messages=[make_message(1)]
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_input_files(tmp_path, queue_messages=[make_message(2)])
            query.processAllAvailable()
        finally:
            query.stop()
        assert values(future.result(), "message_id") == ["m1", "m2"]
