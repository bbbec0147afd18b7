"""Tests for batch ingestion of event channels and for the event store."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    write_input_files,
    at,
    list_parquet_files,
    delivery,
    make_input_df,
    collect_rows,
    sign_webhook,
    values,
)
from wattlake.functions.hashing import hmac_key_blocks
from wattlake.operators import envelopes, events, messages, polls, webhooks
from wattlake.plans import events as jobs
from wattlake.plans.replay import event_dead_letters
from wattlake.schemas import TICKET_FIELDS
from wattlake.settings import Settings
from wattlake.sources.event_store import EventStore, UnknownSourceError
from wattlake.sources.lakehouse import Lakehouse


@pytest.fixture
def settings(spark):
    return Settings.of(spark)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, tmp_path / "lake")


def push(push_id, *payloads):
    body = json.dumps([{"data": payload} for payload in payloads])
    return {"push_id": push_id, "received_at": at("2025-03-10T12:00"), "body": body}


def queued_events(spark, *sources):
    bodies = [json.dumps({"source": name}) for name in sources]
    rows = [
        {"message_id": f"m{index}", "enqueued_at": at("2025-03-10"), "body": body}
        for index, body in enumerate(bodies)
    ]
    return events.accepted(
        messages.build_message_arrivals(make_input_df(spark, "queue_messages", rows))
    )


def test_invalid_signature_takes_precedence_over_invalid_body(spark, settings):
    # The malformed bodies and the forged signature are synthetic test data.
    rows = [
        delivery(1, b"{") | {"signature": "0" * 64},
        delivery(2, b"{"),
        delivery(3, [1]),
    ]
    rows += [delivery(4, b'{"a": "\xff"}'), delivery(5, {"ticket_id": 7})]
    audit = webhooks.audit_deliveries(
        make_input_df(spark, "webhook_deliveries", rows), settings
    )
    assert values(audit, "delivery_id", "status_code", "ticket_id") == [
        (1, 401, None),
        (2, 400, None),
        (3, 400, None),
        (4, 400, None),
        (5, 200, "7"),
    ]


def test_signature_verification_is_skipped_only_when_configured(spark, settings):
    unsigned_df = make_input_df(
        spark, "webhook_deliveries", [delivery(1, {}) | {"signature": None}]
    )
    with pytest.raises(ValueError, match="secret is empty"):
        webhooks.verify_signatures(unsigned_df, replace(settings, webhook_secret=""))
    skip_settings = replace(settings, webhook_secret="", skip_verification=True)
    assert values(webhooks.audit_deliveries(unsigned_df, skip_settings), "outcome") == [
        "accepted"
    ]


def test_webhook_secret_is_configurable_and_not_leaked_in_query_plans(spark, settings):
    secret = "made-up-for-this-test"
    custom_settings = replace(settings, webhook_secret=secret)
    rows = [
        delivery(1, b"{}") | {"signature": sign_webhook(b"{}", secret)},
        delivery(2, b"{}"),
    ]
    audit = webhooks.audit_deliveries(
        make_input_df(spark, "webhook_deliveries", rows), custom_settings
    )
    assert values(audit, "delivery_id", "signature_valid") == [(1, True), (2, False)]
    debug_output = (
        audit._jdf.queryExecution().toString() + repr(custom_settings)
    ).lower()
    for secret_repr in [
        secret,
        *map(bytes.hex, [secret.encode(), *hmac_key_blocks(secret)]),
    ]:
        assert secret_repr[:20] not in debug_output


def test_event_type_is_updated_only_for_truthy_ticket_id(spark, settings):
    bodies = [{"ticket_id": value} for value in (7, 0, "0", None, False, "")] + [{}]
    rows = [delivery(delivery_id, body) for delivery_id, body in enumerate(bodies)]
    tickets = webhooks.get_accepted_tickets(
        make_input_df(spark, "webhook_deliveries", rows), settings
    )
    assert [
        row[1:] for row in values(tickets, "delivery_id", "ticket_id", "event_type")
    ] == [
        ("7", "ticket_updated"),
        ("0", "ticket_created"),
        ("0", "ticket_updated"),
        ("", "ticket_created"),
        ("false", "ticket_created"),
        ("", "ticket_created"),
        ("", "ticket_created"),
    ]


def test_poll_lookback_is_exclusive_and_invalid_records_are_rejected_individually(
    spark,
):
    times = ["2025-03-10T11:00:00Z", "2025-03-10T06:00:00.000001-05:00", "soon"]
    body = json.dumps([*[{"updated_at": time} for time in times], "text"])
    response = {
        "response_id": 1,
        "project_id": "p",
        "fetched_at": at("2025-03-10T12:00"),
        "body": body,
    }
    responses = make_input_df(spark, "rfi_responses", [response])
    projects = make_input_df(
        spark, "rfi_projects", [{"project_id": "p", "company_id": "c"}]
    )
    assert values(
        polls.build_poll_arrivals(responses, projects), "element_index", "reason"
    ) == [
        (1, None),
        (2, "unreadable_time"),
        (3, "wrong_shape"),
    ]
    longer_lookback_df = events.accepted(
        polls.build_poll_arrivals(responses, projects, lookback_hours=2)
    )
    assert values(longer_lookback_df, "element_index") == [0, 1]


def test_tickets_round_trip_through_outbox(spark, settings, odd_dir, lake):
    for _ in range(2):
        outbox = jobs.ticket_envelope_outbox(spark, odd_dir, output_dir=lake.folder)
    pushes = outbox.selectExpr(
        "delivery_id AS push_id", "now() AS received_at", "message AS body"
    )
    unwrapped_df = envelopes.as_envelopes(envelopes.build_push_arrivals(pushes))
    deliveries = spark.read.parquet(f"{odd_dir}/webhook_deliveries.parquet")
    tickets = webhooks.get_accepted_tickets(deliveries, settings)
    assert values(unwrapped_df, "push_id", *TICKET_FIELDS) == values(
        tickets, "delivery_id", *TICKET_FIELDS
    )

    outbox_rows = collect_rows(outbox)
    assert len({row["envelope_id"] for row in outbox_rows}) == len(outbox_rows)
    for row in outbox_rows:
        [envelope] = json.loads(row["message"])
        assert tuple(envelope.pop("data")) == TICKET_FIELDS
        assert envelope == {
            "id": row["envelope_id"],
            "eventType": row["event_type"],
            "subject": row["subject"],
            "eventTime": row["event_time"],
            "dataVersion": "1.0",
        }


def test_push_ingest_appends_batches_idempotently(spark, tmp_path, lake):
    payload = {"source": "a", "extra": {"list": [1, None, "é"]}}
    first_dir = write_input_files(
        tmp_path / "first", envelope_pushes=[push(1, payload, None)]
    )
    second_dir = write_input_files(
        tmp_path / "second", envelope_pushes=[push(2, {"source": "a"})]
    )
    for data_dir in (first_dir, second_dir, first_dir):
        batch = jobs.envelope_push_ingest(spark, data_dir, output_dir=lake.folder)
    store = EventStore(lake)
    assert [json.loads(text) for text in values(batch, "record_json")] == [payload]
    assert values(store.summary(), "source", "total_records", "batch_files") == [
        ("a", 2, 2)
    ]
    assert values(store.rejects.read(), "item_id", "element_index", "reason") == [
        ("1", 1, "no_data")
    ]


def test_push_can_be_partitioned_by_its_first_source(spark, tmp_path, lake):
    data_dir = write_input_files(
        tmp_path, envelope_pushes=[push(1, None, {"source": "a"}, {"source": "b"})]
    )
    jobs.envelope_push_ingest(
        spark, data_dir, output_dir=lake.folder, file_by_first_source=True
    )
    assert values(EventStore(lake).events("a"), "source") == ["a", "b"]


def test_arbitrary_source_names_round_trip_through_event_store(spark, lake):
    names = [
        "a/b",
        "a_b",
        "A_b",
        "..",
        "météo feed",
        "007",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 400,
    ]
    store = EventStore(lake)
    assert store.land(queued_events(spark, *names), F.lit("batch_1")) == len(names)
    assert len({key.lower() for key in store.bronze.partitions()}) == len(names)
    for name in names:
        assert values(store.events(name), "source") == [name]


def test_reads_return_only_latest_batch_and_reject_unknown_sources(spark, lake):
    store = EventStore(lake)
    assert store.land(queued_events(spark), F.lit("batch_0")) == 0
    assert not list_parquet_files(lake.folder)
    store.land(queued_events(spark, *"aaaaab"), F.lit("batch_1"))
    store.land(queued_events(spark, *"aa"), F.lit("batch_2"))

    page_columns = "batch_id", "row_position", "record_count"
    assert values(store.latest("a", limit=3), *page_columns) == [
        ("batch_2", 1, 2),
        ("batch_2", 2, 2),
    ]
    assert values(store.latest(limit=1), "source", "item_id") == [
        ("a", "m0"),
        ("b", "m5"),
    ]
    assert values(store.summary("a"), "total_records", "batch_files") == [(7, 2)]
    for read in (store.latest, store.summary):
        with pytest.raises(UnknownSourceError):
            read("A")


def test_dead_letters_preserve_original_bytes(spark, odd_dir, lake):
    event_dead_letters(spark, odd_dir, output_dir=lake.folder)
    dead_letters = lake.table("event_dead_letters").read().filter("channel = 'webhook'")
    deliveries = spark.read.parquet(f"{odd_dir}/webhook_deliveries.parquet")
    original_bodies = dict(values(deliveries, "delivery_id", "body"))
    dead_letter_rows = values(dead_letters, "item_id", "body")
    assert dead_letter_rows
    assert all(
        body == original_bodies[int(item_id)] for item_id, body in dead_letter_rows
    )
