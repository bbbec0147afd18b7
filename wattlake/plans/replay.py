"""Jobs that store and replay dead letters from the event channels."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import envelopes, events, messages, polls, webhooks
from wattlake.operators.unions import union_all
from wattlake.plans.views import Views
from wattlake.scratch import materialize
from wattlake.settings import Settings
from wattlake.sources.event_store import EventStore
from wattlake.sources.lakehouse import Lakehouse

_DEAD_LETTER_KEY = list(events.ORIGIN_KEY)


def event_dead_letters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all four channels' dead letters to one table, with reasons and original bodies."""
    table = Lakehouse(spark, output_dir).table("event_dead_letters")
    return table.replace(_build_dead_letters(Views(spark, data_dir))).drop(
        "body", "signature"
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the dead letters, then revalidate them and ingest those that now pass.

    Responses for unlisted projects are also treated as dead letters. The replay additionally
    accepts retired signing secrets and the projects in ``rfi_project_additions``.
    """
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    projects = views.input("rfi_projects")
    unlisted_polls = polls.get_unlisted_polls(views.input("rfi_responses"), projects)
    lake.table("dead_letters").add_missing(
        union_all([_build_dead_letters(views), unlisted_polls]), _DEAD_LETTER_KEY
    )

    new_projects = views.input("rfi_project_additions").join(
        projects, "project_id", "anti"
    )
    settings = replace(views.settings, accepts_retired_secrets=True)
    return replay_dead_letters(lake, settings, projects.unionByName(new_projects))


def replay_dead_letters(
    lake: Lakehouse, settings: Settings, projects: DataFrame
) -> DataFrame:
    """Replay the unresolved dead letters, and return the outcome of every dead letter.

    Only invalid-signature and unlisted-project rejections are retryable; a malformed body is a
    permanent failure. Events and envelopes are inserted only if missing, and outcomes are written
    last, so the replay is idempotent and safe to rerun after a failure at any point.
    """
    store = EventStore(lake)
    outcomes = lake.change_log("dead_letter_outcomes", _DEAD_LETTER_KEY)
    dead_letters = lake.table("dead_letters").read()
    if outcomes.exists():
        dead_letters = dead_letters.join(
            outcomes.read().filter("reason IS NULL"), _DEAD_LETTER_KEY, "anti"
        )

    deliveries = dead_letters.filter(
        F.col("reason") == events.INVALID_SIGNATURE
    ).selectExpr(
        "item_id AS delivery_id", "arrived_at AS received_at", "body", "signature"
    )
    webhook_arrivals = materialize(
        webhooks.build_webhook_arrivals(deliveries, settings)
    )
    unlisted_polls = dead_letters.filter(F.col("reason") == events.UNLISTED_PROJECT)
    responses = unlisted_polls.selectExpr(
        "item_id AS response_id",
        "project_id",
        "arrived_at AS fetched_at",
        "string(body) AS body",
    )
    tickets = events.accepted(webhook_arrivals)
    rfis = materialize(events.accepted(polls.build_poll_arrivals(responses, projects)))

    # Round-trip RFIs through the queue message format so they match other polled events.
    rfi_events = events.accepted(
        messages.build_message_arrivals(polls.encode_rfi_messages(rfis), polls.CHANNEL)
    )
    batch_id = F.lit(f"batch_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_replay")
    store.land_missing(union_all([tickets, rfi_events]), batch_id)
    store.publish(envelopes.build_ticket_envelopes(webhooks.as_tickets(tickets)))

    resolved_polls = unlisted_polls.join(projects, "project_id", "semi").select(
        *_DEAD_LETTER_KEY
    )
    revalidated = union_all(
        [webhook_arrivals.select(*_DEAD_LETTER_KEY, "reason"), resolved_polls]
    )
    outcomes.put(
        _build_replay_outcomes(dead_letters, revalidated, union_all([tickets, rfis])),
        outcomes.next_number(),
    )
    return outcomes.read()


def _build_dead_letters(views: Views) -> DataFrame:
    return union_all(
        [
            webhooks.get_rejected_deliveries(
                views.input("webhook_deliveries"), views.settings
            ),
            polls.get_malformed_polls(views.input("rfi_responses")),
            envelopes.get_malformed_pushes(views.input("envelope_pushes")),
            messages.get_malformed_messages(views.input("queue_messages")).distinct(),
        ]
    )


def _build_replay_outcomes(
    dead_letters: DataFrame, revalidated: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return each dead letter's outcome, landed event count and reason (updated if revalidated)."""
    event_stats = landed.groupBy("channel", "item_id").agg(
        F.count("*").alias("events"),
        F.min("ticket_id").alias("ticket_id"),
        F.min("company_id").alias("company_id"),
    )
    return (
        dead_letters.selectExpr(*events.ORIGIN_COLUMNS, "reason AS previous_reason")
        .join(
            revalidated.withColumn("was_heard", F.lit(True)), _DEAD_LETTER_KEY, "left"
        )
        .join(
            event_stats.withColumn("element_index", F.lit(events.WHOLE_BODY_INDEX)),
            _DEAD_LETTER_KEY,
            "left",
        )
        .withColumn("reason", F.expr("IF(was_heard, reason, previous_reason)"))
        .selectExpr(
            *events.ORIGIN_COLUMNS,
            "previous_reason",
            "reason",
            "IF(reason IS NULL, 'replayed', 'refused') AS outcome",
            "nvl(events, 0) AS events_landed",
            "ticket_id",
            "company_id",
        )
    )
