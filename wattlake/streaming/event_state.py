"""Streaming jobs that maintain tables derived from webhook and broker events.

Per-key aggregates live in Spark's state store, and each batch writes only the updated keys. There
is no watermark, so late rows are kept and state is never evicted; use RocksDB for large streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.analytics import sessions, tickets
from wattlake.functions.numbers import sum_or_zero
from wattlake.functions.times import utc_date
from wattlake.operators import envelopes, events, webhooks
from wattlake.settings import Settings
from wattlake.sources.batches import Scope
from wattlake.sources.inputs import stream_input
from wattlake.sources.lakehouse import Lakehouse
from wattlake.streaming.runner import run_batches

_TICKET_STATE_COLUMNS = (
    "delivery_id",
    "subject",
    "status",
    "priority",
    "requester_email",
    "agent_email",
    "group_name",
    "updated_at",
)
_UNIQUE_EVENT_COLUMNS = (
    "push_id",
    "envelope_index",
    "envelope_id",
    "received_at",
    "source",
    "event_type",
    "subject",
    "record_json",
)


def webhook_reject_rate_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count webhook outcomes per 15-minute window to detect spikes in forged or malformed requests.

    State grows by 96 windows a day regardless of traffic, so a few state partitions are enough.
    """
    lake = Lakehouse(spark, output_dir)
    deliveries = stream_input(spark, data_dir, "webhook_deliveries")
    reject_rates = compute_reject_rates(
        webhooks.validate_deliveries(deliveries, Settings.of(spark))
    )
    return _materialize_aggregate(
        reject_rates, "window_start", lake, "webhook_reject_rates", state_partitions=4
    )


def ticket_state_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest state of each ticket from out-of-order and duplicate webhook events."""
    lake = Lakehouse(spark, output_dir)
    latest_states = (
        tickets.ticket_versions(_ticket_stream(spark, data_dir))
        .groupBy("ticket_id")
        .agg(
            tickets.last_version_struct(*_TICKET_STATE_COLUMNS).alias("last"),
            F.min("updated_at").alias("first_updated_at"),
            F.count("*").alias("deliveries"),
        )
        .select("ticket_id", "last.*", "first_updated_at", "deliveries")
    )
    return _materialize_aggregate(latest_states, "ticket_id", lake, "ticket_state")


def envelope_dedup_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate broker events, keeping the first arrival however late a redelivery comes."""
    lake = Lakehouse(spark, output_dir)
    pushes = stream_input(spark, data_dir, "envelope_pushes")
    accepted_events = events.accepted(envelopes.build_push_arrivals(pushes))
    # Envelopes without an id are never duplicates, so key them by push id and index.
    dedup_key = "coalesce('id ' || envelope_id, concat_ws(' ', push_id, envelope_index)) AS identity"
    arrival_order = F.struct("received_at", "push_id", "envelope_index")
    first_arrivals = (
        envelopes.as_envelopes(accepted_events)
        .groupBy(F.expr(dedup_key))
        .agg(
            F.min_by(F.struct(*_UNIQUE_EVENT_COLUMNS), arrival_order).alias("first"),
            F.count("*").alias("n"),
        )
        .selectExpr("identity", "first.*", "n AS copies")
    )
    unique_events = _materialize_aggregate(
        first_arrivals, "identity", lake, "unique_events"
    )
    return unique_events.drop("identity", "record_json")


def ticket_sessions_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sessionize ticket events by requester to detect incidents and alarm floods.

    Sessions are stored per day and merged across midnight on read. A batch therefore rebuilds only
    the cells for its own requesters and dates, regardless of session length.
    """
    lake = Lakehouse(spark, output_dir)
    activity_log = lake.cell_log("ticket_sessions_log", "event_date", "requester")
    sessions_table = lake.table("ticket_sessions")

    def build_sessions(cells: Scope) -> DataFrame:
        return sessions.build_daily_sessions(activity_log.read(cells))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        slots = sessions.aggregate_slot_activity(batch).withColumn(
            "event_date", utc_date("first_at")
        )
        activity_log.refresh(
            sessions_table, activity_log.append(slots, batch_id), build_sessions
        )

    stream = sessions.extract_session_events(_ticket_stream(spark, data_dir))
    run_batches(stream, process_batch, lake.checkpoint("ticket_sessions"))
    return sessions.merge_daily_sessions(sessions_table.read())


def compute_reject_rates(validated_deliveries: DataFrame) -> DataFrame:
    """Compute outcome counts, reject rate and total body size per 15-minute UTC window."""
    outcomes = (webhooks.ACCEPTED, events.INVALID_SIGNATURE, events.INVALID_JSON)
    return (
        validated_deliveries.groupBy(F.window("received_at", "15 minutes"))
        .agg(
            F.count("*").alias("deliveries"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ],
            (F.count("reason") / F.count("*")).alias("reject_rate"),
            sum_or_zero(F.length("body")).alias("body_bytes"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def _ticket_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = stream_input(spark, data_dir, "webhook_deliveries")
    return webhooks.get_accepted_tickets(deliveries, Settings.of(spark))


def _materialize_aggregate(
    aggregate: DataFrame,
    key: str,
    lake: Lakehouse,
    table_name: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into ``table_name`` and return the table's contents."""
    table = lake.change_log(table_name, [key])
    run_batches(
        aggregate, table.put, lake.checkpoint(table_name), "update", state_partitions
    )
    return table.read()
