"""Queue channel: serialize events to JSON messages and parse incoming messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import with_column_once
from wattlake.functions.documents import is_object, to_json_with_nulls
from wattlake.operators import events
from wattlake.schemas import EVENT_FIELDS

CHANNEL = "queue"
DEFAULT_QUEUE = "integration-events"


def encode_messages(
    df: DataFrame, fields: Sequence[str], message_id: Column, enqueued_at: Column
) -> DataFrame:
    """Serialize each row's ``fields``, including nulls, as the JSON body of a queue message."""
    return df.select(
        message_id.alias("message_id"),
        enqueued_at.alias("enqueued_at"),
        to_json_with_nulls(F.struct(*fields)).alias("body"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed ``document``, and a rejection ``reason`` if the body is not a JSON object."""
    reason = F.when(F.isnull("document"), events.INVALID_JSON).when(
        ~is_object("document"), events.WRONG_SHAPE
    )
    parsed_df = with_column_once(messages, "document", F.try_parse_json("body"))
    return parsed_df.withColumn("reason", reason)


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return dead-letter records for messages whose body is not a JSON object."""
    arrival_cols = events.arrival_columns(CHANNEL, "message_id", "enqueued_at")
    parsed_df = parse_messages(messages).withColumn(
        "element_index", F.lit(events.WHOLE_BODY_INDEX)
    )
    return events.get_dead_letters(parsed_df.select(*arrival_cols))


def build_message_arrivals(messages: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """Build one arrival per message. ``record_json`` holds the raw body, so no field is lost."""
    return (
        events.add_event_fields(parse_messages(messages), "body")
        .withColumn("element_index", F.lit(events.WHOLE_BODY_INDEX))
        .select(
            *events.arrival_columns(channel, "message_id", "enqueued_at"),
            *EVENT_FIELDS,
            F.col("body").alias("record_json"),
        )
    )


def as_messages(queued_events: DataFrame) -> DataFrame:
    """Rename the origin columns to ``message_id`` and ``enqueued_at``."""
    return queued_events.withColumnsRenamed(
        {"item_id": "message_id", "arrived_at": "enqueued_at"}
    )
