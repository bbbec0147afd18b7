"""Push channel: wrap outgoing events in broker envelopes and parse incoming envelopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import with_column_once
from wattlake.functions.documents import (
    array_elements,
    is_object,
    parse_json_objects,
    to_json_with_nulls,
)
from wattlake.functions.hashing import uuid_from
from wattlake.functions.text import empty_to_null
from wattlake.operators import events
from wattlake.schemas import TICKET_FIELDS

CHANNEL = "push"

# The event type of ticket envelopes, and the version of the envelope format.
TICKET_EVENT_TYPE = "integration.freshdesk.ticket"
DATA_VERSION = "1.0"

# Maps each outbox column to its JSON key in the envelope.
_ENVELOPE_KEYS = {
    "envelope_id": "id",
    "event_type": "eventType",
    "subject": "subject",
    "event_time": "eventTime",
    "data_version": "dataVersion",
}


def wrap_envelopes(
    df: DataFrame, id_col: str, fields: Sequence[str], event_type: str, subject: Column
) -> DataFrame:
    """Wrap each event in an envelope, returning its header columns and the ``message`` to publish.

    The message is a JSON array with a single envelope, whose ``data`` holds ``fields``. The
    envelope id is derived from ``id_col``, so consumers can deduplicate republished rows.
    """
    header_df = df.select(
        id_col,
        uuid_from(F.concat_ws("/", F.lit(event_type), id_col)).alias("envelope_id"),
        F.lit(event_type).alias("event_type"),
        subject.alias("subject"),
        F.col("ingested_at").alias("event_time"),
        F.lit(DATA_VERSION).alias("data_version"),
        F.struct(*fields).alias("data"),
    )
    envelope = F.struct(
        *[F.col(name).alias(key) for name, key in _ENVELOPE_KEYS.items()], "data"
    )
    return header_df.withColumn("message", to_json_with_nulls(F.array(envelope))).drop(
        "data"
    )


def build_ticket_envelopes(tickets: DataFrame) -> DataFrame:
    """Build one envelope per accepted ticket delivery."""
    subject = F.concat(F.lit("tickets/"), "ticket_id")
    return wrap_envelopes(
        tickets, "delivery_id", TICKET_FIELDS, TICKET_EVENT_TYPE, subject
    )


def validate_pushes(pushes: DataFrame) -> DataFrame:
    """Add a ``reasons`` array with each envelope's rejection reason, or null if it is valid.

    The body must be a single envelope or an array of them. Otherwise ``reasons`` itself is null.
    """
    envelopes = F.coalesce(
        array_elements("document"), F.when(is_object("document"), F.array("document"))
    )
    parsed_df = with_column_once(pushes, "document", F.try_parse_json("body"))
    return with_column_once(
        parsed_df, "reasons", F.transform(envelopes, _rejection_reason)
    )


def get_malformed_pushes(pushes: DataFrame) -> DataFrame:
    """Return dead-letter records for pushes and envelopes that contain no valid event."""
    return events.get_dead_letters(_explode_envelopes(validate_pushes(pushes)))


def build_push_arrivals(pushes: DataFrame) -> DataFrame:
    """Build one arrival per envelope or malformed push. Redeliveries are not deduplicated.

    Valid events also include ``envelope_id``, ``record_json`` (the envelope's ``data``) and
    ``push_source`` (the source of the first valid event in the same push).
    """
    first_valid_index = (
        F.array_position(F.transform("reasons", F.isnull), True).cast("int") - 1
    )
    first_valid_envelope = F.get("contents", first_valid_index)
    envelope = F.get("contents", "element_index")
    parsed_df = (
        validate_pushes(pushes)
        .transform(
            with_column_once, "contents", parse_json_objects("body", ["id", "data"])
        )
        .transform(
            with_column_once,
            "push_source",
            events.extract_source(first_valid_envelope["data"]),
        )
    )
    arrivals = _explode_envelopes(
        parsed_df,
        envelope["data"].alias("record_json"),
        empty_to_null(envelope["id"]).alias("envelope_id"),
        F.col("push_source"),
    )
    return events.add_event_fields(arrivals, "record_json")


def as_envelopes(pushed_events: DataFrame) -> DataFrame:
    """Rename the origin columns to ``push_id`` (bigint), ``envelope_index`` and ``received_at``."""
    rename_map = {
        "item_id": "push_id",
        "element_index": "envelope_index",
        "arrived_at": "received_at",
    }
    renamed_df = pushed_events.withColumnsRenamed(rename_map)
    return renamed_df.withColumn("push_id", F.col("push_id").try_cast("bigint"))


def _rejection_reason(envelope: Column) -> Column:
    return (
        F.when(is_object(envelope, "data"), None)
        .when(is_object(envelope), events.NO_DATA)
        .otherwise(events.WRONG_SHAPE)
    )


def _explode_envelopes(validated_pushes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Explode pushes into one arrival per envelope or malformed push, appending ``extra_cols``."""
    reason = (
        F.when(F.isnull("document"), events.INVALID_JSON)
        .when(F.isnull("reasons"), events.WRONG_SHAPE)
        .otherwise(F.col("element"))
    )
    envelopes = events.explode_elements(validated_pushes, "reasons").withColumn(
        "reason", reason
    )
    return envelopes.select(
        *events.arrival_columns(CHANNEL, "push_id", "received_at"), *extra_cols
    )
