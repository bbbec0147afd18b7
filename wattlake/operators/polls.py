"""The poll channel: recently updated RFIs (requests for information) from landed poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import with_column_once
from wattlake.functions.documents import (
    array_elements,
    blank_if_absent,
    is_object,
    parse_json_objects,
)
from wattlake.functions.times import hours_between, format_iso_timestamp, parse_instant
from wattlake.operators import events
from wattlake.operators.joins import join_dimension
from wattlake.operators.messages import encode_messages
from wattlake.schemas import RFI_FIELDS

CHANNEL = "poll"
DEFAULT_LOOKBACK_HOURS = 1

# JSON path of each event field in a polled record: first the ids, then the nullable fields.
RFI_ID_PATHS = {"project_id": "project_id", "rfi_id": "id"}
RFI_PATHS = {
    "subject": "subject",
    "status": "status",
    "created_by": "created_by.email",
    "created_at": "created_at",
    "updated_at": "updated_at",
}


def split_responses(responses: DataFrame) -> DataFrame:
    """Return one row per ``record`` or malformed response, with a ``reason`` if it is rejected."""
    reason = F.when(F.isnull("document"), events.INVALID_JSON).when(
        ~is_object("record"), events.WRONG_SHAPE
    )
    return (
        responses.transform(with_column_once, "document", F.try_parse_json("body"))
        .transform(with_column_once, "records", array_elements("document"))
        .transform(events.explode_elements, "records")
        .withColumnRenamed("element", "record")
        .withColumn("reason", reason)
        .drop("document", "records")
    )


def normalize_rfis(responses: DataFrame) -> DataFrame:
    """Split responses into records and add the RFI event fields. Expects ``company_id``."""
    id_columns = {
        name: F.expr(f"coalesce(_fields.{path}, '')")
        for name, path in RFI_ID_PATHS.items()
    }
    nullable_columns = {
        name: blank_if_absent(f"_fields.{path}", "record", path)
        for name, path in RFI_PATHS.items()
    }
    metadata_columns = {
        "source": F.lit(events.RFI_SOURCE),
        "event_type": F.lit("rfi_updated"),
        "ingested_at": format_iso_timestamp("fetched_at", "+00:00"),
    }
    parsed_records = parse_json_objects("body", (RFI_ID_PATHS | RFI_PATHS).values())
    return (
        with_column_once(responses, "_texts", parsed_records)
        .transform(split_responses)
        .withColumn("_fields", F.get("_texts", "element_index"))
        .withColumns(id_columns | nullable_columns | metadata_columns)
        .drop("_texts", "_fields")
    )


def get_malformed_polls(responses: DataFrame) -> DataFrame:
    """Return dead letters for bodies that are not JSON arrays and records that are not objects."""
    arrival_columns = events.arrival_columns(CHANNEL, "response_id", "fetched_at")
    return events.get_dead_letters(split_responses(responses).select(*arrival_columns))


def get_unlisted_polls(responses: DataFrame, projects: DataFrame) -> DataFrame:
    """Return dead letters for well-formed responses of unlisted projects, with ``project_id``."""
    arrival_columns = events.arrival_columns(CHANNEL, "response_id", "fetched_at")
    return (
        join_dimension(responses, projects, "project_id", "anti", "response_id")
        .filter(F.isnotnull(array_elements(F.try_parse_json("body"))))
        .withColumn("element_index", F.lit(events.WHOLE_BODY_INDEX))
        .withColumn("reason", F.lit(events.UNLISTED_PROJECT))
        .select(*arrival_columns, "project_id")
    )


def build_poll_arrivals(
    responses: DataFrame,
    projects: DataFrame,
    lookback_hours: float = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Build arrivals from the poll responses of the listed projects.

    An RFI becomes an event if it was updated strictly within the lookback window before its poll.
    Older RFIs are skipped, and those without a parseable update time are rejected. A malformed
    response or record does not affect the others.
    """
    listed_df = join_dimension(
        responses, projects, "project_id", "inner", "response_id"
    )
    age_hours = F.when(
        F.isnull("reason"), hours_between(parse_instant("updated_at"), "fetched_at")
    )
    reason = F.coalesce("reason", F.when(F.isnull("age_hours"), events.UNREADABLE_TIME))
    return (
        normalize_rfis(listed_df)
        .transform(with_column_once, "age_hours", age_hours)
        .filter(F.isnull("age_hours") | (F.col("age_hours") < lookback_hours))
        .withColumn("reason", reason)
        .select(
            *events.arrival_columns(CHANNEL, "response_id", "fetched_at"), *RFI_FIELDS
        )
    )


def encode_rfi_messages(rfi_events: DataFrame) -> DataFrame:
    """Encode each RFI event as a queue message, identified by response id and record index."""
    message_id = F.concat_ws(":", "item_id", "element_index")
    return encode_messages(rfi_events, RFI_FIELDS, message_id, F.col("arrived_at"))


def as_rfis(queued_events: DataFrame) -> DataFrame:
    """Restore the response id and record index of decoded :func:`encode_rfi_messages` events."""
    return queued_events.selectExpr(
        "bigint(split_part(item_id, ':', 1)) AS response_id",
        "int(split_part(item_id, ':', 2)) AS record_index",
        *RFI_FIELDS,
    )
