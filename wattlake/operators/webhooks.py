"""Webhook channel: signature verification, validation and normalization of ticket deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import with_column_once
from wattlake.functions.documents import (
    blank_if_absent,
    is_object,
    parse_json_object,
    value_at,
)
from wattlake.functions.hashing import hmac_sha256
from wattlake.functions.times import format_iso_timestamp
from wattlake.operators import events
from wattlake.schemas import TICKET_FIELDS
from wattlake.settings import Settings

CHANNEL = "webhook"
ACCEPTED = "accepted"

# The optional key that wraps the ticket in a payload, and each event field's path in the ticket.
WRAPPER_KEY = "freshdesk_webhook"
TICKET_PATHS = {
    "subject": "ticket_subject",
    "status": "ticket_status",
    "priority": "ticket_priority",
    "requester_email": "requester.email",
    "agent_email": "agent.email",
    "group_name": "group.name",
    "created_at": "ticket_created_at",
    "updated_at": "ticket_updated_at",
}

# JSON values of ``ticket_id`` that are treated as unassigned. The string "0" is a valid id.
_FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def verify_signatures(deliveries: DataFrame, settings: Settings) -> DataFrame:
    """Add ``signature_valid``: whether the signature exactly matches the HMAC of the body.

    Verification is skipped only if disabled in the settings; a missing secret is an error. The
    comparison is not constant-time, which is fine for landed data but not for a live endpoint.
    """
    if settings.skip_verification:
        return deliveries.withColumn("signature_valid", F.lit(True))
    spark = deliveries.sparkSession
    body = F.expr("coalesce(body, X'')")
    expected = [
        hmac_sha256(spark, secret, body) for secret in settings.signing_secrets()
    ]
    is_valid = F.array_contains(F.array(*expected), F.col("signature")).eqNullSafe(True)
    return with_column_once(deliveries, "signature_valid", is_valid)


def validate_deliveries(deliveries: DataFrame, settings: Settings) -> DataFrame:
    """Add ``signature_valid``, the parsed ``document``, any rejection ``reason`` and ``outcome``.

    Bodies without a valid signature are never parsed.
    """
    text = F.when(
        F.col("signature_valid"), F.try_validate_utf8(F.col("body").cast("string"))
    )
    reason = (
        F.when(F.expr("NOT signature_valid"), events.INVALID_SIGNATURE)
        .when(F.isnull("document"), events.INVALID_JSON)
        .when(~is_object("document"), events.WRONG_SHAPE)
    )
    outcome = (
        F.when(F.isnull("reason"), ACCEPTED)
        .when(F.col("signature_valid"), events.INVALID_JSON)
        .otherwise(events.INVALID_SIGNATURE)
    )
    return (
        verify_signatures(deliveries, settings)
        .transform(with_column_once, "document", F.try_parse_json(text))
        .withColumn("reason", reason)
        .withColumn("outcome", outcome)
    )


def normalize_tickets(validated: DataFrame) -> DataFrame:
    """Add the ticket event fields to validated deliveries, all as raw strings."""
    ticket = F.coalesce("_wrapped", "document")
    has_id = ~F.to_json(value_at(ticket, "ticket_id")).isin(*_FALSY_JSON_VALUES)
    extracted_columns = {
        name: blank_if_absent(f"_fields.{path}", ticket, path)
        for name, path in TICKET_PATHS.items()
    }
    derived_columns = {
        "source": F.lit(events.TICKET_SOURCE),
        "event_type": F.when(has_id, "ticket_updated").otherwise("ticket_created"),
        "ingested_at": format_iso_timestamp("received_at", "+00:00"),
        "ticket_id": F.expr("coalesce(_fields.ticket_id, '')"),
        "raw_payload": F.expr("IF(reason IS NULL, string(body), NULL)"),
    }
    paths = ["ticket_id", *TICKET_PATHS.values()]
    body = derived_columns["raw_payload"]
    wrapped = parse_json_object(body, [f"{WRAPPER_KEY}.{path}" for path in paths])[
        WRAPPER_KEY
    ]
    fields = F.when(F.isnull("_wrapped"), parse_json_object(body, paths)).otherwise(
        wrapped
    )
    return (
        validated.transform(
            with_column_once, "_wrapped", value_at("document", WRAPPER_KEY)
        )
        .transform(with_column_once, "_fields", fields)
        .withColumns(extracted_columns | derived_columns)
        .drop("_wrapped", "_fields")
    )


def audit_deliveries(deliveries: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per delivery with its validation outcome and HTTP status code."""
    is_accepted = F.isnull("reason")
    status_code = (
        F.when(is_accepted, 200).when(F.col("signature_valid"), 400).otherwise(401)
    )
    return normalize_tickets(validate_deliveries(deliveries, settings)).select(
        "delivery_id",
        "signature_valid",
        status_code.alias("status_code"),
        "outcome",
        F.when(is_accepted, F.col("ticket_id")).alias("ticket_id"),
    )


def build_webhook_arrivals(deliveries: DataFrame, settings: Settings) -> DataFrame:
    """Build one arrival per delivery: either a normalized ticket event or a rejection."""
    return (
        normalize_tickets(validate_deliveries(deliveries, settings))
        .withColumn("element_index", F.lit(events.WHOLE_BODY_INDEX))
        .select(
            *events.arrival_columns(CHANNEL, "delivery_id", "received_at"),
            *TICKET_FIELDS,
        )
    )


def get_rejected_deliveries(deliveries: DataFrame, settings: Settings) -> DataFrame:
    """Return dead letters for the rejected deliveries, each with its original ``signature``."""
    arrival_columns = events.arrival_columns(CHANNEL, "delivery_id", "received_at")
    validated = validate_deliveries(deliveries, settings)
    indexed = validated.withColumn("element_index", F.lit(events.WHOLE_BODY_INDEX))
    return events.get_dead_letters(
        indexed.select(*arrival_columns, "signature"), F.col("signature")
    )


def as_tickets(ticket_events: DataFrame) -> DataFrame:
    """Convert webhook events to ticket rows, restoring ``delivery_id`` and ``received_at``."""
    return ticket_events.selectExpr(
        "bigint(item_id) AS delivery_id", "arrived_at AS received_at", *TICKET_FIELDS
    )


def get_accepted_tickets(deliveries: DataFrame, settings: Settings) -> DataFrame:
    """Return the normalized ticket of each accepted delivery. Retries are not deduplicated."""
    accepted = validate_deliveries(deliveries, settings).filter("reason IS NULL")
    return normalize_tickets(accepted).select(
        "delivery_id", "received_at", *TICKET_FIELDS
    )
