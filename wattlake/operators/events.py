"""Transformations and constants shared by the four event channels.

Each channel normalizes its raw items into *arrivals*: one row per accepted event or rejection. The
transformations are stateless, so they work in both batch and streaming. The arrival schema is:

``channel``, ``item_id``, ``arrived_at``
    Identify the source delivery, response, push or message.
``element_index``
    The position in the source item's array, or -1 if the row represents the whole body.
``reason``
    The rejection reason; null for accepted events.
``body``
    The original body of a rejected row, retained for replay.

Accepted events also include the applicable event fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import ColumnLike, with_column_once
from wattlake.functions.documents import parse_json_object
from wattlake.functions.text import empty_to_null
from wattlake.schemas import EVENT_FIELDS

WHOLE_BODY_INDEX = -1
ORIGIN_KEY = ("channel", "item_id", "element_index")
ORIGIN_COLUMNS = (*ORIGIN_KEY, "arrived_at")

# Source labels for ticket events, RFI events and events without a source.
TICKET_SOURCE = "freshdesk"
RFI_SOURCE = "procore"
UNKNOWN_SOURCE = "unknown"

INVALID_SIGNATURE = "invalid_signature"
INVALID_JSON = "invalid_json"
WRONG_SHAPE = "wrong_shape"
NO_DATA = "no_data"
UNREADABLE_TIME = "unreadable_time"
UNLISTED_PROJECT = "unlisted_project"


def arrival_columns(
    channel: str, item_id_col: str, arrived_at_col: str
) -> list[Column]:
    """Return the common arrival columns. Requires ``element_index``, ``reason`` and ``body``."""
    return [
        F.lit(channel).alias("channel"),
        F.col(item_id_col).cast("string").alias("item_id"),
        F.col("element_index"),
        F.col(arrived_at_col).alias("arrived_at"),
        F.col("reason"),
        F.expr("IF(reason IS NULL, NULL, binary(body)) AS body"),
    ]


def explode_elements(items: DataFrame, elements: str) -> DataFrame:
    """Explode an array column into one row per ``element``, with its ``element_index``.

    A null array produces one row representing the whole body; an empty array produces no rows.
    """
    return (
        items.select(
            "*", F.posexplode_outer(elements).alias("element_index", "element")
        )
        .filter(F.isnotnull("element_index") | F.isnull(elements))
        .fillna({"element_index": WHOLE_BODY_INDEX})
    )


def extract_source(event_json: ColumnLike) -> Column:
    """Extract the event's ``source`` field, defaulting to ``unknown``."""
    return _source_or_unknown(parse_json_object(event_json, ["source"])["source"])


def add_event_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Extract the event fields from a JSON column as raw strings. Missing fields are null."""
    return (
        with_column_once(df, "_fields", parse_json_object(json_col, EVENT_FIELDS))
        .selectExpr("* EXCEPT (_fields)", "_fields.*")
        .withColumn("source", _source_or_unknown("source"))
    )


def accepted(arrivals: DataFrame) -> DataFrame:
    """Filter arrivals to the accepted events."""
    return arrivals.filter("reason IS NULL").drop("reason", "body")


def get_dead_letters(arrivals: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return rejected arrivals as dead-letter records, appending any ``extra_cols``."""
    return arrivals.filter("reason IS NOT NULL").select(
        *ORIGIN_COLUMNS, "reason", "body", *extra_cols
    )


def _source_or_unknown(source: ColumnLike) -> Column:
    return F.coalesce(empty_to_null(source), F.lit(UNKNOWN_SOURCE))
