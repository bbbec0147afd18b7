"""Bronze energy: parse raw hourly demand API responses into one row per record with audit data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import with_column_once
from wattlake.functions.documents import (
    array_elements,
    is_object,
    mark_numbers,
    parse_json_object,
    parse_json_objects,
    build_string_schema,
    unmark_numbers,
    value_at,
)
from wattlake.functions.times import (
    format_compact_timestamp,
    hour_start,
    hours,
    format_iso_timestamp,
    parse_wall_clock,
    utc_clock,
)
from wattlake.operators.joins import join_dimension
from wattlake.operators.ranking import top_n_per_key

DEFAULT_DAYS_BACK = 7
DEFAULT_PAGE_SIZE = 500

# JSON keys of a demand record, the type code for demand, and audit column values for this source.
RECORD_KEYS = (
    "period",
    "respondent",
    "respondent-name",
    "type",
    "type-name",
    "value",
    "value-units",
)
DEMAND_TYPE = "D"
SOURCE_SYSTEM = "EIA_API"
SOURCE_ENDPOINT = "electricity/rto/region-data"

_BRONZE_NAMES = {key: "eia_" + key.replace("-", "_") for key in RECORD_KEYS}
_BODY_SCHEMA = (
    f"response struct<data: array<{build_string_schema(RECORD_KEYS)}>>, _misfit string"
)
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "_misfit",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_RECORD_OUTCOMES = ("other_series", "bad_period", "outside_window", "kept")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``records`` (``response.data``, or null) and ``status``: ok, no_data or unreadable.

    Bodies are parsed with an explicit schema. The few that don't match it, for example because of
    a non-object element, fall back to per-element parsing. Record fields still need
    ``unmark_numbers``, which is cheaper after exploding the records into rows.
    """
    parsed_body = F.from_json(mark_numbers("body"), _BODY_SCHEMA, _STRICT_JSON)
    document = F.try_parse_json("body")
    fallback_records = F.zip_with(
        array_elements(value_at(document, "response.data")),
        parse_json_objects(
            parse_json_object("body", ["response.data"])["response"]["data"],
            RECORD_KEYS,
        ),
        lambda element, record: F.when(is_object(element), record),
    )
    records = F.when(F.isnull("_body._misfit"), F.col("_body.response.data")).otherwise(
        fallback_records
    )
    status = (
        F.when(F.array_size("records") > 0, "ok")
        .when(is_object(document), "no_data")
        .otherwise("unreadable")
    )
    return (
        responses.transform(with_column_once, "_body", parsed_body)
        .transform(with_column_once, "records", records)
        .withColumn("status", status)
        .drop("_body")
    )


def get_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return responses whose body is not a valid JSON object, adding only a ``reason`` column."""
    syntax_check = F.from_json("body", "_misfit string", _STRICT_JSON)
    return (
        with_column_once(responses, "_body", syntax_check)
        .filter("_body IS NULL OR _body._misfit IS NOT NULL")
        .select(*responses.columns, F.lit("unreadable").alias("reason"))
    )


def extract_demand_records(
    responses: DataFrame, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Return one row per demand record for the requested region within the lookback window.

    Each row has the response columns except ``body``, the ``record_index`` and the record's fields
    as raw strings under their Bronze column names. Records are not deduplicated.
    """
    record = F.col("record")
    return (
        _add_lookback_window(parse_responses(responses), days_back)
        .select("*", F.posexplode("records").alias("record_index", "record"))
        .transform(with_column_once, "_period", parse_wall_clock(record["period"]))
        .filter(_matches_request(record) & _in_lookback_window(F.col("_period")))
        .select(
            *[column for column in responses.columns if column != "body"],
            "record_index",
            *[
                unmark_numbers(record[key]).alias(name)
                for key, name in _BRONZE_NAMES.items()
            ],
        )
    )


def bronze_energy(
    responses: DataFrame, grid_regions: DataFrame, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Build the Bronze energy rows from API responses, with facility and audit columns.

    The facility is looked up by the requested region. Unmapped regions get a placeholder id so
    that their rows remain visible. ``_is_valid`` only indicates that the value is not null.
    """
    batch_id = F.concat_ws(
        "_", F.lit("eia"), "eia_region", format_compact_timestamp("fetched_at")
    )
    enriched_df = (
        join_dimension(responses, grid_regions, "eia_region", "left", "response_id")
        .transform(
            with_column_once, "_ingestion_timestamp", format_iso_timestamp("fetched_at")
        )
        .transform(with_column_once, "_batch_id", batch_id)
    )
    return extract_demand_records(enriched_df, days_back).select(
        "response_id",
        "record_index",
        *_BRONZE_NAMES.values(),
        F.expr("coalesce(facility_id, 'UNKNOWN-' || eia_region) AS facility_id"),
        "eia_region",
        "_ingestion_timestamp",
        F.lit(SOURCE_SYSTEM).alias("_source_system"),
        F.lit(SOURCE_ENDPOINT).alias("_source_endpoint"),
        "_batch_id",
        F.isnotnull("eia_value").alias("_is_valid"),
    )


def audit_responses(
    responses: DataFrame, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Return one row per response with its status and record counts by outcome."""
    outcomes = F.coalesce(F.transform("records", _classify_record), F.array())
    classified_df = with_column_once(
        _add_lookback_window(parse_responses(responses), days_back),
        "verdicts",
        outcomes,
    )
    total = F.array_size("verdicts").cast("bigint")
    counts = [
        (total - F.array_size(F.array_remove("verdicts", outcome))).alias(outcome)
        for outcome in _RECORD_OUTCOMES
    ]
    return classified_df.select(
        "response_id", "eia_region", "status", total.alias("records"), *counts
    )


def get_first_page(records: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return the earliest ``page_size`` demand records for each region, numbered from 1."""
    order_by = [parse_wall_clock("eia_period"), "response_id", "record_index"]
    return top_n_per_key(records, ["eia_region"], order_by, page_size).select(
        "eia_region",
        "row_position",
        "response_id",
        "record_index",
        "eia_period",
        "eia_value",
    )


def _add_lookback_window(responses: DataFrame, days_back: int) -> DataFrame:
    with_window_end = with_column_once(
        responses, "_last_hour", hour_start(utc_clock("fetched_at"))
    )
    return with_column_once(
        with_window_end, "_first_hour", F.col("_last_hour") - hours(24 * days_back)
    )


def _matches_request(record: Column) -> Column:
    respondent = unmark_numbers(record["respondent"])
    return (record["type"] == DEMAND_TYPE) & (respondent == F.col("eia_region"))


def _in_lookback_window(period: Column) -> Column:
    return period.between(F.col("_first_hour"), F.col("_last_hour"))


def _classify_record(record: Column) -> Column:
    period = parse_wall_clock(record["period"])
    return (
        F.when(~F.coalesce(_matches_request(record), F.lit(False)), "other_series")
        .when(_in_lookback_window(period), "kept")
        .when(period.isNull(), "bad_period")
        .otherwise("outside_window")
    )
