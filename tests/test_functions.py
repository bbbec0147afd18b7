"""Tests for the shared column expressions."""

from __future__ import annotations

import math
import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import at, make_df, collect_rows, session_conf, sign_webhook
from wattlake.functions import documents, hashing, numbers, text, times
from wattlake.functions.columns import with_column_once


def evaluate_expression(spark, data_type, inputs, expression):
    """Evaluate an expression over column ``x`` and return the result for each input."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row["y"] for row in collect_rows(df.select(expression.alias("y")))]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, ansi):
    valid = {"7": 7.0, " -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1.2E4": 12000.0}
    invalid = [
        None,
        "",
        "n/a",
        "NaN",
        "inf",
        "12,5",
        "12d",
        "0x1p3",
        "1e999",
        "7\n",
        "\t7",
        "٧",
    ]
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(
            spark, "string", [*valid, *invalid], numbers.parse_number("x")
        )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_non_finite_doubles_are_null(spark):
    inputs = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, "double", inputs, numbers.finite("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_round_half_even_matches_numpy(spark):
    inputs = [thousandths / 1000 for thousandths in range(-3000, 3000, 5)]
    rounded = evaluate_expression(
        spark, "double", inputs, numbers.round_half_even(F.col("x"), 2)
    )
    assert rounded == np.round(inputs, 2).tolist()


def test_parse_wall_clock_requires_valid_date_and_hour_without_offset(spark):
    valid = {
        "2025-03-09T02": datetime(2025, 3, 9, 2),
        " 2025-03-09T02:30 ": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.1234567": datetime(2024, 2, 29, 23, 59, 59, 123456),
    }
    invalid = [
        "2025-03-09",
        "2025-3-9T02",
        "2025-02-29T00",
        "2025-03-09T24",
        "2025-03-09T02Z",
    ]
    parsed = evaluate_expression(
        spark, "string", [*valid, *invalid], times.parse_wall_clock("x")
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_instant_honors_offsets_and_defaults_to_utc(spark):
    equivalent = [
        "2025-03-09T02:30",
        "2025-03-09T02:30:00Z",
        "2025-03-09T08+05:30",
        "2025-03-09T02-00:30",
    ]
    invalid = [
        None,
        "",
        "2025-03-09T02:30+0100",
        "2025-03-09T02:30z",
        "2025-03-09T02:61Z",
    ]
    parsed = evaluate_expression(
        spark, "string", equivalent + invalid, times.parse_instant("x")
    )
    assert parsed == [at("2025-03-09T02:30")] * len(equivalent) + [None] * len(invalid)


@pytest.mark.parametrize(
    "clock",
    [
        "2025-03-09T02:30:00.000000",
        "2025-11-02T06:30:05.120000",
        "1969-12-31T23:59:59.000001",
    ],
)
def test_timestamps_are_formatted_in_utc_regardless_of_session_timezone(spark, clock):
    expression = F.struct(
        times.format_iso_timestamp("x", "+00:00"),
        times.format_compact_timestamp("x"),
        times.utc_date("x"),
    )
    [result] = evaluate_expression(spark, "timestamp", [at(clock)], expression)
    expected = [
        f"{clock}+00:00",
        f"{at(clock):%Y%m%d_%H%M%S}",
        date.fromisoformat(clock[:10]),
    ]
    assert list(result.values()) == expected


def test_hour_arithmetic_is_unaffected_by_dst_gap(spark):
    start = times.hour_start("x")
    midnight = times.wall_clock_literal(datetime(2025, 3, 9))
    expression = F.struct(
        start, times.whole_hours_between(midnight, start + times.hours(3))
    )
    [result] = evaluate_expression(
        spark, "timestamp_ntz", [datetime(2025, 3, 9, 2, 30)], expression
    )
    assert list(result.values()) == [datetime(2025, 3, 9, 2), 5]


def test_fold_lowercases_and_trims_only_spaces(spark):
    normalized = evaluate_expression(
        spark, "string", [" SØL ", "\tA", "  ", None], text.fold("x")
    )
    assert normalized == ["søl", "\ta", None, None]


def test_distinguishes_null_json_fields_from_missing_fields(spark):
    bodies = [
        '{"a": {"b": 7}}',
        '{"a": {"b": null}}',
        '{"a": {"B": 7}}',
        '{"a": "b"}',
        "[1]",
    ]
    document = F.parse_json("x")
    value = documents.parse_json_object("x", ["a.b"])["a"]["b"]
    parsed = evaluate_expression(
        spark, "string", bodies, documents.blank_if_absent(value, document, "a.b")
    )
    assert parsed == ["7", None, "", "", ""]


def test_parse_json_objects_tolerates_non_object_elements(spark):
    [parsed] = evaluate_expression(
        spark,
        "string",
        ['[{"a": "é"}, 5, {"a": 1.0}]'],
        documents.parse_json_objects("x", ["a"]),
    )
    assert (parsed[0], parsed[2]) == ({"a": "é"}, {"a": "1.0"})


def test_json_types(spark):
    bodies = ['"1"', "1", "1.5e300", "true", "null", '{"a": 1}', "[]"]
    objects = [f'{{"k\\"": {body}}}' for body in bodies]
    members = [
        entry
        for [entry] in evaluate_expression(
            spark, "string", objects, documents.member_types("x")
        )
    ]
    assert {member["field_name"] for member in members} == {'k"'}
    types = [member["json_type"] for member in members]
    assert types == ["string", "number", "number", "boolean", "null", "object", "array"]


def test_row_hashes_match_only_for_equal_rows(spark):
    distinct_rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),
        ("a", "", 1.0),
        ("", "a", 1.0),
        ("a", "b", 0.0),
    ]
    df = make_df(
        spark, "p string, q string, r double", [*distinct_rows, ("a", "b", -0.0)]
    )
    hashes = [
        row["h"]
        for row in collect_rows(df.select(hashing.row_hash(df.columns).alias("h")))
    ]
    assert len(set(hashes)) == len(distinct_rows)
    assert hashes[-1] == hashes[-2]


def test_ids_are_uuid_formatted_and_deterministic(spark):
    first_id, repeated_id, other_id = evaluate_expression(
        spark, "string", ["1", "1", "2"], hashing.uuid_from(F.col("x"))
    )
    assert re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", first_id)
    assert first_id == repeated_id != other_id


# Dummy test keys: short, exactly one block, longer than a block, and non-ASCII.
@pytest.mark.parametrize("secret", ["key", "k" * 64, "k" * 65, "schlüssel"])
def test_hmac_matches_python_stdlib(spark, secret):
    bodies = [b"", b'{"ticket_id":7}', bytes(range(256))]
    signatures = evaluate_expression(
        spark, "binary", bodies, hashing.hmac_sha256(spark, secret, "x")
    )
    assert signatures == [sign_webhook(body, secret) for body in bodies]


def test_with_column_once_prevents_inlining_into_filters(spark):
    df = with_column_once(spark.range(9), "digest", F.md5(F.col("id").cast("string")))
    plan = (
        df.filter("digest > 'a' AND digest < 'd'")._jdf.queryExecution().optimizedPlan()
    )
    assert plan.toString().count("md5(") == 1
