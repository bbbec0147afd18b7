"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random

from tests.helpers import values
from tests.llm import brute_force
from tests.llm.corpora import documents
from wattlake.llm.pii import find_pii, redact_pii


def collect_pii_spans(spark, texts):
    pii_df = find_pii(documents(spark, enumerate(texts)))
    return [row.spans for row in sorted(pii_df.collect())]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        *"0125..--  @@++()_%aZé🙂\n",
        "255",
        "256",
        "000",
        "a@b.cd",
        "10.0.0.1",
        "version ",
    ]
    parts += ["4111111111111111", "4111 1111 ", "+49 30 1234567", "x.y", "1.2."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "0000255.1.1.1",
        "9" * 30 + ".1.1.1",
        "1.2.3.4.5.6.7.8",
    ]
    for text, spans in zip(texts, collect_pii_spans(spark, texts), strict=True):
        base_spans = [
            span[:3] for span in spans if span.kind in brute_force.PII_PATTERNS
        ]
        assert base_spans == brute_force.find_base_pii_spans(text), text


def test_matches_are_validated_by_checksum_and_scored_by_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN: GB82WEST12345698765432": [("iban", 1.0)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "4111 1111 1111 1112": [],
        "my SSN is 123-45-6789": [("ssn", 0.6)],
        "part 123-45-6789": [],
        "my SSN is 666-45-6789": [],
        "routing 123456780": [("routing_number", 0.6)],
        "routing 123456789": [],
        "call (212) 555-0100": [("local_phone", 0.6)],
        "call +1 (212) 555-0100": [("phone", 1.0)],
        "1.2.3.4": [("ip", 0.75)],
        "version 1.2.3.4": [("ip", 0.55)],
        "+1 (212) 555-0100 4111111111111111": [("us_phone", 0.6), ("card_number", 0.6)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, expected)
    ]
    assert dict(zip(expected, actual)) == expected


def test_handles_long_character_runs_and_many_matches(spark):
    texts = ["a" * 500_000, "1" * 500_000, "1 " * 200_000, "x@" + "a." * 200_000]
    *long_run_spans, long_domain_spans, repeated_email_spans = collect_pii_spans(
        spark, [*texts, "é a@b.cd" * 20_000]
    )
    assert long_run_spans == [[], [], []]
    assert [(span.start, span.end) for span in long_domain_spans] == [(0, 400_001)]
    assert [span.start for span in repeated_email_spans] == list(range(2, 160_000, 8))


def test_redaction_only_modifies_pii_spans(spark):
    overlapping_pii_text = "🙂 1.2.3.4@mail.example\ufeff and 10.0.0.1"
    docs_df = documents(
        spark, [*[(1, overlapping_pii_text)] * 2, (2, "clean"), (3, ""), (None, None)]
    )
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert values(redacted_df, "doc_id", "text", "spans") == [
        (None, None, "extra"),
        *[(1, "🙂 [EMAIL]\ufeff and [IP]", "extra")] * 2,
        (2, "clean", "extra"),
        (3, "", "extra"),
    ]


def test_find_pii_avoids_python_udfs_and_shuffles_and_handles_empty_input(
    spark, sample_dir
):
    pii_df = find_pii(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    plan = pii_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert find_pii(documents(spark, [])).collect() == []
