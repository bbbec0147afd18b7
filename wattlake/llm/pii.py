"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Regular expressions find candidate spans, validators confirm them, and context words adjust their
scores. All operations are row-level expressions, so no shuffle is needed. Patterns are possessive
and offsets come from prefix sums, which keeps the cost nearly linear in text length for any input.
"""

from __future__ import annotations

import codecs
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import bind

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2
# Context words that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one type of PII.

    Attributes:
        kind: The entity type assigned to detected spans.
        pattern: A Java regular expression. Its leftmost non-overlapping matches are the candidates.
        is_valid: Validates a candidate match. Invalid matches are dropped without a retry.
        score: The base score of a valid match, before context adjustments.
        context: Words that boost the score if one appears within 40 characters of the match,
            without crossing another candidate of the same type.
        fills_gaps: Whether to drop matches that are contained in another span.
        needs: The body of a regex character class. Every match contains at least one of these
            characters. Texts with no required character from any recognizer are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    fills_gaps: bool = False
    needs: str = "0-9"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always_valid(match: Column) -> Column:
    return match.isNotNull()


def _is_ip_address(match: Column) -> Column:
    return ~match.rlike(r"(?<![0-9])0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(14, 19) & F.call_function(
        "luhn_check", _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    """Validate an IBAN using the ISO 7064 mod 97-10 checksum.

    After moving the first four characters to the end, the value modulo 97 must be 1.
    """
    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: (acc * F.when(value > 9, 100).otherwise(10) + value) % 97,
    )
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _is_routing_number(match: Column) -> Column:
    """Validate the ABA checksum: digits with repeating weights 3, 7, 1 sum to a multiple of 10."""
    weighted = F.zip_with(
        F.split(match, ""),
        F.lit([3, 7, 1] * 3),
        lambda digit, weight: digit.cast("int") * weight,
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, value: acc + value) % 10 == 0


_CARD_CONTEXT_WORDS = ("amex", "card", "credit", "debit", "mastercard", "visa")
_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# These recognizers score high enough to stay above MIN_SCORE in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.9,
        ("contact", "e-mail", "email", "mail", "mailto"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip_address,
        0.75,
        ("address", "client", "host", "ip", "ipv4", "server"),
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.8, _CARD_CONTEXT_WORDS),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.75, _PHONE_CONTEXT_WORDS
    ),
)

# The first two catch numbers that the broad patterns above miss because of adjacent digits.
# The last three are prone to false positives, so they need a context word to reach MIN_SCORE.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "card_number",
        r"[2-6](?<![0-9]{2})(?:[0-9]{14,15}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        _is_card,
        0.6,
        _CARD_CONTEXT_WORDS,
        fills_gaps=True,
    ),
    Recognizer(
        "us_phone",
        r"\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
        _always_valid,
        0.6,
        _PHONE_CONTEXT_WORDS,
        fills_gaps=True,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.8,
        ("account", "bank", "iban", "transfer"),
        fills_gaps=True,
    ),
    Recognizer(
        "local_phone",
        r"[(2-9](?<![0-9].)(?:(?<=\()[2-9][0-9]{2}\) ?|(?<!\()[0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _always_valid,
        0.3,
        _PHONE_CONTEXT_WORDS,
        fills_gaps=True,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])",
        _is_social_security_number,
        0.3,
        ("social security", "ssn", "taxpayer"),
        fills_gaps=True,
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![0-9]{2})[0-9]{8}(?![0-9])",
        _is_routing_number,
        0.3,
        ("aba", "routing", "transit"),
        fills_gaps=True,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in the full text of each input row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` of
    at least ``min_score``. Spans are sorted by start offset, with ties broken by recognizer order.
    Spans of different kinds may overlap.

    Null or empty text has no spans. Rows are processed independently, so null IDs, duplicate IDs
    and duplicate rows need no special handling. Other columns are ignored, and empty input returns
    no rows.
    """
    spans = _detect_spans(_sanitize_text(text_col), recognizers, min_score)
    return docs.select(F.col(id_col).alias("doc_id"), spans.alias("spans"))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span found by :func:`find_pii` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, labeled with the first span's kind. All rows
    and other columns are preserved. Texts without spans, including nulls, are unchanged.
    """
    text = _sanitize_text(text_col)
    masked = bind(
        _detect_spans(text, recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
            F.col(text_col)
        ),
    )
    return docs.withColumn(text_col, masked)


def _sanitize_text(text_col: str) -> Column:
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    fills_gaps = F.lit([recognizer.fills_gaps for recognizer in recognizers])
    kinds = F.lit([recognizer.kind for recognizer in recognizers])

    def find_candidates(full_text: Column) -> Column:
        candidates = F.concat(
            *(
                _find_candidate_spans(full_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )
        required_chars = "".join(
            dict.fromkeys(recognizer.needs for recognizer in recognizers)
        )
        return F.when(full_text.rlike(f"[{required_chars}]"), candidates).otherwise(
            F.array()
        )

    def drop_redundant(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: ~fills_gaps[span.rank] | (span.end > max_ends[i])
        )

    def label_span(span: Column) -> Column:
        fields = (span[field].alias(field) for field in ("start", "end", "score"))
        return F.struct(kinds[span.rank].alias("kind"), *fields)

    confident_spans = F.sort_array(
        F.filter(bind(text, find_candidates), lambda span: span.score >= min_score)
    )
    deduplicated = bind(
        confident_spans,
        lambda spans: bind(
            _reach(spans), lambda max_ends: drop_redundant(spans, max_ends)
        ),
    )
    return F.transform(deduplicated, label_span)


def _find_candidate_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a recognizer's candidates as ``start, rank, end, score``; score is null if invalid."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            _prefix_scan(offset_deltas, operator.add),
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                _score_match(recognizer, gaps[i], matches[i], gaps[i + 1]).alias(
                    "score"
                ),
            ),
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        spans = bind(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(
    recognizer: Recognizer, before: Column, match: Column, after: Column
) -> Column:
    left_context = F.substring(before, -_CONTEXT_CHARS, _CONTEXT_CHARS)
    context = F.concat_ws(" ", left_context, F.substring(after, 1, _CONTEXT_CHARS))

    def context_contains(words: Sequence[str]) -> Column:
        pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
        return context.rlike(pattern).cast("int") if words else F.lit(0)

    adjustment = _CONTEXT_BOOST * context_contains(
        recognizer.context
    ) - _CONTEXT_PENALTY * context_contains(_NEGATIVE_CONTEXT_WORDS)
    score = F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 6)
    return F.when(recognizer.is_valid(match), score)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing in UTF-32 for constant-time code point indexing."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def build_masked_segment(span: Column, i: Column) -> Column:
            prefix = slice_text(utf32, max_ends[i], span.start)
            segment = F.concat(prefix, F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(span.start >= max_ends[i], segment)

        suffix = slice_text(
            utf32, F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2)
        )
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    encoded = F.encode(text, "UTF-32")
    return bind(
        encoded,
        lambda utf32: bind(
            _reach(spans), lambda max_ends: apply_masks(utf32, max_ends)
        ),
    )


def _reach(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return _prefix_scan(F.array_prepend(spans.end, 0), F.greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative integers with a stride-doubling scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array)).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return bind(values.cast("array<int>"), scan)
