"""Tests for word-level (difference cover) and byte-level (suffix sort) substring deduplication."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import values
from tests.llm import brute_force
from tests.llm.corpora import documents, make_overlapping_texts, make_random_text
from wattlake.llm import repeats, sorted_runs
from wattlake.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_windows
from wattlake.llm.suffix_dedup import remove_repeated_bytes
from wattlake.session import with_conf


@pytest.fixture(scope="module")
def spread(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs stay distributed."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return with_conf(spark, conf)


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_full_window_at_every_alignment_but_keeps_shorter_matches(spread):
    rows = []
    for offset in range(21):
        for length in (34, 35):
            passage = make_random_text(1000 + len(rows), length)
            doc_id = len(rows)
            rows.append(
                (
                    doc_id,
                    f"{make_random_text(doc_id, offset)} {passage} {make_random_text(500 + doc_id, 3)}",
                )
            )
            rows.append((doc_id + 1, f"{make_random_text(doc_id + 1, 7)}\n{passage}"))
    result_df = remove_repeated_windows(documents(spread, rows))
    assert [count for _, count in values(result_df, "doc_id", "n_removed")] == [
        0,
        0,
        35,
        35,
    ] * 21


@pytest.mark.parametrize("window", [3, 35])
def test_word_dedup_matches_brute_force(spread, window):
    texts = make_overlapping_texts(
        window, 120, make_random_text(0, 1200).split(), " \t"
    )
    texts += [
        None,
        "",
        " \n",
        "so short",
        "so short",
        "A b\u00a0c " * 30,
        "la " * 36,
        "la " * 35,
    ]
    texts += [f"{make_random_text(1, 200_000)} {texts[5]}", *texts[:9]]
    result_df = remove_repeated_windows(documents(spread, enumerate(texts)), window)
    expected = [
        " ".join(words) for words in brute_force.deduplicate_words(texts, window)
    ]
    assert values(result_df, "doc_id", "kept_text") == list(enumerate(expected))


def test_word_dedup_treats_rows_with_null_or_duplicate_ids_as_separate_documents(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "d e f g"), (2, "h i j"), (None, "x d e f")]
    result_df = remove_repeated_windows(documents(spark, [*rows, (None, None)]), 3)
    assert values(
        result_df, "doc_id", "n_words", "n_removed", "kept_text", "removed.start"
    ) == [
        (None, 0, 0, "", []),
        (None, 4, 3, "x", [1]),
        (1, 3, 3, "", [0]),
        (1, 3, 3, "", [0]),
        (2, 3, 0, "h i j", []),
        (2, 4, 3, "g", [0]),
    ]


@pytest.mark.parametrize("window", [1, 12, 100])
def test_byte_dedup_matches_brute_force(spread, window):
    texts = make_overlapping_texts(
        window, 120, list(make_random_text(0, 500).replace("w", "é")), ""
    )
    shared_text = make_random_text(7, 16)[:110]
    texts += [
        f"{make_random_text(n, 3)}{shared_text[n % 5 : 110 - n % 7]}{make_random_text(n % 50, 3)}"
        for n in range(700)
    ]
    texts += [None, "", "short", "short", "a" * 100, "b" * 101, "abc" * 400]
    texts += [
        make_random_text(1, 45_000)
        + make_random_text(1, 45_000)[260_000:265_000]
        + texts[5],
        *texts[:9],
    ]
    docs_df = documents(spread, reversed(list(enumerate(texts))))
    result_df = remove_repeated_bytes(docs_df, window, text_bytes_per_bucket=50_000)
    expected = [
        (n, *result)
        for n, result in enumerate(brute_force.deduplicate_bytes(texts, window))
    ]
    actual_df = result_df.selectExpr("doc_id", "kept", "size(removed) AS runs")
    assert values(actual_df, "doc_id", "kept", "runs") == expected


def test_byte_dedup_keeps_first_occurrence_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "abcd!"),
        (2, "abcd"),
        (1, "abcd"),
        (1, "abcd"),
        (3, "wxyz"),
        (3, "-abcd"),
    ]
    result_df = remove_repeated_bytes(documents(spark, [*rows, (None, None)]), 4)
    assert values(result_df, "doc_id", "n_bytes", "n_removed", "kept") == [
        (None, 0, 0, b""),
        (None, 5, 4, b"!"),
        (1, 4, 0, b"abcd"),
        (1, 4, 0, b"abcd"),
        (2, 4, 4, b""),
        (3, 4, 0, b"wxyz"),
        (3, 5, 4, b"-"),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_empty_corpus_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_text_is_shuffled_once(spread, sample_dir, remove):
    result_df = remove(spread.read.parquet(f"{sample_dir}/documents.parquet"))
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan parquet [doc_id") == 1
    assert "hashpartitioning(cast(row" not in plan


def test_hot_key_is_emitted_unsalted_only_once_per_batch():
    keys = np.array([[5]] * 1000 + [[6], [7]])
    salted_keys, _, _, is_hot = repeats._salt_hot_keys(
        np.arange(1002), np.ones(1002, int), keys, 2
    )
    assert len(set(salted_keys)) == 1002 and {5, 6, 7} <= set(salted_keys)
    assert is_hot.tolist() == [True] * 1000 + [False] * 2


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), max_size=7
    )
)
def test_merge_runs_returns_sorted_order_and_common_prefix_lengths(runs):
    merged = list(sorted_runs.merge_runs([sorted_runs.front_code(run) for run in runs]))
    run_iterators = [iter(run) for run in runs]
    strings = [next(run_iterators[run_index]) for run_index, _ in merged]
    assert strings == sorted(string for run in runs for string in run)
    expected_lcps = [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]
    assert [lcp for _, lcp in merged] == expected_lcps


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    strings = sorted(
        b"x" * 500 + word.encode() for word in make_random_text(0, 400).split()
    )
    runs = [list(sorted_runs.front_code(strings[start::8])) for start in range(8)]
    matched_lengths = []
    original_common_prefix = sorted_runs.common_prefix

    def common_prefix_spy(left, right, known_lcp):
        matched_lengths.append(
            original_common_prefix(left, right, known_lcp) - known_lcp
        )
        return known_lcp + matched_lengths[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    total_lcp_after = sum(lcp for _, lcp in sorted_runs.merge_runs(runs))
    total_lcp_before = sum(lcp for run in runs for lcp, _ in run)
    assert sum(matched_lengths) == total_lcp_after - total_lcp_before
