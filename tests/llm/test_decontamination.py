"""Tests for benchmark contamination detection with spaced seeds."""

from __future__ import annotations

from itertools import combinations

import pytest

from tests.helpers import make_df, values
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_overlapping_texts,
    make_random_text,
    with_conflicting_columns,
)
from wattlake.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
)


def benchmark(spark, texts):
    return with_conflicting_columns(
        make_df(spark, "item_id long, text string", list(enumerate(texts)))
    )


def test_window_matches_with_at_most_two_substitutions(spark):
    item = make_random_text(0, 13).split()
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            [
                "before",
                *("other" if i in positions else word for i, word in enumerate(item)),
            ]
        )
        for positions in cases
    ]
    docs = documents(spark, enumerate(texts))
    result = find_benchmark_overlaps(docs, benchmark(spark, [" ".join(item)]))
    assert values(result, "doc_id", "windows.start", "windows.substitutions") == [
        (doc_id, [1], [len(positions)]) if len(positions) <= 2 else (doc_id, [], [])
        for doc_id, positions in enumerate(cases)
    ]


def test_short_items_match_in_full_and_allow_one_substitution_from_eight_tokens(spark):
    items = {size: make_random_text(size, size).split() for size in range(1, 13)}
    cases = [
        (size, positions)
        for size in items
        for count in range(3)
        for positions in combinations(range(size), count)
    ]
    texts = [
        " ".join(
            "other" if i in positions else word for i, word in enumerate(items[size])
        )
        for size, positions in cases
    ]
    docs = documents(spark, enumerate(texts))
    result = find_benchmark_overlaps(
        docs, benchmark(spark, map(" ".join, items.values()))
    )
    assert values(result, "doc_id", "n_overlap_tokens") == [
        (doc_id, size if len(positions) <= int(size >= 8) else 0)
        for doc_id, (size, positions) in enumerate(cases)
    ]


def test_overlap_counts_match_brute_force(spark):
    words = make_random_text(1, 400).split()
    items = [
        " ".join(words[start : start + size])
        for start, size in [(0, 60), (90, 7), (120, 8)]
    ]
    items += [None, "", items[0], "ha " * 20, " ".join(words[200:212])]
    texts = make_overlapping_texts(0, 150, words, " ")
    texts += [
        None,
        "",
        "ha " * 500,
        " ".join(words[1:13]),
        "«" + "», «".join(words[:20]).upper(),
    ]
    texts += [
        f"{make_random_text(2, 100_000)} {items[0]}",
        items[2].replace(words[123], "other"),
    ]
    result = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    expected = [brute_force.count_overlapping_tokens(text, items) for text in texts]
    assert values(result, "doc_id", "n_overlap_tokens") == list(enumerate(expected))


def test_matches_do_not_cross_document_boundaries(spark):
    item = make_random_text(0, 13).split()
    fragments = [
        " ".join(part) for i in range(1, 13) for part in (item[:i], [], item[i:])
    ]
    docs = documents(spark, enumerate([*fragments, " ".join(item)])).coalesce(1)
    result = find_benchmark_overlaps(docs, benchmark(spark, [" ".join(item)]))
    assert values(result.filter("contaminated"), "doc_id", "windows.start") == [
        (len(fragments), [0])
    ]


def test_counts_all_matches_when_hits_exceed_block_size(spark):
    item = make_random_text(0, 13)
    docs = documents(spark, [(1, f"{item} " * 3000)])
    result = find_benchmark_overlaps(docs, benchmark(spark, [item]))
    assert values(result, "n_overlap_tokens") == [13 * 3000]


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(spark):
    item = make_random_text(0, 20)
    rows = [
        (1, item),
        (1, "clean"),
        (None, item),
        (None, None),
        (2, "clean"),
        (2, "clean"),
    ]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, benchmark(spark, [item, item]))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        *[(2, "clean")] * 2,
    ]


def test_handles_empty_benchmark_or_documents(spark):
    docs = documents(spark, [(1, make_random_text(0, 20))])
    assert values(
        find_benchmark_overlaps(docs, benchmark(spark, [])), "contaminated"
    ) == [False]
    assert (
        find_benchmark_overlaps(
            docs.limit(0), benchmark(spark, [make_random_text(0, 20)])
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("1111111", "111010111"))
    with pytest.raises(ValueError, match="miss a window of 8 tokens"):
        SpacedSeeds(short_masks=("111011",))
