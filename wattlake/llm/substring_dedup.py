"""Word-level substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period. Short anchors are hashed only at those
positions. Two identical windows then contain an identical anchor at the same offset, wherever they
start, even though only about a quarter of all positions are hashed and shuffled.

Each duplicate anchor is extended to the windows that contain it, which are compared by digest.
Occurrences are counted rather than joined pairwise, so cost is linear in the number of occurrences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from wattlake.llm.repeats import (
    DistinctTexts,
    KeyedPositions,
    build_coverage_mask,
    find_true_runs,
    find_duplicate_positions,
)
from wattlake.llm.tasks import make_document_udf

WINDOW_WORDS = 35

# Minimal difference covers by period: the perfect difference sets of the projective planes.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# A longer period gives fewer but shorter anchors, and short anchors produce more false positives.
_MIN_ANCHOR_SHARE = 0.4

# An anchor hash collision only costs an extra extension. A window hash collision would wrongly
# remove text; at this width the probability is below 1 in 10,000 for a 100 TB corpus.
_ANCHOR_BITS = 48
_WINDOW_BITS = 96

_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept binary"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every occurrence of any duplicated sequence of ``window`` words.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` for each input
    row. Words are split on ASCII whitespace and compared without normalization. A word is removed
    if it is part of a window that also occurs elsewhere in the input, including in the same
    document; the first occurrence is removed too. ``removed`` lists the ``start`` and ``end`` word
    offsets of each removed span, and ``kept_text`` joins the remaining words with single spaces.

    A null text has no words, and nothing is removed from a text shorter than a window. Each row is
    a separate document regardless of its id, so identical rows count as duplicates of each other.
    Other columns are ignored, and an empty corpus returns no rows. A task holds one document's
    words in memory at a time.
    """
    if window < 1:
        raise ValueError("window must be positive")
    period = max(
        p for p in DIFFERENCE_COVERS if window - p + 1 >= _MIN_ANCHOR_SHARE * window
    )
    corpus = DistinctTexts(docs, id_col, text_col)
    anchors_df = find_duplicate_positions(
        corpus.texts(), partial(_compute_anchors, window, period), _ANCHOR_BITS
    )
    windows_df = find_duplicate_positions(
        corpus.texts(anchors_df.drop("crowded")),
        partial(_extend_anchors, window, period),
        _WINDOW_BITS,
    )
    remove_udf = make_document_udf(
        partial(_remove_repeated_words, window), _RESULT_SCHEMA
    )
    has_copies = F.expr("node IS NULL OR copies > 1")
    return (
        corpus.documents(windows_df.drop("crowded"))
        .select("row.id", remove_udf("text", has_copies, "positions").alias("result"))
        .selectExpr(
            "id AS doc_id",
            "result.n_words",
            "result.n_removed",
            "result.removed",
            "string(result.kept) AS kept_text",
        )
    )


def _hash_windows(
    words: list[bytes],
    starts: np.ndarray,
    length: int,
    hash_func: Callable[[bytes], bytes],
) -> np.ndarray:
    digests = [
        hash_func(b" ".join(words[start : start + length])) for start in starts.tolist()
    ]
    return np.frombuffer(b"".join(digests), np.int64)


def _compute_anchors(window: int, period: int, text: bytes) -> KeyedPositions:
    words = text.split()
    anchor_length = window - period + 1
    num_positions = len(words) - anchor_length + 1 if len(words) >= window else 0
    starts = np.add.outer(
        np.arange(0, num_positions, period), DIFFERENCE_COVERS[period]
    ).ravel()
    starts = starts[starts < num_positions]
    return starts, _hash_windows(words, starts, anchor_length, xxh3_64_digest).reshape(
        -1, 1
    )


def _extend_anchors(
    window: int, period: int, text: bytes, anchors: list[int]
) -> KeyedPositions:
    words = text.split()
    anchor_starts = np.array(anchors)
    starts = np.flatnonzero(
        build_coverage_mask(
            len(words) - window + 1, anchor_starts - period + 1, anchor_starts + 1
        )
    )
    return starts, _hash_windows(words, starts, window, xxh3_128_digest).reshape(-1, 2)


def _remove_repeated_words(
    window: int, text: bytes, has_copies: bool, repeated: list[int] | None
) -> tuple:
    words = text.split()
    if has_copies and len(words) >= window:
        return len(words), len(words), [(0, len(words))], b""
    if not repeated:
        return len(words), 0, [], b" ".join(words)
    starts = np.array(repeated)
    is_removed = build_coverage_mask(len(words), starts, starts + window)
    deduped_text = b" ".join(compress(words, (~is_removed).tolist()))
    return len(words), int(is_removed.sum()), find_true_runs(is_removed), deduped_text
