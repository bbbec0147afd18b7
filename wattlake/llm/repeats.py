"""Shared utilities for substring and suffix-array deduplication.

Both algorithms operate on the distinct texts of a corpus, and both start by finding the sampled
positions in those texts whose content also occurs at another position.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import deduplicate_content, build_row_key, text_bytes
from wattlake.llm.tasks import BatchIterator, map_batches, iter_rows
from wattlake.scratch import materialize

# Positions in a text, and the content hash at each position as a row of 64-bit words.
KeyedPositions = tuple[np.ndarray, np.ndarray]

_POSITIONS_PER_BATCH = 2**20
_SALT_STEP = 0x2545F4914F6CDD1D


class DistinctTexts:
    """A corpus with a ``node`` id for each distinct text, ordered by first document id.

    All views reuse a single shuffle of the text, regardless of how many a query references.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str) -> None:
        keyed_df = docs.select(
            build_row_key(id_col, text_col).alias("row"),
            text_bytes(text_col).alias("text"),
        )
        digests_df = keyed_df.selectExpr(
            "row.*", "unhex(sha2(text, 256)) AS digest", "len(text) AS size"
        )
        self._firsts = materialize(
            deduplicate_content(digests_df, "digest", "checksum", "size").selectExpr(
                "struct(first_id AS id, checksum) AS row", "node", "copies", "size"
            )
        )
        self._rows = keyed_df.repartition("row")

    def total_bytes(self) -> int:
        """Return the total size of the distinct texts in bytes."""
        return self._firsts.agg(F.sum("size")).first()[0] or 0

    def texts(self, annotations_df: DataFrame | None = None) -> DataFrame:
        """Return each ``node`` and its ``text``, inner-joined with ``annotations_df`` if given.

        Each partition is sorted by ascending ``node``, so the order is stable across task retries.
        """
        nodes_df = self._firsts.select("row", "node")
        if annotations_df is not None:
            nodes_df = nodes_df.join(annotations_df, "node")
        annotation_cols = [
            column for column in nodes_df.columns if column not in ("row", "node")
        ]
        joined_df = self._rows.join(nodes_df, "row").dropDuplicates(["row"])
        return joined_df.select("node", "text", *annotation_cols).sortWithinPartitions(
            "node"
        )

    def documents(self, annotations_df: DataFrame) -> DataFrame:
        """Return every input ``row`` and its ``text``, with ``node``, ``copies`` and annotations.

        The joined columns are null for rows that duplicate the text of an earlier document.
        """
        return self._rows.join(
            self._firsts.join(annotations_df, "node", "left"), "row", "left"
        )


def find_duplicate_positions(
    texts_df: DataFrame,
    find_places: Callable[..., KeyedPositions],
    key_bits: int = 64,
    batch_crowd: int = 2,
    corpus_crowd: int = 2,
) -> DataFrame:
    """Return, for each ``node``, the ``positions`` whose key occurs more than once in the corpus.

    ``find_places`` is called with the columns of ``texts_df`` after ``node``, and each digest it
    returns is truncated to a key of ``key_bits`` bits. The ``crowded`` column lists positions with
    a hot key: one that occurs at least ``batch_crowd`` times in a task's batch of about a million
    positions, or at least ``corpus_crowd`` times overall.

    A key that is hot within a batch needs no global count. One occurrence keeps the key so it can
    match other batches, and the rest are salted to avoid partition skew.
    """
    key_cols = [f"key{i}" for i in range(math.ceil(key_bits / 64))]
    fields = [
        *(f"{name} long" for name in key_cols),
        "node long",
        "position int",
        "is_crowded boolean",
    ]
    batch_positions = partial(
        _batch_keyed_positions, find_places, key_bits, batch_crowd
    )
    positions_df = map_batches(texts_df, batch_positions, ", ".join(fields))
    key_window = Window.partitionBy(*key_cols)
    weight = F.sum(F.when(F.col("is_crowded"), corpus_crowd).otherwise(1)).over(
        key_window
    )
    hot_position = F.when(F.col("weight") >= corpus_crowd, F.col("position"))
    return (
        positions_df.select("node", "position", weight.alias("weight"))
        .filter("weight > 1")
        .select("node", "position", hot_position.alias("crowded"))
        .repartition("node")
        .groupBy("node")
        .agg(
            F.collect_list("position").alias("positions"),
            F.collect_list("crowded").alias("crowded"),
        )
    )


def build_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any half-open range, clipped to ``[0, size)``."""
    deltas = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    deltas -= np.bincount(np.clip(ends, 0, size), minlength=size + 1)
    return deltas.cumsum(out=deltas)[:size] > 0


def find_true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def _batch_keyed_positions(
    find_places: Callable[..., KeyedPositions],
    key_bits: int,
    batch_crowd: int,
    blocks: BatchIterator,
) -> Iterator[tuple[np.ndarray, ...]]:
    buffer, buffer_size = [], 0
    for node, *args in iter_rows(blocks):
        positions, digests = find_places(*args)
        keys = digests.copy()
        keys[:, 0] <<= -key_bits % 64
        buffer.append((np.full(len(positions), node), positions, keys))
        buffer_size += len(positions) + 1
        if buffer_size >= _POSITIONS_PER_BATCH:
            yield _salt_hot_keys(*map(np.concatenate, zip(*buffer)), batch_crowd)
            buffer, buffer_size = [], 0
    if buffer:
        yield _salt_hot_keys(*map(np.concatenate, zip(*buffer)), batch_crowd)


def _salt_hot_keys(
    nodes: np.ndarray, positions: np.ndarray, keys: np.ndarray, threshold: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort(keys.T)
    is_first = np.ones(len(order), bool)
    is_first[1:] = np.diff(keys[order], axis=0).any(axis=1)
    group_ids = is_first.cumsum()
    is_hot_sorted = np.bincount(group_ids)[group_ids] >= threshold
    is_hot = np.zeros(len(order), bool)
    is_hot[order] = is_hot_sorted
    rows_to_salt = order[is_hot_sorted & ~is_first]
    keys[rows_to_salt, 0] += (
        nodes[rows_to_salt] * _SALT_STEP + positions[rows_to_salt]
    ) * _SALT_STEP
    return *keys.T, nodes, positions, is_hot
