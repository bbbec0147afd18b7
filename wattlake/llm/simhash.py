"""Near-duplicate detection using SimHash fingerprints and a pivot distance table.

The table stores the Hamming distance from every distinct fingerprint to 64 reference fingerprints
(pivots). By the triangle inequality, the difference between two fingerprints' distances to any
pivot is a lower bound on their distance to each other. A pair is therefore pruned when its largest
difference exceeds the threshold, and only the remaining candidates are compared bit by bit.

The table also provides the blocking keys that generate candidate pairs. Pivots form 32 pairs, each
differing in its own two bits, so the gap between a fingerprint's distances to the two pivots of a
pair depends only on those bits. Fingerprints within k bits thus differ in at most k gaps. Gaps are
assigned to groups round-robin, and each way of excluding k groups yields one blocking key (cell)
from the rest. Every pair within the threshold shares a cell, so the search is exact.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattlake.llm.corpus import (
    deduplicate_content,
    with_row_key,
    build_row_key,
    text_bytes,
)
from wattlake.llm.links import PART_SIZE, Matcher, add_component_ids, link_within_cells
from wattlake.llm.tasks import make_document_udf
from wattlake.operators.joins import skew_join
from wattlake.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SHINGLE_SEED = 42
_PIVOT_PAIRS = 32
# Probability that two unrelated fingerprints have the same gap for a given pivot pair.
_GAP_AGREEMENT = 3 / 8
_TARGET_CELL_SIZE = 128
# After pruning on this many pivots, a candidate list is cheaper than an all-pairs matrix.
_MATRIX_PIVOTS = 8


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a whole text as a signed long.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. A text shorter than a shingle
    is treated as one shingle, and a null or blank text has fingerprint zero.
    """
    return make_document_udf(partial(_fingerprint, shingle_words), "long")(
        text_bytes(text)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the smallest id
    in the connected component. Null and blank texts have fingerprint zero and are linked normally.
    Duplicate rows and ids count as separate documents; a component with only null ids has a null
    id. Other columns are ignored, and an empty corpus returns no rows.
    """
    grouped_df = _fingerprint_and_group(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return grouped_df.selectExpr("id AS doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: one whose id is ``component_id``."""
    grouped_df = _fingerprint_and_group(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys_df = (
        grouped_df.filter("id <=> component_id")
        .groupBy("id")
        .agg(F.min("checksum").alias("checksum"))
        .select(F.struct("id", "checksum").alias("row"))
    )
    canonical_df = with_row_key(docs, id_col, text_col).join(
        canonical_keys_df, "row", "semi"
    )
    return canonical_df.dropDuplicates(["row"]).select("document.*")


def group_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    gap_groups: int | None = None,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with ``id`` and ``fingerprint`` columns.

    ``gap_groups`` and ``part_size`` only affect performance. More groups produce more but smaller
    cells; the default is the fewest groups that keep the average cell small.
    """
    if not 0 <= max_distance < (gap_groups or _PIVOT_PAIRS) <= _PIVOT_PAIRS:
        raise ValueError(f"0 <= max_distance < gap_groups <= {_PIVOT_PAIRS} must hold")
    distances_df = materialize(
        deduplicate_content(df, "fingerprint").withColumn(
            "pivots", _compute_pivot_distances()
        )
    )
    gap_groups = gap_groups or _choose_gap_group_count(
        distances_df.count(), max_distance
    )
    cell_key = F.explode(_build_cell_keys(gap_groups, max_distance)).alias("cell")
    members_df = distances_df.select(
        cell_key, "node", "copies", "fingerprint", "pivots"
    )
    edges_df = link_within_cells(
        members_df, partial(_make_pivot_matcher, max_distance), part_size
    )
    components_df = add_component_ids(distances_df, edges_df).select(
        "fingerprint", "component_id"
    )
    return skew_join(df, components_df, ["fingerprint"], spread_by="id")


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    keyed_df = docs.select(build_row_key(id_col, text_col).alias("row"), fingerprint)
    return group_fingerprints(
        materialize(keyed_df.select("row.*", "fingerprint")), max_distance
    )


def _fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _compute_pivot_distances() -> Column:
    """Return a fingerprint's Hamming distances to the 32 base pivots, then to their paired pivots."""
    pivots = [xxh64_intdigest(b"pivot %d" % i) for i in range(_PIVOT_PAIRS)]
    paired_pivots = [pivot ^ (0b11 << 2 * i) for i, pivot in enumerate(pivots)]
    signed = np.array(pivots + paired_pivots, np.uint64).view(np.int64)
    return F.array(
        *(F.expr(f"tinyint(bit_count(fingerprint ^ {pivot}L))") for pivot in signed)
    )


def _choose_gap_group_count(num_fingerprints: int, max_distance: int) -> int:
    for num_groups in range(max_distance + 1, _PIVOT_PAIRS):
        gaps_per_cell = _PIVOT_PAIRS * (num_groups - max_distance) / num_groups
        if num_fingerprints * _GAP_AGREEMENT**gaps_per_cell <= _TARGET_CELL_SIZE:
            return num_groups
    return _PIVOT_PAIRS


def _build_cell_keys(num_groups: int, max_distance: int) -> Column:
    cell_keys = []
    for key_index, excluded_groups in enumerate(
        combinations(range(num_groups), max_distance)
    ):
        pair_indices = [
            i for i in range(_PIVOT_PAIRS) if i % num_groups not in excluded_groups
        ]
        gaps_sql = ", ".join(
            f"pivots[{i}] - pivots[{i + _PIVOT_PAIRS}]" for i in pair_indices
        )
        cell_keys.append(F.expr(f"xxhash64({key_index}, {gaps_sql})"))
    return F.array(*cell_keys)


def _make_pivot_matcher(max_distance: int, members: pa.StructArray) -> Matcher:
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
    distances = (
        members.field("pivots").flatten().to_numpy().reshape(-1, 2 * _PIVOT_PAIRS)
    )
    leading = np.ascontiguousarray(distances[:, :_MATRIX_PIVOTS].T)

    def match(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        differences = (
            leading.take(left, axis=1)[:, :, None]
            - leading.take(right, axis=1)[:, None]
        )
        rows, columns = np.nonzero(np.abs(differences).max(axis=0) <= max_distance)
        left, right = left[rows], right[columns]
        is_candidate = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        return left[is_match], right[is_match]

    return match
