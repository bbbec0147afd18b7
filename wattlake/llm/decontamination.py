"""Benchmark contamination detection for training text using spaced-seed hashing.

A seed is the hash of the tokens that a fixed mask selects from a span of text. Substitutions at
positions the mask ignores leave the seed unchanged. Training and benchmark seeds are joined, and
each hit is verified by comparing its context with the benchmark window token by token.

A Bloom filter of the benchmark seeds prunes nearly all clean text before the join. Its size is
capped and it has no false negatives, so benchmarks of any size are supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from wattlake.llm.corpus import with_row_key, build_row_key, text_bytes
from wattlake.llm.tasks import BatchIterator, map_batches, make_document_udf
from wattlake.operators.joins import salted_join
from wattlake.operators.skew import hot_keys
from wattlake.scratch import materialize

_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOOM_NUM_HASHES = 6
_BLOOM_BITS_PER_SEED = 256
_MAX_BLOOM_BITS = 2**28
_HITS_PER_BLOCK = 2**14


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced-seed masks used to detect overlaps.

    Masks that could miss a qualifying overlap are rejected, so the search is exact.

    Attributes:
        window: Number of consecutive benchmark tokens that must align with a document.
        substitutions: Maximum number of mismatched tokens in a window.
        min_tokens: Minimum item length for substitutions to be allowed. Items shorter than a
            window must match in full, and those shorter than this must also match exactly.
        masks: Seed masks, with ``1`` for a hashed token and ``0`` for an ignored one.
        short_substitutions: Maximum number of mismatched tokens in an item that has at least
            ``min_tokens`` tokens but is shorter than a window. Capped at ``substitutions``.
        short_masks: Seed masks for those short items.
    """

    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("1011111", "1110111", "1111101")

    def __post_init__(self) -> None:
        if not min(map(len, self.masks)) <= self.min_tokens <= self.window:
            raise ValueError(
                "min_tokens must lie between the shortest mask and the window"
            )
        for size in range(self.window, 0, -1):
            placements = [
                {shift + offset for offset in _get_mask_offsets(mask)}
                for mask in self.masks_for(size)
                for shift in range(size - len(mask) + 1)
            ]
            for mismatch_positions in combinations(range(size), self.tolerance(size)):
                if not any(
                    placement.isdisjoint(mismatch_positions) for placement in placements
                ):
                    raise ValueError(
                        f"the masks miss a window of {size} tokens with substitutions at {mismatch_positions}"
                    )

    def tolerance(self, size: int) -> int:
        """Return the maximum substitutions allowed in a benchmark window of ``size`` tokens."""
        if size == self.window:
            return self.substitutions
        return (
            min(self.short_substitutions, self.substitutions)
            if size >= self.min_tokens
            else 0
        )

    def masks_for(self, size: int) -> tuple[str, ...]:
        """Return the seed masks for a benchmark window of ``size`` tokens."""
        if size == self.window:
            return self.masks
        return self.short_masks if self.tolerance(size) else ("1" * size,)


def _compute_seed_hashes(
    masks: Iterable[str], tokens: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each mask's seed hashes, one per position where the mask fits."""
    tokens_uint64 = tokens.astype(np.uint64)
    for mask in masks:
        if (num_positions := len(tokens) - len(mask) + 1) > 0:
            seeds = np.full(
                num_positions, xxh32_intdigest(mask.encode()) << 32, np.uint64
            )
            for offset in _get_mask_offsets(mask):
                seeds ^= tokens_uint64[offset : offset + num_positions]
                seeds *= _HASH_MULTIPLIER
            yield seeds.view(np.int64)


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


DEFAULT_SEEDS = SpacedSeeds()


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find each document's overlaps with a benchmark that has ``item_id`` and ``text`` columns.

    The full text is tokenized into case-folded alphanumeric runs. The result has one row per input
    row, with columns ``doc_id``; ``contaminated``; ``n_overlap_tokens``, the number of tokens
    covered by any matching window; ``item_ids``; and ``windows``, the ``start`` and ``end`` token
    offsets, ``substitutions`` and ``item_id`` of the best match at each start offset. Matches are
    ranked by greatest length, then fewest substitutions, then smallest item id.

    There is no minimum item length: a single-word item matches every text containing that word.

    Null or empty texts on either side produce no matches, as does an empty benchmark. Each row is
    evaluated on its own text regardless of its id, and duplicate items do not affect the result.
    Other columns are ignored, and an empty corpus returns no rows.
    """
    matches = _find_matching_windows(docs, benchmark, seeds, id_col, text_col)
    windows_by_row = (
        matches.groupBy("row", "start")
        .agg(
            F.expr("min(struct(-end AS longest, end, substitutions, item_id)) AS best")
        )
        .selectExpr(
            "row", "struct(start, best.end, best.substitutions, best.item_id) AS window"
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("window")).alias("windows"))
    )
    overlap_count_expr = """aggregate(
        windows, struct(0L AS total, 0 AS reach),
        (so_far, w) -> struct(
            so_far.total + greatest(w.end - greatest(w.start, so_far.reach), 0) AS total,
            greatest(so_far.reach, w.end) AS reach)).total"""
    return (
        docs.select(build_row_key(id_col, text_col).alias("row"))
        .join(windows_by_row, "row", "left")
        .selectExpr("row.id AS doc_id", "coalesce(windows, array()) AS windows")
        .selectExpr(
            "doc_id",
            "size(windows) > 0 AS contaminated",
            f"{overlap_count_expr} AS n_overlap_tokens",
            "array_sort(array_distinct(windows.item_id)) AS item_ids",
            "windows",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_overlaps` flags, leaving the rest unchanged."""
    matches = _find_matching_windows(docs, benchmark, seeds, id_col, text_col)
    contaminated_keys = materialize(matches.select("row").distinct())
    return (
        with_row_key(docs, id_col, text_col)
        .join(contaminated_keys, "row", "anti")
        .select("document.*")
    )


def _find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    id_col: str,
    text_col: str,
) -> DataFrame:
    seed_index = materialize(_build_seed_index(benchmark, seeds))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seed_index)
    )
    window_sizes = seed_index.select(F.size("tokens")).distinct().collect()
    masks = sorted({mask for (size,) in window_sizes for mask in seeds.masks_for(size)})
    texts = docs.select(
        build_row_key(id_col, text_col).alias("row"), text_bytes(text_col).alias("text")
    )
    row_key_type = texts.schema["row"].dataType.simpleString()
    hit_schema = f"row {row_key_type}, position int, seed long, context array<int>"
    hits = materialize(
        map_batches(
            texts, partial(_find_hits, seeds.window, masks, bloom_filter), hit_schema
        )
    )
    # The context starts one window before the hit and is null-padded outside the document.
    aligned_expr = f"slice(context, {seeds.window} - offset + 1, size(tokens))"
    mismatches_expr = (
        f"zip_with({aligned_expr}, tokens, (ours, theirs) -> int(ours <> theirs))"
    )
    tolerances = F.lit([seeds.tolerance(size) for size in range(seeds.window + 1)])
    return (
        salted_join(
            hits, seed_index, ["seed"], hot_keys(hits, ["seed"]), spread_by="row"
        )
        .selectExpr(
            "row",
            "position - offset AS start",
            "position - offset + size(tokens) AS end",
            f"aggregate({mismatches_expr}, 0, (total, one) -> total + one) AS substitutions",
            "item_id",
        )
        .filter(F.col("substitutions") <= tolerances[F.col("end") - F.col("start")])
    )


def _build_seed_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Index distinct benchmark windows by ``seed``, with each seed's ``offset`` in ``tokens``."""
    windows_udf = make_document_udf(
        partial(_extract_token_windows, seeds), "array<array<int>>"
    )
    seeds_udf = make_document_udf(
        partial(_compute_window_seeds, seeds), "array<struct<offset:int,seed:long>>"
    )
    return (
        benchmark.select(
            "item_id", F.explode(windows_udf(text_bytes("text"))).alias("tokens")
        )
        .groupBy("tokens")
        .agg(F.min("item_id").alias("item_id"))
        .select("tokens", "item_id", F.inline(seeds_udf("tokens")))
    )


def _hash_tokens(text: bytes) -> np.ndarray:
    if not text.isascii():
        text = _NON_ASCII_SEPARATOR.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    words = text.lower().translate(_SEPARATORS_TO_SPACES).split()
    return np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words)).view(
        np.int32
    )


def _extract_token_windows(seeds: SpacedSeeds, text: bytes) -> list[list[int]]:
    tokens = _hash_tokens(text)
    if not len(tokens):
        return []
    return sliding_window_view(tokens, min(seeds.window, len(tokens))).tolist()


def _compute_window_seeds(
    seeds: SpacedSeeds, tokens: list[int]
) -> list[tuple[int, int]]:
    hashes_per_mask = _compute_seed_hashes(
        seeds.masks_for(len(tokens)), np.array(tokens, np.int32)
    )
    return [
        offset_and_seed
        for hashes in hashes_per_mask
        for offset_and_seed in enumerate(hashes.tolist())
    ]


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds as an array of 64-bit words, capped at 32 MiB."""
    num_bits = min(
        1 << (_BLOOM_BITS_PER_SEED * (seed_index.count() + 1)).bit_length(),
        _MAX_BLOOM_BITS,
    )
    probe = F.explode(F.sequence(F.lit(0), F.lit(_BLOOM_NUM_HASHES - 1))).alias("probe")
    nonzero_words = (
        seed_index.select("seed", probe)
        .selectExpr(
            f"(shiftright(seed, 32) + probe * (seed & {2**32 - 1})) & {num_bits - 1} AS bit"
        )
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""
    indices = np.arange(len(hashes))
    for probe in range(_BLOOM_NUM_HASHES):
        bit_indices = ((hashes >> 32) + probe * (hashes & 2**32 - 1)) & (
            64 * len(bitset) - 1
        )
        candidates = np.flatnonzero(bitset[bit_indices >> 6] >> (bit_indices & 63) & 1)
        indices = indices[candidates]
        hashes = hashes[candidates]
        if not len(candidates):
            break
    return indices


def _find_hits(
    window: int, masks: list[str], bits: Broadcast, blocks: BatchIterator
) -> Iterator[tuple]:
    """Hash the concatenated texts of each batch and yield the seeds that pass the Bloom filter.

    A hit's context is null outside its own document, so a seed that spans two documents always
    fails verification.
    """
    context_offsets = np.arange(-window, window)
    for block in blocks:
        doc_tokens = [_hash_tokens(text) for text in block["text"].to_pylist()]
        tokens = np.concatenate(doc_tokens)
        doc_offsets = np.cumsum([0, *map(len, doc_tokens)])
        for hashes in _compute_seed_hashes(masks, tokens):
            candidates = _probe_bloom_filter(bits.value, hashes)
            for start in range(0, len(candidates), _HITS_PER_BLOCK):
                hits = candidates[start : start + _HITS_PER_BLOCK]
                doc_indices = np.searchsorted(doc_offsets, hits, "right") - 1
                positions = hits[:, None] + context_offsets
                is_outside_doc = (positions < doc_offsets[doc_indices, None]) | (
                    positions >= doc_offsets[doc_indices + 1, None]
                )
                context = pa.ListArray.from_arrays(
                    np.arange(len(hits) + 1) * len(context_offsets),
                    pa.array(
                        tokens.take(positions.ravel(), mode="clip"),
                        mask=is_outside_doc.ravel(),
                    ),
                )
                yield block["row"].take(doc_indices), hits - doc_offsets[
                    doc_indices
                ], hashes[hits], context
