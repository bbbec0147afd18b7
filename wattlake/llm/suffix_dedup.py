"""Byte-level substring deduplication using a distributed merge sort of suffixes.

1. *Sample.* Each window selects the start of one of its short n-grams (its minimizer) based only
   on its content. Identical windows select the same offset, so only suffixes at minimizers whose
   n-gram occurs more than once need sorting. No duplicates are missed.
2. *Sort and shuffle.* Each task sorts its suffixes, truncated to the end of their windows, and
   emits one front-coded run per bucket. Suffixes with the same leading n-gram share a bucket.
3. *Merge.* A loser tree merges each bucket's runs into its partition of the sparse suffix array,
   along with the longest common prefix (LCP) lengths of adjacent suffixes.
4. *Scan.* Windows are identical if their suffixes fall in the same interval of sufficiently long
   LCPs and the bytes preceding the suffixes match. All but the first occurrence are duplicates.

A hot n-gram would skew its bucket. Windows that select one are instead sorted as separate suffixes,
which partitions them by their full content, and each run stores a distinct window only once.
Hashes are only used to sample and partition suffixes; removal is based on exact byte comparison.
"""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from wattlake.llm.repeats import (
    DistinctTexts,
    KeyedPositions,
    build_coverage_mask,
    find_true_runs,
    find_duplicate_positions,
)
from wattlake.llm.sorted_runs import FrontCodedString, front_code, merge_runs
from wattlake.llm.tasks import BatchIterator, map_batches, make_document_udf, iter_rows

WINDOW_BYTES = 100
TEXT_BYTES_PER_BUCKET = 4 * 2**20

# An n-gram is hot if it alone would double a bucket, or makes up 1 in 8,000 of a batch's minimizers.
_CORPUS_HOT_KEY_THRESHOLD = 50_000
_BATCH_HOT_KEY_THRESHOLD = 128
_SEGMENT_BYTES = 2**18
_SUFFIXES_PER_FLUSH = 200_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPAN_SCHEMA = "node long, start int, end int"
_SHUFFLE_SCHEMA = (
    "bucket long, run binary, settled array<struct<node:long,start:int,end:int>>"
)
_RESULT_SCHEMA = "n_removed long, removed array<struct<start:int,end:int>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove sequences of ``window`` bytes that already occurred earlier in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` and ``kept`` for each input row.
    Texts are processed as UTF-8 bytes. A byte is removed if it is part of a window that also occurs
    in a document with a smaller id, or earlier in the same document. Matches may overlap but never
    cross document boundaries. ``removed`` lists the ``start`` and ``end`` of each maximal removed
    span. ``kept`` holds the remaining bytes; it is binary because a span can end mid-character.

    A null text is treated as empty, and nothing is removed from a text shorter than a window. Null
    ids sort last, and different texts with the same id are ordered by digest. Duplicate rows count
    as the same document and get the same result. Other columns are ignored, and an empty corpus
    returns no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    corpus = DistinctTexts(docs, id_col, text_col)
    num_buckets = max(1, math.ceil(corpus.total_bytes() / text_bytes_per_bucket))
    candidates_df = find_duplicate_positions(
        corpus.texts(),
        partial(_sample_ngrams, window),
        batch_crowd=_BATCH_HOT_KEY_THRESHOLD,
        corpus_crowd=_CORPUS_HOT_KEY_THRESHOLD,
    )
    duplicate_spans_df = (
        map_batches(
            corpus.texts(candidates_df),
            partial(_build_sorted_runs, window, num_buckets),
            _SHUFFLE_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(lambda table: _find_duplicate_spans(window, table), _SPAN_SCHEMA)
        .repartition("node")
        .groupBy("node")
        .agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
    )
    remove_udf = make_document_udf(
        partial(_remove_duplicate_spans, window), _RESULT_SCHEMA
    )
    return (
        corpus.documents(duplicate_spans_df)
        .select(
            F.col("row.id").alias("doc_id"),
            F.length("text").cast("long").alias("n_bytes"),
            remove_udf("text", F.isnull("node"), "starts", "ends").alias("result"),
        )
        .select("doc_id", "n_bytes", "result.*")
    )


def _get_ngram_size(window: int) -> int:
    """Return the largest power of two that fits in half a window, with a minimum of 1."""
    return 1 << max(window.bit_length() - 2, 0)


def _find_minimizers(window: int, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer positions and the start of the first window that selects each.

    Long texts are hashed one segment at a time.
    """
    positions = [np.zeros(0, np.int64)]
    window_starts = [np.zeros(0, np.int64)]
    previous = -1
    for offset in range(0, len(text) - window + 1, _SEGMENT_BYTES):
        minimizers = offset + _select_window_minimizers(
            window, text[offset : offset + _SEGMENT_BYTES + window - 1]
        )
        changes = np.flatnonzero(
            minimizers != np.concatenate(([previous], minimizers[:-1]))
        )
        positions.append(minimizers[changes])
        window_starts.append(offset + changes)
        previous = minimizers[-1]
    return np.concatenate(positions), np.concatenate(window_starts)


def _select_window_minimizers(window: int, segment: bytes) -> np.ndarray:
    """Return the start of the n-gram with the smallest hash in each window, leftmost on ties."""
    ngram_size = _get_ngram_size(window)
    hashes = np.frombuffer(segment, np.uint8) * _HASH_MULTIPLIER
    for level in range(ngram_size.bit_length() - 1):
        step = 1 << level
        hashes = (hashes[:-step] ^ hashes[step:] >> 29) * _HASH_MULTIPLIER
    sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = window - ngram_size + 1
    while step := min(width, ngrams_per_window - width):
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        width += step
    return (sort_keys & 2**32 - 1).view(np.int64)


def _sample_ngrams(window: int, text: bytes) -> KeyedPositions:
    ngram_size = _get_ngram_size(window)
    positions, _ = _find_minimizers(window, text)
    keys = b"".join(
        [
            xxh3_64_digest(text[start : start + ngram_size])
            for start in positions.tolist()
        ]
    )
    return positions, np.frombuffer(keys, np.int64).reshape(-1, 1)


class _SortedRun(NamedTuple):
    """A sorted run of front-coded suffixes, with the preceding bytes, node and position of each."""

    coded: list[FrontCodedString]
    befores: list[bytes]
    nodes: np.ndarray
    positions: np.ndarray

    def pack(self) -> bytes:
        """Serialize and compress the run: suffix count, five integer columns, then the byte data."""
        lcps, tails = zip(*self.coded)
        payloads = [*tails, *self.befores]
        header = chain(
            [len(tails)], lcps, self.nodes, self.positions, map(len, payloads)
        )
        return zstandard.compress(
            b"".join([np.fromiter(header, "<i8").tobytes(), *payloads])
        )

    @classmethod
    def unpack(cls, packed: bytes) -> _SortedRun:
        stream = io.BytesIO(zstandard.decompress(packed))
        count = int.from_bytes(stream.read(8), "little")
        lcps, nodes, positions = np.frombuffer(
            stream.read(3 * 8 * count), "<i8"
        ).reshape(3, -1)
        sizes = np.frombuffer(stream.read(2 * 8 * count), "<i8")
        payloads = list(map(stream.read, sizes.tolist()))
        return cls(
            list(zip(lcps.tolist(), payloads)), payloads[count:], nodes, positions
        )


class _RunBuffer:
    """Map-side buffer of suffixes awaiting the shuffle. Suffixes must be added in corpus order."""

    def __init__(self, window: int, buckets: int) -> None:
        self._window = window
        self._gram = _get_ngram_size(window)
        self._buckets = buckets
        self._seen: set[bytes] = set()
        self._suffixes: dict[int, list[tuple]] = defaultdict(list)
        self._settled: dict[int, list[tuple]] = defaultdict(list)
        self.size = 0

    def add(
        self, node: int, text: bytes, position: int, start: int, end: int, is_hot: bool
    ) -> None:
        """Add the windows in ``text[start:end]``, which share the minimizer at ``position``."""
        if not self._is_new(node, text, start, end):
            return
        if not is_hot:
            self._send(
                text[position:end], text[start:position], node, position, self._gram
            )
            return
        for window_start in range(start, end - self._window + 1):
            window_end = window_start + self._window
            if end - start == self._window or self._is_new(
                node, text, window_start, window_end
            ):
                self._send(
                    text[window_start:window_end], b"", node, window_start, self._window
                )

    def rows(self) -> tuple[list, list, list]:
        """Return columns of bucket ids, packed sorted runs and duplicate spans found map-side."""
        runs = {}
        for bucket, entries in self._suffixes.items():
            suffixes, *metadata = zip(*sorted(entries))
            runs[bucket] = _SortedRun(list(front_code(suffixes)), *metadata).pack()
        buckets = sorted({*runs, *self._settled})
        return (
            buckets,
            list(map(runs.get, buckets)),
            [self._settled[bucket] for bucket in buckets],
        )

    def _is_new(self, node: int, text: bytes, start: int, end: int) -> bool:
        """Record a span and return whether its content is new to this buffer.

        Previously seen content is marked as a duplicate immediately and needs no sorting.
        """
        self.size += 1
        if (substring := text[start:end]) not in self._seen:
            self._seen.add(substring)
            return True
        spans = self._settled[node % self._buckets]
        if spans and spans[-1][0] == node and spans[-1][2] >= start:
            start = spans.pop()[1]
        spans.append((node, start, end))
        return False

    def _send(
        self, suffix: bytes, context: bytes, node: int, position: int, key_length: int
    ) -> None:
        bucket = xxh3_64_intdigest(suffix[:key_length]) % self._buckets
        self._suffixes[bucket].append((suffix, context, node, position))


def _build_sorted_runs(
    window: int, buckets: int, blocks: BatchIterator
) -> Iterator[tuple]:
    buffer = _RunBuffer(window, buckets)
    for node, text, duplicate_positions, hot_positions in iter_rows(blocks):
        positions, starts = _find_minimizers(window, text)
        ends = np.append(starts[1:] + window - 1, len(text))
        indices = np.searchsorted(positions, sorted(duplicate_positions))
        hot_positions = set(hot_positions)
        for position, start, end in np.column_stack((positions, starts, ends))[
            indices
        ].tolist():
            buffer.add(node, text, position, start, end, position in hot_positions)
            if buffer.size >= _SUFFIXES_PER_FLUSH:
                yield buffer.rows()
                buffer = _RunBuffer(window, buckets)
    yield buffer.rows()


def _find_duplicate_spans(window: int, table: pa.Table) -> pa.Table:
    map_side_spans = pa.Table.from_struct_array(
        table["settled"].combine_chunks().flatten()
    )
    runs = [
        _SortedRun.unpack(packed) for packed in table["run"].drop_null().to_pylist()
    ]
    if not runs:
        return map_side_spans

    run_indices, lcps = np.fromiter(
        merge_runs([run.coded for run in runs]), (np.int64, 2)
    ).T
    # The merge preserves order within each run, so a stable sort by run restores the input order.
    ranks = np.argsort(run_indices, kind="stable")
    spans = _find_repeated_windows(window, runs, ranks, lcps)
    return pa.concat_tables(
        [map_side_spans, pa.table(list(spans), schema=map_side_spans.schema)]
    )


def _find_repeated_windows(
    window: int, runs: list[_SortedRun], ranks: np.ndarray, lcps: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node, start and end of the duplicate span around each suffix that has one.

    ``ranks`` holds each suffix's index in sorted order, and ``lcps`` the LCP lengths in that order.
    All windows around a suffix overlap, so a single span covers the duplicates among them.
    """
    nodes = np.concatenate([run.nodes for run in runs])
    positions = np.concatenate([run.positions for run in runs])
    suffix_lengths = np.array(
        [lcp + len(tail) for run in runs for lcp, tail in run.coded]
    )
    reversed_contexts = [context[::-1] for run in runs for context in run.befores]
    context_lengths = np.array([len(context) for context in reversed_contexts])
    context_order = sorted(
        range(len(reversed_contexts)), key=reversed_contexts.__getitem__
    )
    context_ranks = np.argsort(context_order)
    context_lcps = np.array(
        [lcp for lcp, _ in front_code(reversed_contexts[i] for i in context_order)]
    )

    corpus_order = np.lexsort((positions, nodes))
    min_offset = np.full(len(nodes), window)
    max_offset = np.full(len(nodes), -1)
    for offset in range(context_lengths.max() + 1):
        has_window = (context_lengths >= offset) & (suffix_lengths >= window - offset)
        candidates = corpus_order[has_window[corpus_order]]
        suffix_groups = np.cumsum(lcps < window - offset)[ranks[candidates]]
        context_groups = np.cumsum(context_lcps < offset)[context_ranks[candidates]]
        _, first_indices = np.unique(
            suffix_groups * (len(nodes) + 1) + context_groups, return_index=True
        )
        duplicates = np.delete(candidates, first_indices)
        min_offset[duplicates] = np.minimum(min_offset[duplicates], offset)
        max_offset[duplicates] = offset

    has_span = max_offset >= 0
    return (
        nodes[has_span],
        (positions - max_offset)[has_span],
        (positions - min_offset + window)[has_span],
    )


def _remove_duplicate_spans(
    window: int,
    text: bytes,
    is_later_copy: bool,
    starts: list[int] | None,
    ends: list[int] | None,
) -> tuple:
    if is_later_copy and len(text) >= window:
        return len(text), [(0, len(text))], b""
    if not starts:
        return 0, [], text
    is_removed = build_coverage_mask(len(text), np.array(starts), np.array(ends))
    deduped_text = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
    return len(text) - len(deduped_text), find_true_runs(is_removed), deduped_text
