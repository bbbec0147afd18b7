"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

The packer processes one piece at a time and keeps a bounded number of sequences open. Each piece
goes into the open sequence with the tightest fit. If none fits and the limit is reached, the
fullest is closed to make room for a new one (Csirik and Johnson, "Bounded space on-line bin
packing: best is better than first", 2001).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.tasks import BatchIterator, map_batches
from wattlake.scratch import materialize

MAX_OPEN_BINS = 1024
PIECES_PER_SHARD = 16_384


class OpenBins:
    """A packer's open bins, indexed by a bitset: bit ``n`` is set if a bin has ``n`` tokens free."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._free_spaces = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin and return the bin ID and the offset within it."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            if self._open == self._max_open:
                self._take(_lowest_bit(self._free_spaces))
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._bins_with[free_space].pop()
        if not self._bins_with[free_space]:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bin_id

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_with[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._open += 1


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    max_open: int = MAX_OPEN_BINS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``piece`` and ``length``.

    No sequence exceeds ``capacity``, and its pieces are contiguous from offset zero. Pieces are
    hash-partitioned into evenly sized shards that are packed independently, so a large source or
    document does not cause task skew. Each shard is processed in waves sized to fit its open bins.
    Waves are sorted by descending length, so short pieces fill the space left by long ones.

    Every row is placed exactly once, including duplicates and rows with null IDs. Pieces of equal
    length are ordered by ID. Existing ``sequence_id`` and ``offset`` columns are overwritten, and
    other columns are preserved. Empty input returns no rows. A null or out-of-range length raises
    an error.
    """
    if min(capacity, max_open, pieces_per_shard) < 1:
        raise ValueError("capacity, max_open and pieces_per_shard must be positive")
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    num_pieces = max(materialized.count(), 1)
    shards = math.ceil(num_pieces / pieces_per_shard)
    num_waves = shards * math.ceil(num_pieces / shards / (2 * max_open))
    wave = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_waves))
    sorted_pieces = (
        materialized.select(wave.alias("wave"), F.struct("*").alias("item"))
        .withColumn("shard", F.col("wave") % shards)
        .repartition("shard")
        .sortWithinPartitions(
            "shard", "wave", F.desc("item.length"), "item.doc_id", "item.piece"
        )
    )
    item_ddl = sorted_pieces.select("item").schema.toDDL()
    pack_batches = partial(_place_pieces, capacity, max_open, shards)
    packed = map_batches(
        sorted_pieces, pack_batches, f"{item_ddl}, sequence_id long, offset long"
    )
    return packed.select("item.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per training sequence.

    Each row has ``sequence_id``, ``length``, ``ids`` and an ordered ``pieces`` array, which a
    trainer can use to mask attention across document boundaries.
    """
    piece = F.struct("offset", "length", "doc_id", "piece", "ids")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(piece)).alias("parts"),
        )
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _place_pieces(
    capacity: int, max_open: int, shards: int, blocks: BatchIterator
) -> Iterator[tuple]:
    current_shard, bins = None, None
    for batch in blocks:
        sequence_ids, offsets = [], []
        lengths = batch["item"].field("length").to_pylist()
        for shard, length in zip(batch["shard"].to_pylist(), lengths):
            if shard != current_shard:
                current_shard = shard
                bins = OpenBins(capacity, max_open)
            bin_id, offset = bins.place(length)
            sequence_ids.append(bin_id * shards + shard)
            offsets.append(offset)
        yield batch["item"], sequence_ids, offsets
