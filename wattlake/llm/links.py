"""Link matching nodes within each cell without emitting a row per pair."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.tasks import BatchIterator, map_batches
from wattlake.operators.components import find_connected_components
from wattlake.operators.joins import join_dimension, skew_join
from wattlake.scratch import materialize

# Takes the member indices of a tile's two sides and returns the indices of matching pairs.
Matcher = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

PART_SIZE = 1024


def link_within_cells(
    members: DataFrame,
    make_matcher: Callable[[pa.StructArray], Matcher],
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Compare the members of each cell and summarize their links as ``node, root, partners``.

    ``members`` must have ``cell``, ``node`` and ``copies`` columns, plus any the matcher needs.
    Cells with more than ``part_size`` members are hash-partitioned into parts of about that size.
    Each pair of parts forms a tile that can be processed independently, so all pairs are compared
    without loading an entire large cell into one task.

    Each tile emits one row per linked member: ``root`` is the smallest node in its connected
    component within the tile, and ``partners`` is the sum of ``copies`` over its direct neighbors.
    """
    part_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    oversized_cells = materialize(part_counts.filter("parts > 1"))
    fields = [column for column in members.columns if column != "cell"]
    tiles = (
        join_dimension(members, oversized_cells, "cell", "left", spread_by="node")
        .fillna({"parts": 1})
        .withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(
            "cell",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.struct(*fields, F.expr("own <= other AS is_low")).alias("member"),
        )
        .repartition("cell", "low", "high")
        .groupBy("cell", "low", "high")
        .agg(F.collect_list("member").alias("members"))
        .filter(F.size("members") > 1)
        .selectExpr("low = high AS is_one_part", "members")
    )
    summarize = partial(_summarize_tiles, make_matcher)
    return map_batches(tiles, summarize, "node long, root long, partners long")


def add_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the ``first_id`` of the smallest node in each connected component."""
    roots = find_connected_components(links.select("node", "root"))
    component_ids = nodes.selectExpr("node AS root", "first_id AS component_id")
    node_components = skew_join(roots, component_ids, ["root"], spread_by="node").drop(
        "root"
    )
    joined = nodes.join(node_components, "node", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "first_id"))


def _summarize_tiles(
    make_matcher: Callable[[pa.StructArray], Matcher], blocks: BatchIterator
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in blocks:
        members = batch["members"].flatten()
        matcher = make_matcher(members)
        nodes = members.field("node").to_numpy()
        copies = members.field("copies").to_numpy()
        is_low = members.field("is_low").to_numpy(zero_copy_only=False)
        roots = nodes.copy()
        neighbor_counts = np.zeros(len(nodes), np.int64)

        end = 0
        tile_sizes = batch["members"].value_lengths().to_pylist()
        for size, is_one_part in zip(tile_sizes, batch["is_one_part"].to_pylist()):
            start, end = end, end + size
            indices = np.arange(start, end)
            if is_one_part:
                left, right = matcher(indices, indices)
                left, right = left[left < right], right[left < right]
            elif 0 < np.count_nonzero(is_low[indices]) < size:
                left, right = matcher(
                    indices[is_low[indices]], indices[~is_low[indices]]
                )
            else:
                continue
            if len(left):
                np.add.at(neighbor_counts, left, copies[right])
                np.add.at(neighbor_counts, right, copies[left])
                _propagate_min_labels(roots, left, right)

        is_linked = neighbor_counts > 0
        yield nodes[is_linked], roots[is_linked], neighbor_counts[is_linked]


def _propagate_min_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Propagate minimum labels in place until both endpoints of every edge share a label."""
    while np.any(labels[left] != labels[right]):
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
