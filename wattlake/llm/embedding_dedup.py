"""Near-duplicate embedding detection using E8 lattice LSH, verified by cosine similarity.

In each hash table, a vector is assigned to one home cell and probes a few neighbouring cells. Two
vectors form a candidate pair when they collide in the home cell of either one, and their link is
counted only at the first collision. Each task can determine this locally, so link counts are exact
without materializing every pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.corpus import deduplicate_content
from wattlake.llm.lattice import LatticeHash
from wattlake.llm.links import PART_SIZE, Matcher, add_component_ids, link_within_cells
from wattlake.llm.tasks import make_batch_udf
from wattlake.operators.joins import skew_join
from wattlake.scratch import materialize

MIN_COSINE = 0.93
DEFAULT_HASH = LatticeHash()

_IS_COMPARABLE = """
    label IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(vector, x -> x <> 0)
"""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    hashing: LatticeHash = DEFAULT_HASH,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same label and dimension are linked if they form an LSH candidate pair and
    their double-precision cosine similarity is at least ``min_cosine``. Identical vectors are
    always linked. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the connected component, and the row with that id is ``kept``. If ``label_col``
    is None, all vectors are treated as having the same label.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Duplicate rows and ids count as separate vectors, and a component
    with only null ids has a null id. Other columns are ignored, and empty input returns no rows.
    """
    vectors = embeddings.select(
        F.col(id_col).alias("id"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    cells_udf = make_batch_udf(partial(_hash_block, hashing), "array<long>")
    distinct_vectors = deduplicate_content(
        vectors.filter(_IS_COMPARABLE), "label", "vector"
    )
    nodes = materialize(distinct_vectors.withColumn("cells", cells_udf("vector")))

    matcher_factory = partial(_make_cosine_matcher, min_cosine, 1 + hashing.probes)
    links = materialize(
        link_within_cells(
            _explode_cell_members(nodes, 1 + hashing.probes), matcher_factory, part_size
        )
    )
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    vector_components = (
        add_component_ids(nodes, links)
        .join(link_counts, "node", "left")
        .selectExpr(
            "label",
            "vector",
            "component_id",
            "copies - 1 + nvl(partners, 0) AS n_links",
        )
    )
    return (
        skew_join(
            vectors, vector_components, ["label", "vector"], spread_by="id", how="left"
        )
        .selectExpr(
            "id AS vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _explode_cell_members(nodes: DataFrame, cells_per_table: int) -> DataFrame:
    """Explode to one row per vector and cell.

    ``trail`` lists the vector's cells in the current hash table and all earlier ones.
    """
    return (
        nodes.select("*", F.posexplode("cells").alias("slot", "number"))
        .withColumn("tables", F.expr(f"int(slot DIV {cells_per_table}) + 1"))
        .select(
            F.struct(
                "label", F.size("vector").alias("length"), "tables", "number"
            ).alias("cell"),
            "node",
            "copies",
            "vector",
            (F.col("slot") % cells_per_table == 0).alias("is_home"),
            F.slice("cells", 1, F.col("tables") * cells_per_table).alias("trail"),
        )
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling by its largest magnitude first so squaring cannot overflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


class _ArrowListColumn:
    """Wrapper for extracting equal-length rows of an Arrow list column as a NumPy matrix."""

    def __init__(self, column: pa.ListArray) -> None:
        self.lengths = column.value_lengths().to_numpy()
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._values = column.flatten().to_numpy()

    def take(self, row_indices: np.ndarray) -> np.ndarray:
        return self._values[
            self._starts[row_indices, None] + np.arange(self.lengths[row_indices[0]])
        ]


def _hash_block(hashing: LatticeHash, block: pa.RecordBatch) -> list[np.ndarray]:
    vectors = _ArrowListColumn(block.column(0))
    cells = np.empty((block.num_rows, hashing.tables, 1 + hashing.probes), np.int64)
    for dimension in np.unique(vectors.lengths):
        same_dim_indices = np.flatnonzero(vectors.lengths == dimension)
        for row_indices in np.array_split(
            same_dim_indices, 1 + len(same_dim_indices) // PART_SIZE
        ):
            cells[row_indices] = hashing.cells(
                _normalize_vectors(vectors.take(row_indices))
            )
    return list(cells.reshape(block.num_rows, -1))


def _make_cosine_matcher(
    min_cosine: float, cells_per_table: int, members: pa.StructArray
) -> Matcher:
    node_ids = members.field("node").to_numpy()
    is_home = members.field("is_home").to_numpy(zero_copy_only=False)
    vectors = _ArrowListColumn(members.field("vector"))
    cell_history = _ArrowListColumn(members.field("trail"))

    def match_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = is_home[left, None] | is_home[right]
        is_match &= left[:, None] != right
        if is_match.any():
            is_match &= (
                _normalize_vectors(vectors.take(left))
                @ _normalize_vectors(vectors.take(right)).T
                >= min_cosine
            )
        rows, columns = np.nonzero(is_match)
        if not len(rows):
            return rows, columns

        left_history = cell_history.take(left).reshape(len(left), -1, cells_per_table)
        right_history = cell_history.take(right).reshape(
            len(right), -1, cells_per_table
        )
        for table in range(left_history.shape[1] - 1):
            left_cells = left_history[rows, table]
            right_cells = right_history[columns, table]
            is_new_pair = ~(
                _probes_home_cell(left_cells, right_cells)
                | _probes_home_cell(right_cells, left_cells)
            )
            rows = rows[is_new_pair]
            columns = columns[is_new_pair]

        # Mutual probes make a pair collide twice; count it only in the smaller node's home cell.
        left_cells = left_history[rows, -1]
        right_cells = right_history[columns, -1]
        left, right = left[rows], right[columns]
        min_node_indices = np.where(node_ids[left] < node_ids[right], left, right)
        keep_mask = is_home[min_node_indices] | ~(
            _probes_home_cell(left_cells, right_cells)
            & _probes_home_cell(right_cells, left_cells)
        )
        return left[keep_mask], right[keep_mask]

    return match_pairs


def _probes_home_cell(query_cells: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
    """Return, for each pair, whether the query's cells in a table include the target's home cell."""
    return (query_cells == target_cells[:, :1]).any(axis=1)
