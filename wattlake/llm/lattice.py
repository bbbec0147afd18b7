"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice.

Decoding follows Conway and Sloane, "Fast quantizing and decoding algorithms for lattice
quantizers and codes" (1982).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np


def e8_roots() -> np.ndarray:
    """Return the 240 E8 roots: the offsets from a lattice point to its nearest neighbours."""
    integer_roots = [
        root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6
    ]
    half_integer_roots = [
        root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


_ROOTS = e8_roots()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row of eight coordinates."""
    integer_points = _nearest_d8(points)
    half_integer_points = _nearest_d8(points - 0.5) + 0.5
    is_integer_nearest = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(is_integer_nearest[:, None], integer_points, half_integer_points)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each row to integers with an even sum.

    If the sum is odd, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] >= rounded[odd_rows, max_error_dims], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH tables whose cells are tuples of E8 points decoded from random projections.

    The hash is data-independent. The defaults give about 98% recall for pairs with a cosine
    similarity of 0.93 and nearly full recall for more similar pairs, regardless of dimension.

    Attributes:
        tables: Number of independent hash tables. More tables increase recall and shuffle size.
        lattices: Number of eight-dimensional projections per table. More reduce false positives.
        width: Scale of the lattice. It should grow with ``sqrt(1 - cosine)``.
        probes: Number of neighbouring cells to probe in each table, nearest first.
        seed: Random seed for the projections.
    """

    tables: int = 8
    lattices: int = 3
    width: float = 3.0
    probes: int = 2
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell ids per vector and table: the home cell first, then the probed cells."""
        num_vectors, dimension = unit_vectors.shape
        shape = (self.tables, self.lattices, 8)
        rng = np.random.RandomState(self.seed)
        # A cell id is linear in its doubled coordinates, so each root adds a constant offset to it.
        hash_coefficients = rng.randint(-(2**62), 2**62, shape, np.int64)
        cell_offsets = (hash_coefficients @ (2 * _ROOTS).astype(np.int64).T).reshape(
            self.tables, -1
        )
        shifts = rng.uniform(0, 2, hash_coefficients.size)
        projections = rng.normal(
            scale=1 / self.width, size=(dimension, hash_coefficients.size)
        )

        projected = (unit_vectors @ projections + shifts).reshape(num_vectors, *shape)
        lattice_points = nearest_e8(projected.reshape(-1, 8)).reshape(
            num_vectors, *shape
        )
        home_cells = ((2 * lattice_points).astype(np.int64) * hash_coefficients).sum(
            axis=(2, 3)
        )
        cells = np.repeat(home_cells[:, :, None], 1 + self.probes, axis=2)
        for table in range(self.tables):
            residuals = (projected[:, table] - lattice_points[:, table]).reshape(-1, 8)
            probe_scores = (residuals @ _ROOTS.T).reshape(
                num_vectors, cell_offsets.shape[1]
            )
            for probe in range(1, 1 + self.probes):
                nearest = probe_scores.argmax(axis=1)
                cells[:, table, probe] += cell_offsets[table, nearest]
                probe_scores[np.arange(num_vectors), nearest] = -np.inf
        return cells
