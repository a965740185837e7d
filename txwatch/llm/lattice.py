"""Locality-sensitive hashing on the E8 lattice, the densest sphere packing in eight dimensions."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# Offsets from a lattice point to its 240 nearest neighbours.
NEIGHBOUR_OFFSETS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=8) if sum(map(abs, offset)) == 2]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)

# The lattice unit is this factor times the larger of the search radius and `MIN_DISTANCE`.
LATTICE_SCALE_FACTOR = 12.5
MIN_DISTANCE = 0.01

# At a cosine threshold of 0.98, about one in this many unrelated vectors hashes to a given lattice point.
SELECTIVITY = 80
MIN_BLOCKS = 3
TRIAL_PAIRS = 2000


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each point along the last axis (Conway and Sloane, 1982).

    E8 consists of the integer points with an even sum, plus the same points shifted by 1/2 along every axis.
    """

    def round_to_even_sum(coords: np.ndarray) -> np.ndarray:
        rounded = np.rint(coords)
        errors = coords - rounded
        is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
        return rounded + is_max_error * (
            rounded.sum(axis=-1, keepdims=True) % 2
        ) * np.where(errors < 0, -1, 1)

    integer_points = round_to_even_sum(points)
    half_integer_points = round_to_even_sum(points - 0.5) + 0.5
    return np.where(
        ((points - integer_points) ** 2 - (points - half_integer_points) ** 2).sum(
            axis=-1, keepdims=True
        )
        <= 0,
        integer_points,
        half_integer_points,
    )


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH tables whose cells combine the nearest lattice points of `n_blocks` random 8-D projections."""

    unit: float
    n_tables: int
    n_blocks: int
    n_probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        min_cosine: float,
        n_vectors: int,
        miss_rate: float,
        n_probes: int,
        seed: int,
    ) -> LatticeHash:
        """Choose enough blocks to keep cells sparse, and enough tables to meet `miss_rate` at `min_cosine`."""
        distance = max(math.sqrt(2 - 2 * min_cosine), MIN_DISTANCE)
        n_blocks = max(MIN_BLOCKS, math.ceil(math.log(n_vectors + 1, SELECTIVITY)))
        single_table = cls(LATTICE_SCALE_FACTOR * distance, 1, n_blocks, n_probes, seed)

        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (TRIAL_PAIRS, 1, n_blocks, 8))
        perturbed_points = (
            points + rng.standard_normal(points.shape) / LATTICE_SCALE_FACTOR
        )
        recall = (
            (
                single_table._cells_at(points)
                == single_table._cells_at(perturbed_points)[..., :1]
            )
            .any(axis=-1)
            .mean()
        )
        return replace(
            single_table, n_tables=math.ceil(math.log(miss_rate) / math.log1p(-recall))
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return cell keys for each normalized vector and table: the primary cell, then its nearest neighbours."""
        rng = np.random.default_rng(self.seed)
        shape = (self.n_tables, self.n_blocks, 8)
        shifts = rng.uniform(0, 2, shape)
        projections = rng.standard_normal((vectors.shape[1], shifts.size)) / self.unit
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return self._cells_at((unit_vectors @ projections).reshape(-1, *shape) + shifts)

    def _cells_at(self, points: np.ndarray) -> np.ndarray:
        """Hash points to cell keys. Keys are linear in the coordinates, so each neighbour offset adds a constant."""
        coefficients = np.random.default_rng([self.seed, 1]).integers(
            -(2**63), 2**63, (self.n_blocks, 8)
        )
        lattice_points = nearest_lattice_point(points)
        primary_keys = ((2 * lattice_points).astype(np.int64) * coefficients).sum(
            axis=(-2, -1)
        )
        key_deltas = (coefficients @ (2 * NEIGHBOUR_OFFSETS).astype(np.int64).T).ravel()
        probe_scores = (
            (points - lattice_points).reshape(-1, 8) @ NEIGHBOUR_OFFSETS.T
        ).reshape(*primary_keys.shape, len(key_deltas))
        keys = [primary_keys]
        for _ in range(self.n_probes):
            best_probe = probe_scores.argmax(axis=-1)
            np.put_along_axis(probe_scores, best_probe[..., None], -np.inf, axis=-1)
            keys.append(primary_keys + key_deltas[best_probe])
        return np.stack(keys, axis=-1)
