"""Detect large cliques of near-duplicate vectors without pairwise comparisons.

Angles obey the triangle inequality, so all vectors within half the threshold angle of a centre match each
other. Centres are estimated from a bounded sample. They only determine which cosine computations can be
skipped, never which vectors may match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from txwatch.llm.boosting import bounded_sample
from txwatch.llm.vectors import to_padded_matrix

NO_CLIQUE = -1

# Minimum sampled members per centre, which bounds the number of centres by the sample size.
MIN_SAMPLED_MEMBERS = 8

# Margin added to the membership cosine, so that rounding error cannot admit a pair just below the threshold.
COSINE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Clique `centres` as (group, unit vector), largest clique first, and the minimum cosine for membership."""

    centres: list[tuple[int, np.ndarray]]
    member_cosine: float

    def __bool__(self) -> bool:
        return bool(self.centres)

    @classmethod
    def find(
        cls, vectors: DataFrame, n_vectors: int, min_cosine: float, sample_rows: int
    ) -> Cliques:
        """Find cliques by sampling at most `sample_rows` of the `n_vectors` distinct (`group`, `embedding`) rows."""
        columns = "group", "embedding"
        sample = bounded_sample(
            vectors.select(*columns), n_vectors, sample_rows, struct(*columns)
        )
        groups, member_cosine, candidates = (
            sample["group"].to_numpy(),
            math.sqrt((1 + min_cosine) / 2) + COSINE_TOLERANCE,
            [],
        )
        for group, n_sampled in zip(*np.unique(groups, return_counts=True)):
            if n_sampled >= MIN_SAMPLED_MEMBERS:
                unit_vectors = _l2_normalize(
                    to_padded_matrix(sample["embedding"].filter(groups == group))
                )
                candidates += (
                    (n, int(group), centre)
                    for n, centre in _find_candidate_centres(
                        unit_vectors, min_cosine, member_cosine
                    )
                )
        return cls(
            [
                candidate[1:]
                for candidate in sorted(candidates, key=lambda candidate: -candidate[0])
            ],
            member_cosine,
        )

    def numbers(self, groups: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first centre in each vector's group that meets `member_cosine`, or `NO_CLIQUE`."""
        clique_ids = np.full(len(vectors), NO_CLIQUE, np.int32)
        unit_vectors = _l2_normalize(vectors)
        for clique_id, (group, centre) in enumerate(self.centres):
            if len(
                unassigned := np.flatnonzero(
                    (groups == group) & (clique_ids == NO_CLIQUE)
                )
            ):
                clique_ids[
                    unassigned[
                        unit_vectors[unassigned, : len(centre)] @ centre
                        >= self.member_cosine
                    ]
                ] = clique_id
        return clique_ids


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _find_candidate_centres(
    unit_vectors: np.ndarray, min_cosine: float, member_cosine: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Greedily cluster each unassigned vector with its matches, yielding (member count, normalized centroid)."""
    is_unassigned = np.ones(len(unit_vectors), bool)
    for index, vector in enumerate(unit_vectors):
        if (
            is_unassigned[index]
            and (
                is_match := is_unassigned & (unit_vectors @ vector >= min_cosine)
            ).sum()
            >= MIN_SAMPLED_MEMBERS
        ):
            is_unassigned &= ~is_match
            centre = _l2_normalize(unit_vectors[is_match].sum(axis=0))
            if (
                n_members := int(
                    (unit_vectors[is_match] @ centre >= member_cosine).sum()
                )
            ) >= MIN_SAMPLED_MEMBERS:
                yield n_members, centre
