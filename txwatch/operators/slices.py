"""Range-partition a table into a few contiguous slices of roughly equal size."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, when

QUANTILES_PER_SLICE = 4


def _quantiles(df: DataFrame, position: Column, n_buckets: int) -> list[int]:
    """Return the minimum position, then each quantile bucket's upper bound; empty if there are no rows."""
    probabilities = [i / n_buckets for i in range(n_buckets + 1)]
    quantiles, min_pos, max_pos = df.agg(
        percentile_approx(position, probabilities), F.min(position), F.max(position)
    ).first()
    return (
        []
        if min_pos is None
        else [
            min_pos,
            *(min(max(q, min_pos), max_pos) for q in quantiles[1:-1]),
            max_pos,
        ]
    )


def compute_slice_bounds(df: DataFrame, position: Column, n_slices: int) -> list[int]:
    """Return each slice's inclusive upper bound, ascending. Few distinct positions may yield fewer slices."""
    return sorted(set(_quantiles(df, position, n_slices)[1:]))


def approx_percent_rank(
    df: DataFrame, position: Column, n_slices: int
) -> Column | None:
    """Return each row's approximate percent rank, non-decreasing in `position`, or None if `df` is empty."""
    if not (
        bounds := _quantiles(df, position, n_buckets := QUANTILES_PER_SLICE * n_slices)
    ):
        return None
    percent_rank = when(position <= bounds[0], 0.0)
    for bucket, (low, high) in enumerate(pairwise(bounds)):
        percent_rank = percent_rank.when(
            position <= high,
            (bucket + (position - low) / float(high - low + 1)) / n_buckets,
        )
    return percent_rank
