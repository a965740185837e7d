"""Joins for skewed data, where a single key may account for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from txwatch.operators.groups import colocate_groups, map_groups
from txwatch.operators.lookup import Lookup, table_bytes
from txwatch.operators.runs import find_skew_splits
from txwatch.workspace import materialize_with_metrics

# The row ranges of one tile within a chunk: the stored (build) side of the hash join, then the probe side.
Tile = tuple[slice, slice]


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], *split_cols: str
) -> DataFrame:
    """Inner join `df` to `summary`, which has one row per join key.

    The summary is materialized and broadcast if it is small enough. Otherwise, hot keys are split by `split_cols`.
    """
    materialized, metrics = materialize_with_metrics(
        summary, "summary", n_bytes=table_bytes(summary)
    )
    lookup = Lookup(materialized, metrics["n_bytes"])
    if lookup.fits_broadcast:
        return lookup.join_to(df, keys)
    return find_skew_splits(df, keys, split_cols).join(df, materialized)


def replicate_across_tiles(
    entries: DataFrame, n_stored_buckets: Column, n_probe_buckets: Column
) -> DataFrame:
    """Bucket both sides of a `cell` by `id`, and replicate each bucket to one `tile` per bucket of the other side.

    `is_probe` identifies the side. Each pair of a probe row and a stored row occurs in exactly one tile.
    """
    is_probe = col("is_probe")
    other_bucket = col("tile")
    bucket = pmod(
        xxhash64("id"), when(is_probe, n_probe_buckets).otherwise(n_stored_buckets)
    )
    other_buckets = sequence(
        lit(0).cast("long"),
        when(is_probe, n_stored_buckets).otherwise(n_probe_buckets) - 1,
    )
    tile = when(is_probe, other_bucket * n_probe_buckets + bucket).otherwise(
        bucket * n_probe_buckets + other_bucket
    )
    return entries.withColumn("tile", explode(other_buckets)).withColumn("tile", tile)


def tile_cells(
    entries: DataFrame,
    stored_per_tile: int,
    probes_per_tile: int,
    cell_filter: Column | None = None,
) -> DataFrame:
    """Split each cell into tiles of up to roughly `stored_per_tile` stored rows and `probes_per_tile` probe rows.

    Cells are dropped if either side is empty or the aggregate predicate `cell_filter` is false.
    """
    is_probe = col("is_probe")
    bucket_count_cols = ("stored_parts", "probing_parts")
    cell_stats = entries.groupBy("cell").agg(
        ceil(count_if(~is_probe) / stored_per_tile).alias("stored_parts"),
        ceil(count_if(is_probe) / probes_per_tile).alias("probing_parts"),
        (lit(True) if cell_filter is None else cell_filter).alias("worth_visit"),
    )
    candidate_cells = cell_stats.filter(
        "worth_visit AND stored_parts > 0 AND probing_parts > 0"
    ).drop("worth_visit")
    return replicate_across_tiles(
        join_summary(entries, candidate_cells, ["cell"], "id"),
        *map(col, bucket_count_cols),
    ).drop(*bucket_count_cols)


def map_tiles(
    tiled: DataFrame, function: Callable[[pa.Table, list[Tile]], pa.Table], schema: str
) -> DataFrame:
    """Apply `function` to chunks of complete tiles. Both sides of each tile are non-empty and sorted by `id`."""
    keys = ["cell", "tile"]

    def process_chunk(chunk: pa.Table, tile_indices: np.ndarray) -> pa.Table:
        side_indices = 2 * tile_indices + chunk["is_probe"].to_numpy()
        offsets = np.searchsorted(
            side_indices, np.arange(2 * tile_indices[-1] + 3)
        ).tolist()
        tile_bounds = zip(offsets[::2], offsets[1::2], offsets[2::2])
        return function(
            chunk,
            [
                (slice(start, mid), slice(mid, end))
                for start, mid, end in tile_bounds
                if start < mid < end
            ],
        )

    return map_groups(
        colocate_groups(tiled, keys),
        keys,
        ["is_probe", "id"],
        process_chunk,
        StructType.fromDDL(schema),
    )
