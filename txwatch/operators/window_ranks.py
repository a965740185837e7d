"""Order statistics over trailing windows: select the n-th row for medians and other percentiles.

Order statistics are not mergeable, so a hot key is range-partitioned into bands by sort order instead.
Windowed counts locate the band containing each requested row, and only that band is searched.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, floor, lit, size
from pyspark.sql.types import StructField, StructType

from txwatch.functions.measures import count_of
from txwatch.operators.groups import colocate_groups, map_groups
from txwatch.operators.runs import RUN, UNSPLIT_RUN, SkewSplits, find_skew_splits
from txwatch.operators.window_arrays import nth_entries, to_slot
from txwatch.operators.windows import Span, WindowSpec, add_window_totals
from txwatch.workspace import materialize

BAND = "_band"
BAND_FANOUT = 16


def nth_in_window(
    df: DataFrame,
    requests_df: DataFrame,
    keys: Sequence[str],
    span: Span,
    nth: str,
    by: Sequence[str],
    fetch: Sequence[str],
) -> DataFrame:
    """For each request, add the `fetch` columns of the n-th row in its window as `nth_<column>`.

    `df` must contain the keys, `seq`, `created_at` and the numeric `by` columns, which sort a window
    ascending and without ties. `requests_df` must contain the keys, `seq`, the columns used by `span`,
    and the `nth` column, a 1-based position no greater than the window's row count.
    """
    entries_df = df.select(*dict.fromkeys([*keys, "seq", "created_at", *by, *fetch]))
    bands = find_skew_splits(entries_df, keys, by)
    entries_df = bands.locate(entries_df, BAND).select(
        *keys,
        BAND,
        "seq",
        lit(False).alias("_asks"),
        col("created_at").cast("long").alias("_at"),
        *(col(name).alias(f"_by_{name}") for name in by),
        *(col(name).alias(f"nth_{name}") for name in fetch),
    )
    queries_df = requests_df.withColumns(
        {
            BAND: lit(UNSPLIT_RUN),
            "_asks": lit(True),
            "_from": span[0],
            "_at": span[1],
            "_nth": col(nth).cast("long"),
        }
    )
    group_keys = [*keys, BAND]
    if bands:
        queries_df = _narrow_to_bands(entries_df, queries_df, bands)
        # Most queries hit the same few bands, so replicate those bands and spread the queries across the replicas.
        query_splits = find_skew_splits(queries_df, group_keys)
        entries_df = query_splits.copy_to_runs(entries_df)
        queries_df = query_splits.locate(queries_df)
        group_keys = [*group_keys, RUN]

    sort_cols = [f"_by_{name}" for name in reversed(by)]
    request_cols = requests_df.columns
    result_cols = [f"nth_{name}" for name in fetch]

    def find_nth_rows(chunk: pa.Table, group_id: np.ndarray) -> pa.Table:
        is_query = chunk["_asks"].to_numpy()
        entries = chunk.filter(~is_query)
        queries = chunk.filter(is_query)
        nth_idx = nth_entries(
            slot=to_slot(group_id[~is_query], entries["_at"].to_numpy()),
            by_rank=np.lexsort(
                [*(entries[name].to_numpy() for name in sort_cols), group_id[~is_query]]
            ),
            first=to_slot(group_id[is_query], queries["_from"].to_numpy()),
            last=to_slot(group_id[is_query], queries["_at"].to_numpy()),
            seen=np.cumsum(~is_query)[is_query],
            nth=queries["_nth"].to_numpy(),
        )
        columns = [
            *queries.select(request_cols).columns,
            *entries.select(result_cols).take(nth_idx).columns,
        ]
        return pa.table(columns, names=[*request_cols, *result_cols])

    combined_df = entries_df.unionByName(queries_df, allowMissingColumns=True)
    schema = StructType(
        [
            StructField(name, combined_df.schema[name].dataType)
            for name in (*request_cols, *result_cols)
        ]
    )
    return map_groups(
        colocate_groups(combined_df, group_keys),
        group_keys,
        ["seq", "_asks"],
        find_nth_rows,
        schema,
    )


def _narrow_to_bands(
    entries_df: DataFrame, queries_df: DataFrame, bands: SkewSplits
) -> DataFrame:
    """Route each hot-key query to the band containing its n-th row, making `_nth` relative to that band."""
    band = col(BAND)
    unsplit_queries_df = bands.starts.join_to(queries_df, bands.keys, "left_anti")
    hot_queries_df = bands.starts.join_to(
        queries_df, bands.keys, "left_semi"
    ).withColumn(BAND, lit(0))
    hot_entries_df = entries_df.filter(band != UNSPLIT_RUN).select(
        *bands.keys, BAND, "seq", "_asks", "_at"
    )

    for stride in bands.strides(BAND_FANOUT):
        band_offset = band % (stride * BAND_FANOUT)
        buckets = range(min(BAND_FANOUT, -(-bands.most_runs // stride)))
        count_spec = WindowSpec(
            keys=[*bands.keys, BAND],
            spans={"_in": (col("_from"), col("_at"))},
            measures={
                str(bucket): count_of(col("_choice") == bucket) for bucket in buckets
            },
            order=["seq", "_asks"],
            time="_at",
        )
        bucketed_df = hot_entries_df.withColumns(
            {BAND: band - band_offset, "_choice": floor(band_offset / stride)}
        )
        counts_df = add_window_totals(
            bucketed_df.unionByName(hot_queries_df, allowMissingColumns=True),
            count_spec,
        ).filter("_asks")
        cumulative_counts = array(
            *accumulate(col(f"_in_{bucket}") for bucket in buckets)
        )
        skipped_counts = F.filter(cumulative_counts, lambda count: count < col("_nth"))
        narrowed_df = counts_df.withColumns(
            {
                BAND: band + stride * size(skipped_counts),
                "_nth": col("_nth") - coalesce(array_max(skipped_counts), lit(0)),
            }
        )
        hot_queries_df = materialize(
            narrowed_df.select(*queries_df.columns), "rank-requests"
        )
    return unsplit_queries_df.unionByName(hot_queries_df)
