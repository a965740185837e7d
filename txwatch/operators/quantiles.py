"""Exact quantiles per key. Avoids Spark's `percentile`, which buffers all of a key's values in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log2, signum, when

from txwatch.functions.measures import sum_of
from txwatch.operators.lookup import Lookup, table_bytes
from txwatch.operators.running import running_totals
from txwatch.operators.runs import SkewSplits
from txwatch.workspace import materialize, materialize_with_metrics

BINS_PER_DOUBLING = 16


def get_values_at_ranks(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
    splits: SkewSplits | None = None,
) -> DataFrame:
    """Compute order statistics per key from a DataFrame with a `count` for each key and value.

    Each function in `rank_fns` maps the key's total count to a 1-based rank in ascending order.
    """
    count_sum = sum_of("count")
    cumulative_df = running_totals(
        counts_df,
        keys,
        [value_col],
        through={"_reach": count_sum},
        overall={"_size": count_sum},
        cuts=splits,
    )
    return cumulative_df.groupBy(*keys).agg(
        *(
            F.min(when(col("_reach") >= rank_fn(col("_size")), col(value_col))).alias(
                name
            )
            for name, rank_fn in rank_fns.items()
        )
    )


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return `n_values` and the `quantile` at rank ceiling(percent * n_values / 100) for each key.

    Intended for a few keys with very many values. A log-scale histogram with a bounded number of bins
    locates the bin containing that rank; a second pass over `df` then sorts only that bin's values.
    """
    magnitude = log2(1 + F.abs(value_col)) * BINS_PER_DOUBLING
    binned_df = df.withColumn("_bin", floor(signum(value_col) * magnitude))
    key_window = Window.partitionBy(*keys)
    target_bins_df = (
        binned_df.groupBy(*keys, "_bin")
        .count()
        .withColumns(
            {
                "n_values": F.sum("count").over(key_window),
                "_reach": F.sum("count").over(key_window.orderBy("_bin")),
            }
        )
        .withColumn(
            "_nth",
            expr(
                f"greatest(({int(percent)} * n_values + 99) div 100, 1) - (_reach - count)"
            ),
        )
        .filter(col("_nth").between(1, col("count")))
        .select(*keys, "_bin", "n_values", "_nth")
    )
    target_bins_df, metrics = materialize_with_metrics(
        target_bins_df, "quantile-bins", n_bytes=table_bytes(target_bins_df)
    )
    group_cols = [*keys, "n_values", "_nth"]
    counts_df = (
        Lookup(target_bins_df, metrics["n_bytes"])
        .join_to(binned_df, [*keys, "_bin"])
        .groupBy(*group_cols, value_col)
        .count()
    )
    quantiles_df = get_values_at_ranks(
        materialize(counts_df, "quantile-values"),
        group_cols,
        value_col,
        {"quantile": lambda _: col("_nth")},
    )
    return quantiles_df.drop("_nth")
