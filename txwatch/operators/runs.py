"""Mitigate data skew by range-partitioning hot keys into runs.

Ordered operations normally need all of a key's rows in one task, and one pooled account can make up
a third of a table. A run is a contiguous range of one key's sorted rows that is small enough for a
single task. Operators process runs in parallel and exchange only summaries between them.

Split points are chosen by sampling. They affect how work is distributed, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    rand,
    row_number,
    sqrt,
    struct,
)

from txwatch.operators.lookup import Lookup, table_bytes
from txwatch.settings import ROWS_PER_RUN
from txwatch.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    stored_bytes,
)

RUN = "_run"
UNSPLIT_RUN = -1

# A key is hot if its row count exceeds the average per core, clamped to these multiples of the run size.
NEVER_BUSY, ALWAYS_BUSY = 2, 5

SAMPLES_PER_RUN = 16
SEARCH_FANOUT = 64

# Approximate row size in Parquet. Used to skip sampling when the files are too small for two runs.
STORED_ROW_BYTES = 40

# Runs exchange summaries pairwise. For a key with n rows, a run size of at least 8 * sqrt(n) keeps
# the number of exchanged summaries under n / 64 for any n.
RUN_GROWTH = 8


def _position(order: Sequence[str]) -> Column:
    return col(order[0]) if len(order) == 1 else struct(*order)


def _is_small(df: DataFrame, n_rows: int | None = None) -> bool:
    n_rows = stored_bytes(df) / STORED_ROW_BYTES if n_rows is None else n_rows
    return n_rows <= NEVER_BUSY * ROWS_PER_RUN.of(df.sparkSession)


@dataclass(frozen=True)
class SkewSplits:
    """Run boundaries for each hot key. Falsy if there are no hot keys."""

    keys: Sequence[str]
    order: Sequence[str]
    starts: Lookup | None = None
    most_runs: int = 1

    def __bool__(self) -> bool:
        return self.starts is not None

    def strides(self, fanout: int) -> list[int]:
        """Return descending step sizes for searching the runs with `fanout` comparisons per step."""
        strides = [1]
        while strides[-1] * fanout < self.most_runs:
            strides.append(strides[-1] * fanout)
        return strides[::-1]

    def store_if_cut(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize an expensive `df` if any key is split, since per-run processing reads its input more than once."""
        return materialize(df, label) if self else df

    def locate(self, df: DataFrame, name: str = RUN) -> DataFrame:
        """Add each row's run index: 0-based within a hot key, and `UNSPLIT_RUN` for other keys.

        Each join narrows the search by a factor of `SEARCH_FANOUT`, to avoid comparing a row with all of its key's boundaries.
        """
        if not self:
            return df.withColumn(name, lit(UNSPLIT_RUN))
        sort_key = _position(self.order)
        index = col("_index")
        run_window = Window.partitionBy(*self.keys).orderBy(index)
        in_range = (
            (col(name) == col("_parent"))
            & ((index == 0) | (col("_start") <= sort_key))
            & (col("_end").isNull() | (sort_key < col("_end")))
        )
        split_df = df.withColumn(name, lit(0))
        for stride in self.strides(SEARCH_FANOUT):
            ranges_df = self.starts.table.filter(index % stride == 0).withColumns(
                {
                    "_parent": index - index % (stride * SEARCH_FANOUT),
                    "_end": lead("_start").over(run_window),
                }
            )
            matched_df = replace(self.starts, table=ranges_df).join_to(
                split_df, self.keys, "left", in_range
            )
            split_df = matched_df.select(
                *df.columns, coalesce(index, lit(UNSPLIT_RUN)).alias(name)
            )
        return split_df

    def copy_to_runs(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows in `df` to every run of that key."""
        if not self:
            return df.withColumn(RUN, lit(UNSPLIT_RUN))
        replicated_df = self.starts.join_to(df, self.keys, "left")
        return replicated_df.select(
            *df.columns, coalesce("_index", lit(UNSPLIT_RUN)).alias(RUN)
        )

    def join(self, df: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys, partitioning hot keys by run. `other` can be any size but should have few rows per key."""
        if not self:
            return df.join(other, list(self.keys), how)
        return (
            self.locate(df)
            .join(self.copy_to_runs(other), [*self.keys, RUN], how)
            .drop(RUN)
        )

    @contextmanager
    def joining(self, df: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a `join` function for iterative algorithms.

        Unless `df` is small, it is shuffled, sorted and cached once, so each iteration shuffles only the
        other side. A sort-merge join is then forced, because a broadcast would collect that side every iteration.
        """
        if _is_small(df):
            yield lambda other: self.join(df, other)
            return
        join_keys = [*self.keys, RUN] if self else list(self.keys)
        partitioned_df = (
            (self.locate(df) if self else df)
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
        )
        with cached(partitioned_df):
            yield lambda other: partitioned_df.join(
                (self.copy_to_runs(other) if self else other).hint("merge"), join_keys
            ).drop(RUN)


def find_skew_splits(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("seq",),
    row_multiplier: int = 1,
    n_rows: int | None = None,
) -> SkewSplits:
    """Detect hot keys and compute their split points along `order`.

    Reads `df` once. A cheaper DataFrame with a similar key distribution can be passed instead.
    If each input row expands to `row_multiplier` rows in a task, the run size is divided by that factor.
    Pass `n_rows` for highly compressed tables, where file size is a poor estimate of row count.
    """
    if _is_small(df, n_rows):
        return SkewSplits(keys, order)
    rows_per_run = max(ROWS_PER_RUN.of(df.sparkSession) // row_multiplier, 1)
    samples_per_run = min(SAMPLES_PER_RUN, rows_per_run)
    fraction = samples_per_run / rows_per_run
    sample_df = df.select(*keys, _position(order).alias("_start")).sample(
        fraction, seed=1
    )
    key_sizes_df = sample_df.groupBy(*keys).agg((count("*") / fraction).alias("_rows"))
    with cached(sample_df) as sample_metrics:
        rows_per_core = (
            sample_metrics["n_rows"]
            / fraction
            / df.sparkSession.sparkContext.defaultParallelism
        )
        hot_keys_df = key_sizes_df.filter(
            col("_rows")
            > min(
                max(rows_per_core, NEVER_BUSY * rows_per_run),
                ALWAYS_BUSY * rows_per_run,
            )
        )
        if hot_keys_df.isEmpty():
            return SkewSplits(keys, order)
        downsampled_df = sample_df.join(hot_keys_df, list(keys)).filter(
            rand(seed=2) < rows_per_run / (RUN_GROWTH * sqrt("_rows"))
        )
        sample_index = (
            row_number().over(Window.partitionBy(*keys).orderBy("_start")) - 1
        )
        boundaries_df = (
            downsampled_df.withColumn("_place", sample_index)
            .filter(col("_place") % samples_per_run == 0)
            .select(
                *keys,
                (col("_place") / samples_per_run).cast("int").alias("_index"),
                "_start",
            )
        )
        boundaries_df, metrics = materialize_with_metrics(
            boundaries_df,
            "cuts",
            n_bytes=table_bytes(boundaries_df),
            last=F.max("_index"),
        )
    return SkewSplits(
        keys,
        order,
        Lookup(boundaries_df, metrics["n_bytes"]),
        (metrics["last"] or 0) + 1,
    )
