"""Exact distinct counts over trailing windows, without collecting any window's values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from txwatch.functions.measures import Measure, count_of, max_of, min_of, sum_of
from txwatch.operators.runs import find_skew_splits
from txwatch.operators.window_arrays import MIN_TIME
from txwatch.operators.windows import WindowSpec, trailing_span, add_window_totals
from txwatch.workspace import materialize


def window_distinct(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    duration: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add `window_distinct`, the number of distinct non-null `value_col` values in each row's window.

    A row counts toward the windows that end within `duration` seconds of its creation. It is a duplicate
    during a prefix and a suffix of that interval, where the nearest earlier arrivals with the same
    value also count. Emitting a +1 delta at the start of each overlap and a -1 at its end turns the
    duplicate count into a running sum. The other `measures` are added as `window_<name>` in the same pass.
    """
    event_time = col("created_at").cast("long")
    neighbour_spec = WindowSpec(
        keys=[*keys, value_col],
        spans={
            "before": trailing_span(duration),
            "after": (event_time, event_time + duration),
        },
        measures={"latest": max_of(event_time), "earliest": min_of(event_time)},
        include_current=False,
    )
    expiry = event_time + duration + 1
    unique_from = coalesce(col("before_latest") + duration + 1, event_time)
    unique_until = greatest(unique_from, coalesce("after_earliest", expiry))

    def build_deltas(start: Column, end: Column) -> list[Column]:
        endpoints = ((start, 1), (end, -1))
        return [
            struct(when(start < end, ts).alias("_at"), lit(delta).alias("_change"))
            for ts, delta in endpoints
        ]

    deltas_df = (
        add_window_totals(
            df.filter(col(value_col).isNotNull()).select(
                *keys, value_col, "seq", "created_at"
            ),
            neighbour_spec,
        )
        .select(
            *keys,
            "seq",
            inline(
                array(
                    *build_deltas(event_time, unique_from),
                    *build_deltas(unique_until, expiry),
                )
            ),
        )
        .dropna(subset="_at")
    )
    if splits := find_skew_splits(df, keys):
        deltas_df = materialize(deltas_df, "repeat-marks")
    is_input_row = col("_is_row")
    combined_df = df.withColumn("_at", event_time).unionByName(
        deltas_df, allowMissingColumns=True
    )
    spec = WindowSpec(
        keys=keys,
        spans={
            "window": trailing_span(duration),
            "_so_far": (lit(MIN_TIME), event_time),
        },
        measures={
            "repeats": sum_of("_change"),
            "values": count_of(col(value_col).isNotNull()),
            **{
                name: Measure(measure.kind, when(is_input_row, measure.value))
                for name, measure in measures.items()
            },
        },
        order=["seq", "_is_row"],
        time="_at",
    )
    totals_df = add_window_totals(
        combined_df.withColumn("_is_row", col("_change").isNull()), spec, splits
    )
    distinct_count = (col("window_values") - col("_so_far_repeats")).alias(
        "window_distinct"
    )
    return totals_df.filter(is_input_row).select(
        *df.columns, distinct_count, *(f"window_{name}" for name in measures)
    )
