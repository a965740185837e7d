"""Running totals and as-of joins that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, coalesce, col, desc, lit, struct, xxhash64

from txwatch.functions.measures import Measure, max_of
from txwatch.operators.runs import RUN, UNSPLIT_RUN, SkewSplits, find_skew_splits

Totals = Mapping[str, Measure]


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    before: Totals | None = None,
    through: Totals | None = None,
    onward: Totals | None = None,
    overall: Totals | None = None,
    cuts: SkewSplits | None = None,
) -> DataFrame:
    """Add window aggregates partitioned by `keys` and sorted by `order`.

    `before` covers the preceding rows, `through` also includes the current row, `onward` covers the
    current and following rows, and `overall` covers all of the key's rows.

    Hot keys are aggregated per run, then merged with the totals of their other runs. This reads `df`
    twice; see `SkewSplits.store_if_cut`. If `keys` is empty, the whole table is treated as one group.
    """
    if not keys:
        single_key_df = df.withColumn("_all", lit(0))
        totals = {
            "before": before,
            "through": through,
            "onward": onward,
            "overall": overall,
        }
        return running_totals(single_key_df, ["_all"], order, **totals).drop("_all")

    frames = (
        (before, asc, -1),
        (through, asc, Window.currentRow),
        (onward, desc, Window.currentRow),
        (overall, asc, Window.unboundedFollowing),
    )
    agg_specs = [
        (name, measure, direction, end)
        for totals, direction, end in frames
        for name, measure in (totals or {}).items()
    ]

    def build_window(
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        direction: Callable[[str], Column],
        end: int,
    ):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(direction, order_cols))
            .rowsBetween(Window.unboundedPreceding, end)
        )

    def add_aggregates(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return input_df.withColumns(
            {
                name: measure.aggregate(measure.value).over(
                    build_window(partition_cols, order, direction, end)
                )
                for name, measure, direction, end in agg_specs
            }
        )

    if cuts is None:
        cuts = find_skew_splits(df, keys, order)
    if not cuts:
        return add_aggregates(df, keys)

    split_df = cuts.locate(df)
    run_totals = split_df.filter(col(RUN) != UNSPLIT_RUN).groupBy(*keys, RUN)
    run_totals = run_totals.agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure, *_ in agg_specs
        )
    )
    cross_run_cols, merged_cols = [], []
    for name, measure, direction, end in agg_specs:
        is_overall = end == Window.unboundedFollowing
        local_total = col(name)
        cross_run_total = col(f"_runs_{name}")
        cross_run_window = build_window(
            keys, [RUN], direction, end if is_overall else -1
        )
        cross_run_cols.append(
            measure.aggregate(name).over(cross_run_window).alias(f"_runs_{name}")
        )
        merged_cols.append(
            (
                coalesce(cross_run_total, local_total)
                if is_overall
                else measure.merge(cross_run_total, local_total)
            ).alias(name)
        )
    joined_df = add_aggregates(split_df, [*keys, RUN]).join(
        run_totals.select(*keys, RUN, *cross_run_cols), [*keys, RUN], "left"
    )
    return joined_df.select(*df.columns, *merged_cols)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add the value columns of the latest right row with the same key to each left row, or nulls if none matches.

    The match has the greatest `on` at or before the left row's, or strictly before it if `strict`.
    Ties are broken by the greatest value columns, in column order. Both sides are unioned and
    scanned in order, which avoids generating candidate row pairs.
    """
    value_cols = [name for name in right.columns if name not in (*keys, on)]
    tagged_left = left.withColumns(
        {"_side": lit(0 if strict else 2), "_spread": xxhash64(*left.columns)}
    )
    tagged_right = right.select(
        *keys,
        on,
        lit(1).alias("_side"),
        xxhash64(*value_cols).alias("_spread"),
        struct(on, *value_cols).alias("_row"),
    )
    union_df = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    matched_df = running_totals(
        union_df, keys, [on, "_side", "_spread"], through={"_latest": max_of("_row")}
    )
    return matched_df.filter(col("_side") != 1).select(
        *left.columns, *(f"_latest.{name}" for name in value_cols)
    )
