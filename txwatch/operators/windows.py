"""Point-in-time trailing window aggregations.

Each row aggregates the rows with the same key that fall within an event-time range and arrived no
later than it did. The range may vary per row, and rows may arrive out of event-time order.

Non-skewed keys need one shuffle. A skewed key is split into runs of consecutive arrivals instead:

1. `summarize_runs` reduces each run to per-second aggregates and its window boundaries.
2. `propagate_history` scans those summaries in run order, partitioned by time range, and computes
   each run's prior history: one aggregate per interval between two of its window boundaries.
3. `compute_run_totals` scores each run in its own task, using those aggregates as its history.

The result is exact for any duration and any lateness, and no task holds more than about one run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    IntegralType,
    StructField,
    StructType,
)

from txwatch.functions.measures import Measure
from txwatch.operators.groups import (
    colocate_groups,
    map_groups,
    sort_groups,
    with_arrays,
)
from txwatch.operators.runs import RUN, UNSPLIT_RUN, SkewSplits, find_skew_splits
from txwatch.operators.window_arrays import MIN_TIME, MAX_TIME
from txwatch.operators.window_tasks import (
    CUTOFF,
    ENTRY,
    FUNCTION,
    FUNCTION_VALUE,
    ROLE,
    ROW,
    RUN_END,
    TIME,
    WindowLayout,
)
from txwatch.workspace import materialize_with_metrics

Span = tuple[Column, Column]

# Identity element of each aggregate, as (integral, double) SQL expressions.
IDENTITY_VALUES = {
    "sum": ("0L", "0D"),
    "max": (f"{-(2**63)}L", "double('-inf')"),
    "min": (f"{2**63 - 1}L", "double('inf')"),
}


def _identity_value(kind: str, field: StructField) -> str:
    return IDENTITY_VALUES[kind][not isinstance(field.dataType, IntegralType)]


def trailing_span(duration: Column | int, time: str = "created_at") -> Span:
    """Return the inclusive bounds of the `duration`-second window that ends at each row's `time`."""
    end = col(time).cast("long")
    return end - duration, end


@dataclass(frozen=True)
class WindowFunctions:
    """Custom aggregates over a window's `measure` values; `number` selects one of `callables` per row, or none."""

    measure: str
    number: Column
    callables: Sequence[Callable[[np.ndarray], float]]


@dataclass(frozen=True)
class WindowSpec:
    """Window aggregates to compute. Each span and measure pair produces a column `<span>_<measure>`.

    A span is a pair of inclusive bounds on `time`, in whole seconds; a null bound makes it empty.
    With `erase_before`, each row first permanently evicts its key's rows older than that cutoff.
    With `top`, a window's rows are ranked by the measures instead, with later measures breaking ties,
    and the top rows' values are returned as `<span>_<measure>_<rank>`, for ranks 1 to `top`.
    With `functions`, the column `function_value` holds each row's custom aggregate over its first span.
    """

    keys: Sequence[str]
    spans: Mapping[str, Span]
    measures: Mapping[str, Measure]
    order: Sequence[str] = ("seq",)
    time: str = "created_at"
    erase_before: Column | None = None
    include_current: bool = True
    top: int | None = None
    functions: WindowFunctions | None = None

    def __post_init__(self):
        if self.erase_before is not None and (self.top or not self.include_current):
            raise ValueError(
                "A window that erases history gives plain totals that include the current row."
            )

    @cached_property
    def _times(self) -> dict[str, tuple[str, Column]]:
        """One working column per distinct bound, keyed by expression text. Most spans end at the row's event time."""
        event_time = col(self.time).cast("long")
        bounds = {f"last {event_time}": (TIME, event_time)}
        for span, (start, end) in self.spans.items():
            bounds.setdefault(
                f"first {start}", (f"_first_{span}", coalesce(start, lit(MAX_TIME)))
            )
            bounds.setdefault(
                f"last {end}", (f"_last_{span}", coalesce(end, lit(MIN_TIME)))
            )
        return bounds

    @cached_property
    def layout(self) -> WindowLayout:
        suffixes = [f"_{rank + 1}" for rank in range(self.top)] if self.top else [""]
        return WindowLayout(
            keys=list(self.keys),
            firsts=[
                self._times[f"first {start}"][0] for start, _ in self.spans.values()
            ],
            lasts=[self._times[f"last {end}"][0] for _, end in self.spans.values()],
            values=[f"_value_{name}" for name in self.measures],
            kinds=[measure.kind for measure in self.measures.values()],
            totals=[
                [f"{span}_{name}{suffix}" for suffix in suffixes for span in self.spans]
                for name in self.measures
            ],
            erasing=self.erase_before is not None,
            include_current=self.include_current,
            top=self.top,
            functions=list(self.functions.callables) if self.functions else [],
            function_input=self.functions
            and list(self.measures).index(self.functions.measure),
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.working_columns(df))

    def working_columns(self, df: DataFrame) -> dict[str, Column]:
        """Return the bounds and measures as non-null 64-bit columns."""
        layout = self.layout
        columns = dict(self._times.values())
        fields = df.select(
            *(measure.value for measure in self.measures.values())
        ).schema
        for name, measure, field in zip(layout.values, self.measures.values(), fields):
            columns[name] = coalesce(
                measure.value, expr(_identity_value(measure.kind, field))
            )
        if layout.erasing:
            columns[CUTOFF] = coalesce(self.erase_before, lit(MIN_TIME))
        if self.functions:
            columns[FUNCTION] = coalesce(self.functions.number, lit(-1)).cast("long")
        return columns

    def total_fields(self, prepared_schema: StructType) -> list[StructField]:
        pairs = zip(self.layout.values, self.layout.totals)
        fields = [
            StructField(name, prepared_schema[value].dataType)
            for value, names in pairs
            for name in names
        ]
        return fields + (
            [StructField(FUNCTION_VALUE, DoubleType())] if self.functions else []
        )

    def present(self, totals_df: DataFrame) -> DataFrame:
        """Replace identity values with null for the min or max of an empty window and for unfilled top-N ranks."""
        layout = self.layout
        schema = totals_df.schema
        columns = {}
        for measure_idx, names in enumerate(layout.totals):
            indicator_idx = 0 if self.top else measure_idx
            if (kind := layout.kinds[indicator_idx]) != "sum":
                for name, indicator in zip(names, layout.totals[indicator_idx]):
                    columns[name] = expr(
                        f"IF(`{indicator}` = {_identity_value(kind, schema[indicator])}, NULL, `{name}`)"
                    )
        return totals_df.withColumns(columns)


def add_window_totals(
    df: DataFrame, spec: WindowSpec, splits: SkewSplits | None = None
) -> DataFrame:
    """Add the aggregates defined by `spec` to every row. All columns are shuffled, so prune them first.

    Skewed keys are detected and summarized in separate passes.
    """
    if splits is None:
        splits = find_skew_splits(df, spec.keys, spec.order)
    if not splits:
        return _score(
            spec.prepare(colocate_groups(df, spec.keys)),
            df,
            spec,
            spec.keys,
            spec.order,
        )

    summaries = summarize_runs(splits.locate(df).filter(col(RUN) != UNSPLIT_RUN), spec)
    return compute_run_totals(
        splits.locate(df), propagate_history(summaries, spec.layout), spec
    )


def add_multi_window_totals(
    df: DataFrame, splits: SkewSplits, *specs: WindowSpec
) -> DataFrame:
    """Like `add_window_totals`, but compute several specs after a single shuffle on the keys of `splits`.

    Each spec's keys must include those keys, and its order must match that of `splits` or be its exact reverse.
    """
    combined_df = runs_df = splits.locate(df).withColumn("_is_row", lit(True))
    working_structs, fields = {}, list(df.schema)
    for spec_idx, spec in enumerate(specs):
        entry_col, history_cols = f"_entry_{spec_idx}", [TIME, *spec.layout.values]
        working_cols = {**spec.working_columns(df), ROLE: when(col("_is_row"), ROW)}
        if splits:
            run_id = (
                col(RUN)
                if list(spec.order) == list(splits.order)
                else splits.most_runs - col(RUN)
            )
            summaries = summarize_runs(
                runs_df.filter(col(RUN) != UNSPLIT_RUN).withColumn(RUN, run_id), spec
            )
            history = propagate_history(summaries, spec.layout)
            entries = history.select(
                *spec.keys, run_id.alias(RUN), struct(*history_cols).alias(entry_col)
            )
            combined_df = combined_df.unionByName(entries, allowMissingColumns=True)
            working_cols |= {
                name: coalesce(col(entry_col)[name], working_cols[name])
                for name in history_cols
            }
            working_cols[ROLE] = working_cols[ROLE].when(
                col(entry_col).isNotNull(), ENTRY
            )
        working_structs[f"_work_{spec_idx}"] = struct(
            *(column.alias(name) for name, column in working_cols.items())
        )
        fields += spec.total_fields(spec.prepare(df).schema)
    steps = [
        (struct_col, spec.layout, list(spec.order))
        for struct_col, spec in zip(working_structs, specs)
    ]

    def score_chunk(chunk: pa.Table, _: np.ndarray) -> pa.Table:
        scored = chunk.filter(chunk["_is_row"])
        for struct_col, layout, order_cols in steps:
            group_keys = [*layout.keys, RUN]
            table = pa.Table.from_struct_array(chunk[struct_col])
            for name in (*group_keys, *order_cols):
                table = table.append_column(name, chunk[name])
            table = with_arrays(table, {"_place": np.arange(table.num_rows)}).filter(
                table[ROLE].is_valid()
            )
            totals = layout.score(
                *sort_groups(table, group_keys, [ROLE, *order_cols])
            ).sort_by("_place")
            for name in totals.column_names[table.num_columns :]:
                scored = scored.append_column(name, totals[name])
        return scored

    run_keys = [*splits.keys, RUN]
    totals_df = map_groups(
        colocate_groups(combined_df, run_keys).withColumns(working_structs),
        run_keys,
        [],
        score_chunk,
        StructType(fields),
    )
    for spec in specs:
        totals_df = spec.present(totals_df)
    return totals_df


def _score(
    prepared_df: DataFrame,
    input_df: DataFrame,
    spec: WindowSpec,
    group_keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    schema = StructType([*input_df.schema, *spec.total_fields(prepared_df.schema)])
    return spec.present(
        map_groups(prepared_df, group_keys, order_cols, spec.layout.score, schema)
    )


def summarize_runs(runs_df: DataFrame, spec: WindowSpec) -> DataFrame:
    """Reduce each run to partial aggregates for later runs and the window boundaries to query in earlier ones."""
    layout, run_keys = spec.layout, [*spec.keys, RUN]
    prepared_df = spec.prepare(colocate_groups(runs_df, run_keys))
    prepared_df = prepared_df.drop(
        *set(runs_df.columns).difference(run_keys, spec.order)
    )
    schema = prepared_df.select(*run_keys, TIME, *layout.values).schema.add(
        ROLE, IntegerType()
    )
    return map_groups(prepared_df, run_keys, spec.order, layout.summarize, schema)


def merge_summaries(summaries: DataFrame, spec: WindowSpec) -> DataFrame:
    """Merge each key's run summaries into a single run 0, with at most a few rows per second."""
    keys = list(spec.keys)
    role = col(ROLE)
    time = col(TIME)
    value_cols = spec.layout.values
    remaining_runs = Window.partitionBy(*keys).orderBy(desc(RUN))
    cutoffs = summaries.filter(role == RUN_END).select(
        *keys, RUN, F.max(time).over(remaining_runs).alias("_horizon")
    )
    entries = (
        summaries.filter(role == ENTRY)
        .join(cutoffs, [*keys, RUN])
        .filter(time >= col("_horizon"))
    )
    if not spec.functions:
        agg_exprs = (
            measure.aggregate(name).alias(name)
            for name, measure in zip(value_cols, spec.measures.values())
        )
        entries = entries.groupBy(*keys, ROLE, TIME).agg(*agg_exprs)

    # Deduplicate boundaries across runs and keep one run end per key; explicitly listed spans must stay paired.
    marker_keys = when(role != RUN_END, time), when(role > RUN_END, col(RUN))
    markers = summaries.filter(role != ENTRY).groupBy(*keys, ROLE, *marker_keys)
    markers = markers.agg(*(F.max(name).alias(name) for name in (TIME, *value_cols)))
    columns = [*keys, ROLE, TIME, *value_cols]
    return (
        entries.select(*columns).union(markers.select(*columns)).withColumn(RUN, lit(0))
    )


def propagate_history(summaries: DataFrame, layout: WindowLayout) -> DataFrame:
    """Return, for each run, the history entries that summarize all earlier runs of its key.

    Each second is independent, so the data is partitioned into time buckets with one task each.
    A run's end marker and listed spans are replicated to every bucket up to its latest boundary,
    and each bucket emits its part of that run's history.
    """
    run_keys = [*layout.keys, RUN]
    bucket = col("_slab")
    summaries, metrics = materialize_with_metrics(
        summaries, "run-summaries", n_rows=count("*")
    )
    bucketed_df = find_skew_splits(
        summaries, layout.keys, [TIME], n_rows=metrics["n_rows"]
    ).locate(summaries, "_slab")
    run_ends = (
        summaries.filter(col(ROLE) >= RUN_END)
        .join(
            bucketed_df.groupBy(*run_keys).agg(F.max(bucket).alias("_slab")), run_keys
        )
        .withColumn("_slab", explode(sequence(least(bucket, lit(0)), bucket)))
    )
    bucket_keys = [*layout.keys, "_slab"]
    partitioned_df = colocate_groups(
        bucketed_df.filter(col(ROLE) < RUN_END).unionByName(run_ends), bucket_keys
    )
    return map_groups(
        partitioned_df, bucket_keys, [RUN], layout.carry, summaries.drop(ROLE).schema
    )


def compute_run_totals(
    runs_df: DataFrame, history: DataFrame, spec: WindowSpec
) -> DataFrame:
    """Compute window aggregates for each run, with its history entries ordered before its rows."""
    run_keys = [*spec.keys, RUN]
    history_cols = [TIME, *spec.layout.values]
    entries = history.select(*run_keys, struct(*history_cols).alias("_entry"))
    prepared_df = spec.prepare(
        colocate_groups(
            runs_df.unionByName(entries, allowMissingColumns=True), run_keys
        )
    )
    # A history entry's other columns are null, so its window is empty and it evicts nothing.
    overrides = {
        name: expr(f"coalesce(_entry.`{name}`, `{name}`)") for name in history_cols
    }
    prepared_df = prepared_df.withColumns(
        {**overrides, ROLE: expr(f"IF(_entry IS NULL, {ROW}, {ENTRY})")}
    ).drop("_entry")
    return _score(prepared_df, runs_df.drop(RUN), spec, run_keys, [ROLE, *spec.order])
