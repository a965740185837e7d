"""Trailing window aggregates over a stream, matching `add_window_totals` regardless of batch boundaries.

History is kept in Spark's state store as one aggregate per key and second, so state size scales with window
duration rather than row volume; only a spec with functions stores every row. Spark has no broadcast
state, and a query cannot sample its own input, so an upstream query prepares the rows and passes them
on through a file-based queue.

The upstream query splits each hot key in a batch into runs. Only their merged summary, a few rows per
second, goes to the stateful processor, which emits the key's history from before the batch. That history is
propagated across the runs and the rows are then scored as in a batch job, so key skew cannot overload a task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import NumericType, StructField, StructType

from txwatch.functions.measures import max_of
from txwatch.operators.lookup import join_lookup
from txwatch.operators.running import running_totals
from txwatch.operators.runs import NEVER_BUSY, RUN, UNSPLIT_RUN, find_skew_splits
from txwatch.operators.window_arrays import MIN_TIME
from txwatch.operators.window_tasks import CUTOFF, ROLE, ROW, RUN_END, TIME
from txwatch.operators.windows import (
    WindowSpec,
    propagate_history,
    merge_summaries,
    summarize_runs,
    compute_run_totals,
)
from txwatch.settings import ROWS_PER_RUN
from txwatch.sources.outputs import RETAINED_BATCHES, BatchLog
from txwatch.sources.sinks import Sink
from txwatch.streaming.jobs import StreamOptions, start_query, wait_for
from txwatch.streaming.paged_map import read_map_state, read_paged_map
from txwatch.streaming.parcels import PACKING_SETTINGS, pack_rows
from txwatch.streaming.window_state import (
    BUCKET_STARTS,
    BUCKET_STATE,
    KEY_STATE,
    RETENTION,
    SEED_BATCH,
    WindowProcessor,
    plain_name,
)
from txwatch.workspace import Folder, cached

CLOCK = "clock"


class LiveWindows:
    """Stateful window query of a streaming job. Call `start`, then `submit` each upstream micro-batch.

    `template_df` provides the schema of the submitted rows: string and numeric columns, with no nulls in
    integer columns whose values are too large for a double. If `expiring` is set, each batch must include an
    event time and retention periods, which timers use to evict old history even for idle keys.
    """

    def __init__(
        self,
        template_df: DataFrame,
        spec: WindowSpec,
        options: StreamOptions,
        expiring: bool = False,
    ):
        self._spark = template_df.sparkSession
        self._spec = spec
        self._options = options
        self._columns = template_df.columns
        self._expiring = expiring
        self._query: StreamingQuery | None = None
        with_run_df = template_df.withColumn(RUN, lit(UNSPLIT_RUN))
        queue_df = self._stamped(self._to_score(with_run_df), 0)
        self._queue = BatchLog(
            self._spark,
            f"{options.checkpoint}/queue",
            queue_df.schema,
            RETAINED_BATCHES,
        )
        self._busy_rows = BatchLog(
            self._spark,
            f"{options.checkpoint}/busy_rows",
            with_run_df.schema,
            RETAINED_BATCHES,
        )
        summary_schema = queue_df.select(
            *spec.keys, RUN, TIME, *spec.layout.values, ROLE
        ).schema
        self._summaries = BatchLog(
            self._spark,
            f"{options.checkpoint}/run_summaries",
            summary_schema,
            RETAINED_BATCHES,
        )

    def _to_score(self, with_run_df: DataFrame) -> DataFrame:
        return self._spec.prepare(with_run_df).withColumn(ROLE, lit(ROW))

    def _stamped(self, df: DataFrame, event_time: int | None) -> DataFrame:
        """Add the event-time column if state expires, clamped to stay above the initial watermark (the epoch)."""
        return (
            df.withColumn(CLOCK, timestamp_seconds(lit(max(event_time, 1))))
            if self._expiring
            else df
        )

    def _padded(self, df: DataFrame) -> DataFrame:
        """Align `df` to the queue schema. Missing numerics are 0, as nulls make pandas cast integers to floats."""

        def default_column(field: StructField) -> Column:
            return (
                lit(0 if isinstance(field.dataType, NumericType) else None)
                .cast(field.dataType)
                .alias(field.name)
            )

        existing_cols = set(df.columns)
        columns = (
            field.name if field.name in existing_cols else default_column(field)
            for field in self._queue.schema
        )
        return df.select(*columns)

    def seed(self, earlier: DataFrame) -> None:
        """Seed the state with the `earlier` rows without scoring them. Call before the first start."""
        if self._queue.batches():
            return
        spec, layout = self._spec, self._spec.layout
        history_df = spec.prepare(earlier)
        if layout.erasing:
            history_df = running_totals(
                history_df, spec.keys, spec.order, onward={"_horizon": max_of(CUTOFF)}
            )
            history_df = history_df.where(col(TIME) >= col("_horizon"))
        aggs = (
            measure.aggregate(name).alias(name)
            for name, measure in zip(layout.values, spec.measures.values())
        )
        entries_df = history_df.select(*spec.keys, TIME, *layout.values)
        entries_df = (
            entries_df
            if spec.functions
            else entries_df.groupBy(*spec.keys, TIME).agg(*aggs)
        )
        self._queue.append(self._padded(entries_df), SEED_BATCH)

    def submit(
        self,
        batch_df: DataFrame,
        batch_id: int,
        max_rows: int | None = None,
        event_time: int | None = None,
        retention_df: DataFrame | None = None,
    ) -> None:
        """Enqueue a batch whose rows follow all earlier ones. `max_rows` bounds its row count, if known.

        `retention_df` gives, per value of the last key column, the `seconds` of history to keep before `event_time`.
        A batch is published only after the previous one has been scored, so the stateful query never
        reads a backlog in which an unsplit key has become hot.
        """
        spec = self._spec
        is_split = col(RUN) != UNSPLIT_RUN
        if max_rows is None or max_rows > NEVER_BUSY * ROWS_PER_RUN.of(self._spark):
            row_weight = spec.layout.edges_per_row
            if batch_id not in self._queue and (
                splits := find_skew_splits(batch_df, spec.keys, spec.order, row_weight)
            ):
                self._busy_rows.append(
                    splits.locate(batch_df).where(is_split), batch_id
                )

        queue_df = self._to_score(batch_df.withColumn(RUN, lit(UNSPLIT_RUN)))
        if batch_id in self._busy_rows:
            # A retry may sample different hot keys, so the persisted rows are the source of truth.
            self._summaries.append(
                summarize_runs(self._busy_rows.read([batch_id]), spec), batch_id
            )
            summaries_df = self._summaries.read([batch_id])
            unsplit_df = join_lookup(
                queue_df,
                summaries_df.select(*spec.keys).distinct(),
                spec.keys,
                "left_anti",
            )
            queue_df = self._padded(unsplit_df).unionByName(
                self._padded(merge_summaries(summaries_df, spec))
            )
        if retention_df is not None:
            ttl_df = retention_df.select(
                spec.keys[-1], col("seconds").alias(TIME), lit(RETENTION).alias(ROLE)
            )
            queue_df = self._padded(queue_df).unionByName(self._padded(ttl_df))
        self._queue.append(
            self._stamped(queue_df, event_time),
            batch_id,
            before_publishing=self.catch_up,
        )

    def catch_up(self) -> None:
        """Block until all submitted rows have reached the sink."""
        wait_for(self._query)

    def start(self, sink: Sink) -> StreamingQuery:
        """Start the query that writes submitted rows and their window totals to `sink`."""
        spec, role = self._spec, col(ROLE)
        output_cols = [
            *self._columns,
            *(field.name for field in spec.total_fields(self._queue.schema)),
        ]
        skewed_batch_ids = collect_set(when(role == RUN_END, col("batch")))

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df, with_runs=skewed_batch_ids) as metrics:
                totals_df = spec.present(
                    batch_df.where(role == ROW).select(*output_cols)
                )
                if metrics["with_runs"]:
                    totals_df = totals_df.unionByName(
                        self._total_busy(
                            batch_df.where(role != ROW), metrics["with_runs"]
                        )
                    )
                sink(totals_df, batch_id)

        options = self._options.eager()
        if options.parcels:
            options = replace(
                options, settings={**PACKING_SETTINGS, **options.settings}
            )
        self._query = start_query(self._answers(), write_batch, options, "windows")
        return self._query

    def _total_busy(self, history_df: DataFrame, batch_ids: list[int]) -> DataFrame:
        """Compute window totals for hot keys, treating `history_df` as an initial run that evicts nothing."""
        time_col = when(col(ROLE) == RUN_END, MIN_TIME).otherwise(col(TIME))
        summaries_df = self._summaries.read(batch_ids)
        initial_run_df = history_df.withColumns({RUN: lit(-1), TIME: time_col}).select(
            *summaries_df.columns
        )
        propagated_df = propagate_history(
            summaries_df.union(initial_run_df), self._spec.layout
        )
        return compute_run_totals(
            self._busy_rows.read(batch_ids), propagated_df, self._spec
        )

    def _answers(self) -> DataFrame:
        spec, queue_df = self._spec, self._queue.stream()
        input_schema = queue_df.drop(CLOCK).schema
        base_cols = (*self._columns, "batch", RUN, ROLE, TIME, *spec.layout.values)
        output_schema = StructType(
            [input_schema[name] for name in base_cols] + spec.total_fields(input_schema)
        ).toNullable()

        n_shards = self._options.fixed_shards(self._spark)
        shard = pmod(xxhash64(*spec.keys), lit(n_shards))
        time_cols = [CLOCK] if self._expiring else []
        if self._expiring:
            all_shards = sequence(lit(0), lit(n_shards - 1))
            shard = explode(
                when(col(ROLE) == RETENTION, all_shards).otherwise(array(shard))
            )
        aliased_cols = (
            col(name).alias(plain_name(name)) for name in input_schema.names
        )
        sharded_df = queue_df.select(shard.alias("shard"), *aliased_cols, *time_cols)
        if self._options.parcels:
            sharded_df = pack_rows(sharded_df, ["shard", *time_cols])
        # Submitted event times never decrease, so this watermark drives timers without dropping rows.
        grouped = (
            sharded_df.withWatermark(CLOCK, "1 second") if time_cols else sharded_df
        ).groupBy("shard")
        processor = WindowProcessor(
            spec.layout, spec.order, input_schema, output_schema, self._options.parcels
        )
        return grouped.transformWithStateInPandas(
            processor, output_schema, "Append", "EventTime" if time_cols else "None"
        )

    def read_state(self) -> DataFrame:
        """Read each key's per-second measures from the checkpoint, whether or not the job is running."""
        spec = self._spec
        entry_cols = [TIME, *self._spec.layout.values]
        history_df = self._queue.read([]).select(*spec.keys, *entry_cols)
        checkpoint = f"{self._options.checkpoint}/windows"
        if Folder(self._spark, f"{checkpoint}/commits").names():
            exprs = *spec.keys, inline(arrays_zip(*entry_cols))
            key_state_df = read_paged_map(
                self._spark, checkpoint, KEY_STATE, list(spec.keys)
            ).select(*exprs, BUCKET_STARTS)
            unbucketed_df = key_state_df.where(
                ~array_contains(BUCKET_STARTS, col(TIME))
            ).drop(BUCKET_STARTS)
            history_df = unbucketed_df.unionByName(
                read_map_state(self._spark, checkpoint, BUCKET_STATE).select(*exprs)
            )
        return history_df.toDF(*spec.keys, spec.time, *spec.measures)
