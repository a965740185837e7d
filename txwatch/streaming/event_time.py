"""Streaming jobs that process transactions by event time rather than arrival time."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit

from txwatch.functions.clock import HOUR, arrival_epoch_seconds
from txwatch.operators.scoring import evaluate_rules, rule_window
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS
from txwatch.sources.outputs import RETAINED_BATCHES, BatchLog
from txwatch.sources.sinks import Sink
from txwatch.streaming.intake import (
    ARRIVALS_SCHEMA,
    Arrivals,
    RuleStore,
    empty_arrivals_with_rules,
    start_intake,
)
from txwatch.streaming.jobs import LiveJob, StreamOptions, start_query_chain, wait_for
from txwatch.streaming.live_windows import LiveWindows
from txwatch.streaming.progress import HighWaterMark
from txwatch.streaming.replay import NO_RESTART, ReplaySchedule, replay
from txwatch.streaming.scoring import TYPED_FEEDS, open_alert_log, alerts_only
from txwatch.workspace import cached, run_concurrently, resolve_output_folder

LATE_ROWS_SCHEMA = f"{ARRIVALS_SCHEMA}, progress BIGINT"


def start_late_routing(
    transactions: DataFrame,
    on_time: Sink,
    late: Sink,
    options: StreamOptions,
    lateness: int = 10,
) -> LiveJob:
    """Route rows created over `lateness` seconds before the high-water mark to `late`, and the rest to `on_time`.

    A row cannot advance the high-water mark past its own arrival time, so a fast clock cannot make other rows late.
    """
    spark = transactions.sparkSession
    high_water_mark = HighWaterMark(
        spark, options, least("created_at", arrival_epoch_seconds())
    )
    is_late = coalesce(col("created_at") < col("progress") - lateness, lit(False))

    def route_batch(arrivals: Arrivals) -> None:
        progress_df = high_water_mark.mark(
            arrivals, high_water_mark.advance(arrivals)[0]
        )
        with cached(progress_df):
            run_concurrently(
                spark,
                lambda: on_time(progress_df.filter(~is_late), arrivals.batch_id),
                lambda: late(progress_df.filter(is_late), arrivals.batch_id),
            )

    return LiveJob(start_intake(transactions, route_batch, options))


def stream_late_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
    lateness: int = 10,
) -> DataFrame:
    """Split the transaction stream into the `on_time` and `late` tables, and return the late rows."""
    output_path = resolve_output_folder(spark, output_dir)
    on_time_log = BatchLog(spark, f"{output_path}/on_time", ARRIVALS_SCHEMA)
    late_log = BatchLog(spark, f"{output_path}/late", LATE_ROWS_SCHEMA)
    start_job = partial(
        start_late_routing,
        on_time=on_time_log.append,
        late=late_log.append,
        lateness=lateness,
    )
    replay(Inputs(spark, data_dir), output_path, pace, ["card_transactions"], start_job)
    seconds_behind = (col("progress") - col("created_at")).alias("seconds_behind")
    return late_log.read().select(
        "seq", *CARD_KEYS, "created_at", "progress", seconds_behind
    )


class EventTimeScoring(LiveJob):
    """Scores transactions in event-time order, buffering each for `wait` seconds to allow for out-of-order data.

    The high-water mark is the latest transaction arrival time; rules do not advance it. Transactions created
    more than `wait` seconds before it go to `dropped`. `finish` flushes and scores any that are still buffered.

    Rows dated after the current hour are written once, and read back only when that hour is reached.
    """

    def __init__(
        self,
        transactions: DataFrame,
        rules: DataFrame,
        sink: Sink,
        dropped: Sink,
        options: StreamOptions,
        wait: int = 10,
    ):
        spark = transactions.sparkSession
        self._dropped, self._wait = dropped, wait
        self._book = RuleStore(spark, options)
        self._progress = HighWaterMark(spark, options, arrival_epoch_seconds())
        template_df = empty_arrivals_with_rules(spark)
        self._held = BatchLog(
            spark, f"{options.checkpoint}/held", template_df.schema, RETAINED_BATCHES
        )
        self._parked = BatchLog(
            spark, f"{options.checkpoint}/parked", template_df.schema
        )
        self._windows = LiveWindows(
            template_df,
            replace(rule_window(erasing=True), order=["created_at", "seq"]),
            options,
        )
        queries = start_query_chain(
            lambda: start_intake(transactions, self._take, options),
            lambda: self._book.follow(rules, options.eager()),
            lambda: self._windows.start(
                lambda aggregated_df, batch_id: sink(
                    evaluate_rules(aggregated_df), batch_id
                )
            ),
        )
        super().__init__(*queries)

    def _take(self, arrivals: Arrivals) -> None:
        # Micro-batches use even step IDs, reserving the odd ID after each for `finish`.
        step_id = 2 * arrivals.batch_id
        prev_time, current_time = self._progress.advance(arrivals)
        progress_df = self._progress.mark(arrivals, prev_time).withColumn(
            "progress", greatest("progress", arrival_epoch_seconds())
        )
        is_late = col("created_at") < col("progress") - self._wait
        is_ready = col("created_at") <= current_time - self._wait
        is_deferred = col("created_at") > _end_of_hour(current_time)
        with cached(progress_df, n_far=count_if(is_deferred)) as metrics:
            buffered_df, enriched_df = self._held.read_previous(
                step_id
            ), self._book.apply_to(progress_df.filter(~is_late))
            if prev_time is not None and _end_of_hour(prev_time) < _end_of_hour(
                current_time
            ):
                buffered_df = buffered_df.unionByName(
                    self._still_parked(prev_time).filter(~is_deferred)
                )
            if metrics["n_far"]:
                self._parked.append(
                    enriched_df.filter(is_deferred).hint("rebalance"), step_id
                )
            pending_df = enriched_df.filter(~is_deferred).unionByName(buffered_df)
            run_concurrently(
                progress_df.sparkSession,
                lambda: self._windows.submit(
                    pending_df.filter(is_ready),
                    step_id,
                    arrivals.n_rows + buffered_df.count(),
                ),
                lambda: self._held.append(
                    pending_df.filter(~is_ready).hint("rebalance"), step_id
                ),
                lambda: self._dropped(progress_df.filter(is_late), arrivals.batch_id),
            )

    def _still_parked(self, progress: int) -> DataFrame:
        steps_since_flush = takewhile(
            lambda step_id: step_id % 2 == 0, reversed(self._parked.batches())
        )
        return self._parked.read(list(steps_since_flush)).filter(
            col("created_at") > _end_of_hour(progress)
        )

    def finish(self) -> None:
        wait_for(self.queries[0])
        for step_id in self._held.batches()[-1:]:
            if step_id % 2 == 0:
                buffered_df = self._held.read([step_id]).unionByName(
                    self._still_parked(self._progress.reached())
                )
                self._windows.submit(buffered_df, step_id + 1)
                for log in (self._parked, self._held):
                    log.append(log.read([]), step_id + 1)
        self.catch_up()


def _end_of_hour(epoch_seconds: int) -> int:
    return (epoch_seconds // HOUR + 1) * HOUR


def stream_event_time_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
    wait: int = 10,
) -> DataFrame:
    """Score the typed feeds in event-time order, writing alerts to `alert_log` and late rows to `late`."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    alert_log = open_alert_log(spark, output_path)
    late_log = BatchLog(spark, f"{output_path}/late", LATE_ROWS_SCHEMA)
    start_job = partial(
        EventTimeScoring,
        sink=alerts_only(alert_log.append),
        dropped=late_log.append,
        wait=wait,
    )
    replay(inputs, output_path, pace, TYPED_FEEDS, start_job)
    return alert_log.read()
