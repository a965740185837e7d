"""Streaming scoring of typed feeds. Every transaction is scored on arrival, and late data is never dropped."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from txwatch.functions.aggregates import Aggregate, distinct_amounts, median_amount
from txwatch.functions.alerts import ALERT_SCHEMA
from txwatch.functions.clock import timestamp_literal
from txwatch.operators.scoring import custom_window, evaluate_custom_rules
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS
from txwatch.sources.outputs import BatchLog, KeyedTable
from txwatch.sources.sinks import Sink, fan_out
from txwatch.streaming.intake import (
    Arrivals,
    RuleStore,
    empty_arrivals_with_rules,
    start_intake,
)
from txwatch.streaming.jobs import LiveJob, StreamOptions, start_query_chain
from txwatch.streaming.live_windows import LiveWindows
from txwatch.streaming.replay import NO_RESTART, WITH_RESTART, ReplaySchedule, replay
from txwatch.streaming.window_state import SEED_BATCH
from txwatch.workspace import resolve_output_folder

Position = Literal["earliest", "latest"]

TYPED_FEEDS = ("card_transactions", "rule_updates")
STATUS_SCHEMA = (
    "user_id BIGINT, card_type STRING, n_scored BIGINT, n_alerts BIGINT, "
    "last_seq BIGINT, last_value DOUBLE, in_violation BOOLEAN"
)


def scoring_windows(
    spark: SparkSession, options: StreamOptions, custom: Mapping[str, Aggregate]
) -> LiveWindows:
    return LiveWindows(
        empty_arrivals_with_rules(spark), custom_window(custom, erasing=True), options
    )


def start_scoring(
    transactions: DataFrame,
    rules: DataFrame,
    sink: Sink,
    options: StreamOptions,
    earlier: tuple[DataFrame, DataFrame] | None = None,
    aggregates: Mapping[str, Aggregate] | None = None,
    when_published: Sink | None = None,
) -> LiveJob:
    """Score each transaction that has a matching rule and write it to `sink` with `agg_value` and `is_alert`.

    `earlier` holds the valid historical transactions and rules that predate the streams. A new job
    bootstraps its state from them in bulk without emitting alerts. Rules may also reference custom
    `aggregates`, which must not change for a given checkpoint. If the transactions are messages,
    `when_published` receives their partitions and offsets after their scores are written to `sink`.
    """
    spark = transactions.sparkSession
    custom = {
        rule_type: aggregate.without_ranks()
        for rule_type, aggregate in (aggregates or {}).items()
    }
    rule_store = RuleStore(spark, options)
    windows = scoring_windows(spark, options, custom)
    if earlier:
        rule_store.record(earlier[1], SEED_BATCH)
        windows.seed(rule_store.apply_to(earlier[0]))

    def score_batch(arrivals: Arrivals) -> None:
        windows.submit(
            rule_store.apply_to(arrivals.rows), arrivals.batch_id, arrivals.n_rows
        )

    def acknowledge_batch(messages: DataFrame, batch_id: int) -> None:
        windows.catch_up()
        when_published(messages, batch_id)

    queries = start_query_chain(
        lambda: start_intake(
            transactions,
            score_batch,
            options,
            when_handled=when_published and acknowledge_batch,
        ),
        lambda: rule_store.follow(rules, options.eager()),
        lambda: windows.start(
            lambda totals_df, batch_id: sink(
                evaluate_custom_rules(totals_df, custom), batch_id
            )
        ),
    )
    return LiveJob(*queries)


def alerts_only(sink: Sink) -> Sink:
    return lambda scored_df, batch_id: sink(scored_df.filter("is_alert"), batch_id)


def open_alert_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/alert_log", ALERT_SCHEMA)


def is_visible_from(position: Position, started_at: datetime) -> Column:
    """Return a predicate for the rows visible to a job that starts reading a feed at `position`."""
    return {
        "earliest": lit(True),
        "latest": col("arrived_at") >= timestamp_literal(started_at),
    }[position]


def stream_alerts_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = WITH_RESTART,
) -> DataFrame:
    """Score the typed feeds, restarting from the checkpoint midway, and return the `alert_log`."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    alert_log = open_alert_log(spark, output)
    replay(
        inputs,
        output,
        pace,
        TYPED_FEEDS,
        partial(start_scoring, sink=alerts_only(alert_log.append)),
    )
    return alert_log.read()


def stream_custom_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = WITH_RESTART,
    aggregates: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Score the typed feeds with additional custom `aggregates`, by default MEDIAN and a COUNT of distinct amounts."""
    if aggregates is None:
        aggregates = {"MEDIAN": median_amount(), "COUNT": distinct_amounts()}
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    alert_log = open_alert_log(spark, output)
    start_job = partial(
        start_scoring, sink=alerts_only(alert_log.append), aggregates=aggregates
    )
    replay(inputs, output, pace, TYPED_FEEDS, start_job)
    return alert_log.read()


def stream_alerts_cold_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
    started_at: datetime = datetime(2025, 3, 17),
    transactions_from: Position = "latest",
    rules_from: Position = "latest",
) -> DataFrame:
    """Return the alerts of a job first started at `started_at`, with a separate starting position per feed.

    Starting from 'latest' skips a feed's earlier rows, so a card type is not scored until its next rule update.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    filters = {
        feed: is_visible_from(position, started_at)
        for feed, position in zip(TYPED_FEEDS, (transactions_from, rules_from))
    }
    alert_log = open_alert_log(spark, output)
    replay(
        inputs,
        output,
        pace,
        TYPED_FEEDS,
        partial(start_scoring, sink=alerts_only(alert_log.append)),
        filters,
    )
    return alert_log.read()


def find_first_seq_since(transactions: DataFrame, since: datetime) -> int | None:
    """Return the minimum `seq` among transactions that arrived at or after `since`."""
    return (
        transactions.filter(col("arrived_at") >= timestamp_literal(since))
        .agg(F.min("seq"))
        .first()[0]
    )


def stream_alerts_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
    live_from: datetime = datetime(2025, 4, 7),
) -> DataFrame:
    """Bootstrap rules and history, then stream from `live_from`, alerting as if the job had always been running."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    alert_log = open_alert_log(spark, output)
    if (
        first_live_seq := find_first_seq_since(inputs.deliveries, live_from)
    ) is not None:
        is_live = col("seq") >= first_live_seq
        history = (inputs.transactions.filter(~is_live), inputs.rules.filter(~is_live))
        start_job = partial(
            start_scoring, sink=alerts_only(alert_log.append), earlier=history
        )
        replay(
            inputs,
            output,
            pace,
            TYPED_FEEDS,
            start_job,
            dict.fromkeys(TYPED_FEEDS, is_live),
        )
    return alert_log.read()


def open_status_table(spark: SparkSession, output: str) -> KeyedTable:
    def merge_status(df: DataFrame) -> DataFrame:
        return df.groupBy(*CARD_KEYS).agg(
            F.sum("n_scored").alias("n_scored"),
            F.sum("n_alerts").alias("n_alerts"),
            F.max("last_seq").alias("last_seq"),
            max_by("last_value", "last_seq").alias("last_value"),
            max_by("in_violation", "last_seq").alias("in_violation"),
        )

    return KeyedTable(spark, f"{output}/status", STATUS_SCHEMA, merge_status)


def status_updates(status: KeyedTable) -> Sink:
    def upsert(scored_df: DataFrame, batch_id: int) -> None:
        counts_df = scored_df.withColumns(
            {"n_scored": lit(1), "n_alerts": col("is_alert").cast("int")}
        )
        renames = {
            "seq": "last_seq",
            "agg_value": "last_value",
            "is_alert": "in_violation",
        }
        status.upsert(counts_df.withColumnsRenamed(renames), batch_id)

    return upsert


def stream_alert_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
) -> DataFrame:
    """Write the `alert_log` and a `status` row per user and card type from a single scoring run.

    Both sinks are idempotent per batch, so they become consistent again after a failure between the two writes.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    status = open_status_table(spark, output)
    combined_sink = fan_out(
        alerts_only(open_alert_log(spark, output).append), status_updates(status)
    )
    replay(
        inputs, output, pace, TYPED_FEEDS, partial(start_scoring, sink=combined_sink)
    )
    return status.read()


def stream_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
) -> DataFrame:
    """Score the typed feeds, then return the checkpointed window state per card and second."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    alert_sink = alerts_only(open_alert_log(spark, output).append)
    options = replay(
        inputs, output, pace, TYPED_FEEDS, partial(start_scoring, sink=alert_sink)
    )
    state_df = scoring_windows(spark, options, {}).read_state()
    return state_df.withColumnsRenamed(
        {"count": "n_entries", "sum": "total_amount", "max": "max_amount"}
    )
