"""Streaming application that consumes raw transaction and rule messages and produces alert messages."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txwatch.functions.aggregates import Aggregate
from txwatch.functions.alerts import ALERT_COLUMNS, ALERT_SCHEMA, alert_message
from txwatch.functions.clock import arrival_epoch_seconds
from txwatch.operators.scoring import evaluate_rules, rule_window
from txwatch.plans.inputs import Inputs
from txwatch.sources.codecs import CODECS
from txwatch.sources.outputs import BatchLog
from txwatch.sources.sinks import AlertTextSink, AlertMessageSink, Sink, fan_out
from txwatch.streaming.feeds import GroupPositions
from txwatch.streaming.intake import (
    Arrivals,
    RuleStore,
    empty_arrivals_with_rules,
    start_intake,
)
from txwatch.streaming.jobs import LiveJob, StreamOptions, start_query_chain
from txwatch.streaming.live_windows import LiveWindows
from txwatch.streaming.progress import HighWaterMark
from txwatch.streaming.replay import NO_RESTART, WITH_RESTART, ReplaySchedule, replay
from txwatch.streaming.scoring import Position, is_visible_from, start_scoring
from txwatch.workspace import resolve_output_folder

PUBLISHED_ALERTS_SCHEMA = f"{ALERT_SCHEMA}, message STRING, alerted_at BIGINT"

Format = Literal["json", "avro"]


@dataclass(frozen=True)
class Formats:
    """Serialization format of each feed, so producers and consumers can migrate independently."""

    transactions: Format = "json"
    rules: Format = "json"
    alerts: Format = "json"

    def decode(
        self, transactions: DataFrame, rules: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return CODECS[self.transactions].decode_transactions(transactions), CODECS[
            self.rules
        ].decode_rules(rules)


def _with_alert_formatting(sink: Sink) -> Sink:
    """Wrap `sink` to receive alerts with a message and a timestamp, taken once per batch so all sinks agree."""

    def publish(scored_df: DataFrame, batch_id: int) -> None:
        now = lit(int(time.time())).cast("long")
        sink(
            scored_df.filter("is_alert").withColumns(
                {"message": alert_message(), "alerted_at": now}
            ),
            batch_id,
        )

    return publish


def start_monitor(
    transactions: DataFrame,
    rules: DataFrame,
    formats: Formats,
    sink: Sink,
    options: StreamOptions,
    aggregates: Mapping[str, Aggregate] | None = None,
    positions: GroupPositions | None = None,
) -> LiveJob:
    """Decode the transaction and rule streams, score each transaction and write the alerts to `sink`.

    Offsets, rules and window state are checkpointed together, so a job restarted with the same options
    resumes where it stopped, with at-least-once alert delivery. With `positions`, the job resumes from
    a consumer group's offsets and saves the offsets it has published up to.
    """
    decoded_dfs = formats.decode(
        positions.unread(transactions) if positions else transactions, rules
    )
    return start_scoring(
        *decoded_dfs,
        _with_alert_formatting(sink),
        options,
        None,
        aggregates,
        positions and positions.save,
    )


def start_unordered_monitor(
    transactions: DataFrame,
    rules: DataFrame,
    formats: Formats,
    sink: Sink,
    options: StreamOptions,
    lateness: int = 10,
    turns: Sequence[Literal["transactions", "rules"]] = (),
) -> LiveJob:
    """Start a variant of `start_monitor` that reads the feeds independently and expires old state.

    The feeds are not synchronized, so a transaction is evaluated only against the rules read so far.
    Timers evict an entry once it is `lateness` seconds past the duration of the rule in effect when they
    fire, even if its user has no further transactions. Only transaction arrival times advance the timers.

    For deterministic backtests, each feed listed in `turns` first reads one micro-batch on its own, in order.
    """
    spark, (transactions, rules) = transactions.sparkSession, formats.decode(
        transactions, rules
    )
    rule_store = RuleStore(spark, options)
    progress = HighWaterMark(spark, options, arrival_epoch_seconds())
    publish = _with_alert_formatting(sink)
    windows = LiveWindows(
        empty_arrivals_with_rules(spark),
        rule_window(erasing=True),
        options,
        expiring=True,
    )

    def submit_batch(arrivals: Arrivals) -> None:
        with_rules_df, (_, event_time) = rule_store.apply_to(
            arrivals.rows, catch_up=False
        ), progress.advance(arrivals)
        retention_df = rule_store.longest_durations(arrivals.last_seq).withColumn(
            "seconds", col("duration") + lateness
        )
        windows.submit(
            with_rules_df, arrivals.batch_id, arrivals.n_rows, event_time, retention_df
        )

    readers = {
        "transactions": partial(start_intake, transactions, submit_batch),
        "rules": partial(rule_store.follow, rules),
    }
    start_windows = partial(
        windows.start,
        lambda totals_df, batch_id: publish(evaluate_rules(totals_df), batch_id),
    )
    if turns:
        with LiveJob(start_windows()) as scoring_job:
            for feed in turns:
                with LiveJob(readers[feed](options.one_batch())) as reader_job:
                    reader_job.settle_first_batch()
            scoring_job.catch_up()
    return LiveJob(
        *start_query_chain(
            *(partial(start_fn, options) for start_fn in readers.values()),
            start_windows,
        )
    )


def _replay_monitor(
    inputs: Inputs,
    output_path: str,
    pace: ReplaySchedule,
    formats: Formats,
    start: Callable[..., LiveJob] = start_monitor,
    only: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Replay the feeds, writing alerts to `messages`, `printed` and `alert_log`, and invalid input to `quarantine`."""
    alert_log = BatchLog(
        inputs.spark, f"{output_path}/alert_log", PUBLISHED_ALERTS_SCHEMA
    )
    sink = fan_out(
        AlertMessageSink(
            inputs.spark, f"{output_path}/messages", CODECS[formats.alerts]
        ).append,
        AlertTextSink(inputs.spark, f"{output_path}/printed").append,
        alert_log.append,
    )
    table_names = f"transaction_{formats.transactions}", f"rule_{formats.rules}"
    replay(
        inputs,
        output_path,
        pace,
        table_names,
        partial(start, formats=formats, sink=sink),
        only,
    )
    return alert_log.read()


def monitor_json_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = WITH_RESTART,
) -> DataFrame:
    """Replay the stored JSON feeds through the monitor and return its alerts."""
    return _replay_monitor(
        Inputs(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        pace,
        Formats(),
    )


def monitor_avro_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = WITH_RESTART,
) -> DataFrame:
    """Replay the stored Avro feeds through the monitor and return its alerts."""
    formats = Formats("avro", "avro", "avro")
    return _replay_monitor(
        Inputs(spark, data_dir), resolve_output_folder(spark, output_dir), pace, formats
    )


def monitor_mixed_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
    transaction_format: Format = "avro",
    rule_format: Format = "json",
    alert_format: Format = "json",
) -> DataFrame:
    """Replay the stored feeds through the monitor, each in its own format, and return its alerts."""
    formats = Formats(transaction_format, rule_format, alert_format)
    return _replay_monitor(
        Inputs(spark, data_dir), resolve_output_folder(spark, output_dir), pace, formats
    ).drop("alerted_at")


def monitor_group_takeover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
    group: str = "scoring",
    taken_over_at: datetime = datetime(2025, 4, 7),
    rules_from: Position = "earliest",
) -> DataFrame:
    """Resume the stored JSON feeds from the committed offsets of `group`, score its backlog and return the alerts.

    The consumer group's new offsets are saved in `positions`.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    positions = GroupPositions(spark, output_path, group)
    positions.take_over(
        inputs.table("transaction_json"), inputs.table("offset_commits"), taken_over_at
    )
    start = partial(start_monitor, positions=positions)
    filters = {"rule_json": is_visible_from(rules_from, taken_over_at)}
    return _replay_monitor(inputs, output_path, pace, Formats(), start, filters).select(
        *ALERT_COLUMNS
    )


def monitor_unordered_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Replay the stored JSON feeds through `start_unordered_monitor` and return its alerts.

    Each feed is read independently in `batches` micro-batches. The rule feed stalls after its first batch
    while half of the transactions are scored, and is then read to the end.
    """
    turns = ["rules", *["transactions"] * (batches // 2), *["rules"] * (batches - 1)]
    start = partial(start_unordered_monitor, turns=turns)
    return _replay_monitor(
        Inputs(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        ReplaySchedule(batches),
        Formats(),
        start,
    )
