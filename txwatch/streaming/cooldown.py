"""Rate-limit notifications per card and count the suppressed alerts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import StructType

from txwatch.functions.clock import HOUR
from txwatch.functions.measures import max_of
from txwatch.operators.running import running_totals
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS
from txwatch.sources.outputs import RETAINED_BATCHES, BatchLog
from txwatch.sources.sinks import Sink
from txwatch.streaming.jobs import (
    LiveJob,
    StreamOptions,
    start_stateful_query,
    wait_for,
)
from txwatch.streaming.paged_map import PagedMap
from txwatch.streaming.replay import NO_RESTART, ReplaySchedule, replay
from txwatch.streaming.scoring import TYPED_FEEDS, start_scoring
from txwatch.workspace import resolve_output_folder

BURSTS_SCHEMA = (
    "seq BIGINT, user_id BIGINT, card_type STRING, created_at BIGINT, n_alerts BIGINT"
)
NOTIFICATIONS_SCHEMA = "seq BIGINT, user_id BIGINT, card_type STRING, created_at BIGINT, n_suppressed BIGINT"
COOLDOWN_STATE_SCHEMA = "sent_at BIGINT, n_withheld BIGINT"


def collapse_alert_bursts(alerts: DataFrame) -> DataFrame:
    """Pre-aggregate alerts, merging each one that can never be sent into the preceding candidate.

    An alert can only be sent if it was created later than all previous alerts for its card, so an
    alert storm is reduced to at most one row per card per second before the stateful operator.
    """
    running_max_df = running_totals(
        alerts, CARD_KEYS, ["seq"], through={"newest": max_of("created_at")}
    )
    grouped = running_max_df.groupBy(*CARD_KEYS, col("newest").alias("created_at"))
    return grouped.agg(F.min("seq").alias("seq"), count("*").alias("n_alerts"))


class CooldownProcessor(StatefulProcessor):
    """Selects the bursts that trigger a notification, processing a whole shard of cards per call."""

    def __init__(self, cooldown: int):
        self._cooldown = cooldown
        self._value = StructType.fromDDL(COOLDOWN_STATE_SCHEMA)
        self._key = StructType(
            [StructType.fromDDL(BURSTS_SCHEMA)[name] for name in CARD_KEYS]
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = PagedMap(handle, "cooldowns", self._key, self._value)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        card_index: dict[tuple, int] = {}

        def encode_card_keys(pdf: pd.DataFrame) -> pd.DataFrame:
            codes = [
                card_index.setdefault(card, len(card_index))
                for card in zip(*(pdf[name].tolist() for name in CARD_KEYS))
            ]
            return pdf[["batch", "seq", "created_at", "n_alerts"]].assign(card=codes)

        bursts = pd.concat(map(encode_card_keys, rows)).sort_values(["batch", "seq"])
        cards = list(card_index)
        notifications = []
        self._state.open(len(cards))
        states = [self._state.getValue(card) or (None, 0) for card in cards]
        for _, seq, created_at, n_alerts, card in bursts.itertuples(
            index=False, name=None
        ):
            sent_at, n_suppressed = states[card]
            if sent_at is None or created_at >= sent_at + self._cooldown:
                notifications.append((seq, *cards[card], created_at, n_suppressed))
                states[card] = created_at, n_alerts - 1
            else:
                states[card] = sent_at, n_suppressed + n_alerts
        for card, state in zip(cards, states):
            self._state.updateValue(card, state)
        self._state.flush()
        if notifications:
            yield pd.DataFrame(
                notifications, columns=["seq", *CARD_KEYS, "created_at", "n_suppressed"]
            )


def start_notifying(
    transactions: DataFrame,
    rules: DataFrame,
    sink: Sink,
    options: StreamOptions,
    cooldown: int = HOUR,
) -> LiveJob:
    """Start scoring, sending `sink` only alerts created at least `cooldown` seconds after the card's last sent alert.

    Every card that has alerted retains two state values, since its next notification reports all suppressed alerts.
    """
    spark = transactions.sparkSession
    queue = BatchLog(
        spark, f"{options.checkpoint}/bursts", BURSTS_SCHEMA, RETAINED_BATCHES
    )

    sharded_df = queue.stream().withColumn(
        "shard", pmod(xxhash64(*CARD_KEYS), lit(options.fixed_shards(spark)))
    )
    notifications = sharded_df.groupBy("shard").transformWithStateInPandas(
        CooldownProcessor(cooldown), NOTIFICATIONS_SCHEMA, "Append", "None"
    )
    cooldown_query = start_stateful_query(
        notifications, sink, options.eager(), "cooldowns"
    )

    def enqueue(scored_df: DataFrame, batch_id: int) -> None:
        queue.append(
            collapse_alert_bursts(scored_df.where("is_alert")),
            batch_id,
            before_publishing=lambda: wait_for(cooldown_query),
        )

    try:
        return LiveJob(
            *start_scoring(transactions, rules, enqueue, options).queries,
            cooldown_query,
        )
    except BaseException:
        cooldown_query.stop()
        raise


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
    cooldown: int = HOUR,
) -> DataFrame:
    """Stream and score the typed feeds, writing at most one alert per card per `cooldown` to `notifications`."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    notification_log = BatchLog(
        spark, f"{output_path}/notifications", NOTIFICATIONS_SCHEMA
    )
    replay(
        inputs,
        output_path,
        pace,
        TYPED_FEEDS,
        partial(start_notifying, sink=notification_log.append, cooldown=cooldown),
    )
    return notification_log.read()
