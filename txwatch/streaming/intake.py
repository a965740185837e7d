"""Ingestion queries for streaming jobs: read a feed, quarantine invalid records and pass valid ones downstream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txwatch.functions.validity import is_valid
from txwatch.operators.rules import RuleVersions, select_rule_terms, rule_version_window
from txwatch.operators.scoring import SCORING_COLUMNS
from txwatch.schemas import RULE_SCHEMA, TABLE_SCHEMAS, TRANSACTION_SCHEMA
from txwatch.sources.codecs import BAD_VALUE, JSON, OK
from txwatch.sources.kafka import (
    RULE_NUMBERS,
    TRANSACTION_NUMBERS,
    assign_sequence_numbers,
)
from txwatch.sources.outputs import BatchLog
from txwatch.sources.sinks import Sink
from txwatch.streaming.jobs import StreamOptions, start_query, wait_for
from txwatch.workspace import cached, run_concurrently, create_small_dataframe

# Rejected messages keep their original payload; rejected typed rows are serialized as JSON.
QUARANTINE_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP, status STRING, payload BINARY"
ARRIVALS_SCHEMA = (
    "seq BIGINT, id BIGINT, user_id BIGINT, receiver BIGINT, amount FLOAT, created_at BIGINT, "
    "card_type STRING, arrived_at TIMESTAMP"
)


@dataclass(frozen=True)
class Feed:
    name: str
    record: StructType
    columns: str
    numbers: range


TRANSACTION_FEED = Feed(
    "transactions", TRANSACTION_SCHEMA, ARRIVALS_SCHEMA, TRANSACTION_NUMBERS
)
RULE_FEED = Feed("rules", RULE_SCHEMA, TABLE_SCHEMAS["rule_updates"], RULE_NUMBERS)


@dataclass(frozen=True)
class Arrivals:
    """The valid rows of one micro-batch, cached so they can be read multiple times."""

    rows: DataFrame
    n_rows: int
    last_seq: int
    batch_id: int


def empty_arrivals(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame of incoming transactions, used to derive downstream schemas."""
    return create_small_dataframe(spark, [], ARRIVALS_SCHEMA)


def empty_arrivals_with_rules(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the output schema of `RuleStore.apply_to`."""
    rule_terms = select_rule_terms(create_small_dataframe(spark, [], RULE_FEED.columns))
    return (
        empty_arrivals(spark)
        .join(rule_terms, ["card_type", "seq"])
        .select(*SCORING_COLUMNS)
    )


def start_intake(
    stream: DataFrame,
    handle: Callable[[Arrivals], None],
    options: StreamOptions,
    feed: Feed = TRANSACTION_FEED,
    logged: BatchLog | None = None,
    when_handled: Sink | None = None,
) -> StreamingQuery:
    """Call `handle` with each micro-batch's valid rows, if any. `stream` holds typed rows or decoded messages.

    Kafka messages are assigned sequence numbers here, continuing from any that `handle` has written to `logged`.
    Afterwards, `when_handled` receives the partition and offset of every message in the batch.
    """
    spark = stream.sparkSession
    is_accepted = col("status") == OK
    if "status" not in stream.columns:
        status = when(is_valid(feed.record), OK).otherwise(BAD_VALUE)
        stream = stream.withColumns(
            {"status": status, "payload": JSON.encode(feed.record)}
        )
    schema = StructType.fromDDL(feed.columns)
    typed_cols = (
        col(field.name).cast(field.dataType) for field in schema if field.name != "seq"
    )
    offset_cols = ("partition_id", "msg_offset") if when_handled else ()
    validated_df = stream.select(
        "seq",
        *typed_cols,
        *offset_cols,
        "status",
        when(~is_accepted, col("payload")).alias("payload"),
    )
    is_from_kafka = isinstance(stream.schema["seq"].dataType, StructType)
    quarantine = options.quarantine and BatchLog(
        spark, f"{options.quarantine}/{feed.name}", QUARANTINE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_from_kafka:
            batch_df = assign_sequence_numbers(
                batch_df, feed.numbers, logged and logged.read()
            )
        batch_df = batch_df.withColumn("seq", col("seq").cast("long"))

        def process_valid_rows() -> None:
            if metrics["n_valid"]:
                valid_df = batch_df.filter(is_accepted).select(*schema.names)
                handle(
                    Arrivals(
                        valid_df, metrics["n_valid"], metrics["last_seq"], batch_id
                    )
                )

        def quarantine_invalid_rows() -> None:
            if quarantine and metrics["n_valid"] < metrics["n_rows"]:
                quarantine.append(batch_df.filter(~is_accepted), batch_id)

        with cached(
            batch_df, n_valid=count_if(is_accepted), last_seq=F.max("seq")
        ) as metrics:
            run_concurrently(
                batch_df.sparkSession, process_valid_rows, quarantine_invalid_rows
            )
            if when_handled:
                when_handled(batch_df.select(*offset_cols), batch_id)

    return start_query(validated_df, process_batch, options, feed.name)


class RuleStore:
    """Stores every accepted rule in a log under the checkpoint directory, updated by a dedicated query.

    The log is joined to each transaction micro-batch by `seq`. An update therefore applies to all users at
    once, one that is read early takes effect only at its `seq`, and an idle rule feed never blocks processing.
    """

    def __init__(self, spark: SparkSession, options: StreamOptions):
        self._log = BatchLog(
            spark, f"{options.checkpoint}/rule_book", RULE_FEED.columns
        )
        self._query: StreamingQuery | None = None
        self._n_recorded, self._loaded = 0, (-1, None)

    def _versions(self) -> RuleVersions:
        if self._loaded[0] != self._n_recorded:
            self._loaded = self._n_recorded, RuleVersions(
                select_rule_terms(self._log.read())
            )
        return self._loaded[1]

    def record(self, valid_rules: DataFrame, batch_id: int) -> None:
        self._log.append(valid_rules, batch_id)
        self._n_recorded += 1

    def follow(self, rules: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start the query that appends the `rules` stream to the log."""

        def record_updates(updates: Arrivals) -> None:
            self.record(updates.rows, updates.batch_id)

        self._query = start_intake(rules, record_updates, options, RULE_FEED, self._log)
        return self._query

    def longest_durations(self, seq: int) -> DataFrame:
        """Return each card type's maximum `duration` across the rule active at `seq` and any later versions."""
        versions = self._log.read().withColumn(
            "until", lead("seq").over(rule_version_window())
        )
        unexpired_versions = versions.filter(
            col("until").isNull() | (col("until") > seq)
        )
        return unexpired_versions.groupBy("card_type").agg(
            F.max("duration").cast("long").alias("duration")
        )

    def apply_to(self, transactions: DataFrame, catch_up: bool = True) -> DataFrame:
        """Join transactions to their active rule for scoring, dropping those without one.

        With `catch_up`, first wait for every rule that was published before the transactions were read.
        """
        if catch_up and self._query:
            wait_for(self._query)
        return self._versions().join_to(transactions).select(*SCORING_COLUMNS)
