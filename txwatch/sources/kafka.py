"""Kafka source and sink. This module requires Spark's `spark-sql-kafka-0-10` package."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    row_number,
    shiftleft,
    shiftright,
    struct,
    unix_millis,
    when,
)

from txwatch.schemas import ALERT_SCHEMA
from txwatch.sources.codecs import Codec
from txwatch.sources.sinks import Sink

# 'earliest', 'latest', or a mapping of every partition to its starting offset (None means latest).
StartPosition = str | Mapping[int, int | None]

# Sequence number ranges within each millisecond. Rules sort before transactions.
RULE_NUMBERS = range(1 << 16)
TRANSACTION_NUMBERS = range(1 << 16, 1 << 21)
SEQUENCE_BITS = 21


def parse_start(text: str) -> StartPosition:
    """Read 'earliest', 'latest' or per-partition positions such as '0=120,1=latest'."""
    if text in ("earliest", "latest"):
        return text
    positions = (position.split("=") for position in text.split(","))
    return {
        int(partition): None if offset == "latest" else int(offset)
        for partition, offset in positions
    }


def as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the layout of the stored message tables.

    Kafka does not guarantee ordering across partitions or topics, so `seq` is a struct of (timestamp,
    partition, offset). Topics should use the broker's log-append time.
    """
    return records.select(
        struct("timestamp", "partition", "offset").alias("seq"),
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )


def assign_sequence_numbers(
    messages: DataFrame, seq_range: range, earlier: DataFrame | None = None
) -> DataFrame:
    """Convert a Kafka batch's `seq` struct to an order-preserving integer that is comparable across topics.

    The high bits hold the timestamp in milliseconds. The low bits hold the next value in `seq_range`,
    continuing from the highest `seq` that `earlier` has for that millisecond.
    """
    timestamped_df = messages.withColumns(
        {"_instant": unix_millis("seq.timestamp"), "_taken": lit(0)}
    )
    if earlier is not None:
        by_millis = earlier.groupBy(shiftright("seq", SEQUENCE_BITS).alias("_instant"))
        used_counts = by_millis.agg(
            (F.max("seq") % (1 << SEQUENCE_BITS) - seq_range.start + 1).alias("_taken")
        )
        timestamped_df = (
            timestamped_df.drop("_taken")
            .join(used_counts, "_instant", "left")
            .fillna(0, "_taken")
        )
    rank = row_number().over(Window.partitionBy("_instant").orderBy("seq")) + col(
        "_taken"
    )
    index = when(rank <= len(seq_range), rank - 1).otherwise(
        raise_error("Too many messages in one millisecond")
    )
    seq = shiftleft("_instant", SEQUENCE_BITS) + seq_range.start + index
    return timestamped_df.withColumn("seq", seq).select(*messages.columns)


def as_records(alerts: DataFrame, codec: Codec) -> DataFrame:
    """Serialize alerts as Kafka records with no key."""
    return alerts.select(codec.encode(ALERT_SCHEMA).alias("value"))


@dataclass(frozen=True)
class Broker:
    """Connection settings for a Kafka cluster and the application's topics.

    Starting offsets apply only to a new checkpoint; after that the job resumes from the checkpoint.
    Each micro-batch reads the whole backlog, since a rate limit would cut each partition at a different timestamp.
    """

    servers: str
    transaction_topic: str = "fraud.transaction"
    rule_topic: str = "fraud.rule"
    alert_topic: str = "fraud.result"

    def source_options(self, topic: str, start: StartPosition) -> dict[str, str]:
        if not isinstance(start, str):
            start = json.dumps(
                {
                    topic: {
                        partition: -1 if offset is None else offset
                        for partition, offset in start.items()
                    }
                }
            )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": start,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.alert_topic,
            "kafka.acks": "all",
        }

    def transactions(
        self, spark: SparkSession, start: StartPosition = "latest"
    ) -> DataFrame:
        return self._read(spark, self.transaction_topic, start)

    def rules(
        self, spark: SparkSession, start: StartPosition = "earliest"
    ) -> DataFrame:
        return self._read(spark, self.rule_topic, start)

    def _read(self, spark: SparkSession, topic: str, start: StartPosition) -> DataFrame:
        return as_messages(
            spark.readStream.format("kafka")
            .options(**self.source_options(topic, start))
            .load()
        )

    def alert_sink(self, codec: Codec) -> Sink:
        """Return a sink with at-least-once delivery: a retried batch is published again."""

        def publish(alerts: DataFrame, batch_id: int) -> None:
            as_records(alerts, codec).write.format("kafka").options(
                **self.sink_options()
            ).save()

        return publish
