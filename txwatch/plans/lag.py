"""Historical consumer lag on the transaction feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from txwatch.functions.clock import HOUR, period_index
from txwatch.functions.measures import max_of, min_of, sum_of
from txwatch.operators.running import asof_join, running_totals
from txwatch.operators.window_arrays import MAX_TIME
from txwatch.operators.windows import WindowSpec, add_window_totals
from txwatch.sources.tables import read_table
from txwatch.workspace import materialize

CONSUMER_KEYS = ("consumer_group", "partition_id")


def _hour_end(timestamp_col: str) -> Column:
    return ((period_index(unix_seconds(timestamp_col), HOUR) + 1) * HOUR).alias(
        "hour_end"
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog per consumer group and partition at the end of each hour the partition received a message.

    The backlog counts received messages at or above the group's last committed offset, so offset gaps do not
    inflate it. Messages are pre-aggregated by hour and by range between consecutive committed offsets. A single
    window over those counts then covers all groups and hours, avoiding a range join.
    """
    messages = read_table(spark, data_dir, "transaction_json").select(
        "partition_id",
        "msg_offset",
        _hour_end("arrived_at"),
        unix_seconds("arrived_at").alias("arrived"),
    )
    positions = materialize(
        _get_committed_positions(
            read_table(spark, data_dir, "offset_commits"), messages
        ),
        "positions",
    )
    range_starts = positions.select(
        "partition_id", col("committed_offset").alias("msg_offset"), "stretch"
    ).dropna()
    counts = (
        asof_join(messages, range_starts.distinct(), ["partition_id"], "msg_offset")
        .groupBy(
            "partition_id", "hour_end", coalesce("stretch", lit(0)).alias("stretch")
        )
        .agg(count("*").alias("n"), F.min("arrived").alias("arrived"))
    )
    is_query = col("consumer_group").isNotNull()
    backlog_spec = WindowSpec(
        keys=["partition_id"],
        spans={
            "backlog": (when(is_query, col("stretch").cast("long")), lit(MAX_TIME - 1))
        },
        measures={"n": sum_of("n"), "since": min_of("arrived")},
        order=["hour_end", "asks"],
        time="stretch",
    )
    combined = materialize(
        counts.unionByName(positions, allowMissingColumns=True).withColumn(
            "asks", is_query
        ),
        "backlog",
    )
    return (
        add_window_totals(combined, backlog_spec)
        .filter("asks")
        .select(
            *CONSUMER_KEYS,
            "hour_end",
            "committed_offset",
            col("backlog_n").alias("n_behind"),
            (col("hour_end") - col("backlog_since")).alias("oldest_wait_seconds"),
        )
    )


def _get_committed_positions(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the `committed_offset` per group, partition and hour, with its rank in the partition as `stretch`."""
    latest_commit = F.max(struct("commit_id", "next_offset")).alias("commit")
    hourly = (
        commits.dropna(subset="next_offset")
        .groupBy(*CONSUMER_KEYS, _hour_end("committed_at"))
        .agg(latest_commit)
    )
    query_rows = (
        messages.select("partition_id", "hour_end")
        .distinct()
        .crossJoin(hourly.select(CONSUMER_KEYS[0]).distinct())
    )
    combined = hourly.unionByName(query_rows, allowMissingColumns=True).withColumn(
        "asks", isnull("commit")
    )
    filled = running_totals(
        combined,
        CONSUMER_KEYS,
        ["hour_end", "asks"],
        through={"last": max_of("commit")},
    ).filter("asks")
    offset = col("last.next_offset")
    offset_rank = when(
        offset.isNotNull(),
        dense_rank().over(Window.partitionBy("partition_id").orderBy(offset)),
    )
    return filled.select(
        *CONSUMER_KEYS,
        "hour_end",
        offset.alias("committed_offset"),
        offset_rank.otherwise(0).alias("stretch"),
    )
