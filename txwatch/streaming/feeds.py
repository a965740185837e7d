"""Jobs on raw, undecoded broker messages: archiving, and resuming from a consumer group's committed offsets."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    max_by,
    shiftright,
    when,
)

from txwatch.functions.clock import arrival_epoch_seconds, timestamp_literal, utc_day
from txwatch.operators.lookup import join_lookup
from txwatch.sources.outputs import BatchLog, KeyedTable
from txwatch.sources.tables import read_table, stream_table
from txwatch.streaming.jobs import StreamOptions, checkpointed_writer
from txwatch.workspace import Folder, resolve_output_folder

RAW_FEEDS = ("transaction_json", "rule_json", "transaction_avro", "rule_avro")
POSITIONS_SCHEMA = (
    "partition_id BIGINT, start_offset BIGINT, from_commit BOOLEAN, n_consumed BIGINT, "
    "first_seq BIGINT, last_seq BIGINT, end_offset BIGINT"
)


def _drain_to_files(
    stream: DataFrame, output_path: str, name: str, *partition_cols: str
) -> DataFrame:
    """Append all available data to the table `name`, exactly once across runs, and return that table."""
    spark = stream.sparkSession
    table_dir = Folder(stream.sparkSession, f"{output_path}/{name}").create()
    writer = checkpointed_writer(
        stream, StreamOptions(f"{output_path}/checkpoint"), name
    ).trigger(availableNow=True)
    writer.start(
        table_dir.path, "parquet", partitionBy=list(partition_cols) or None
    ).awaitTermination()
    return spark.read.schema(stream.schema).parquet(table_dir.path)


def stream_archive_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all raw feeds into `archive`, partitioned by feed and date, and report offset gaps per broker partition."""
    feeds = (
        stream_table(spark, data_dir, feed).withColumn("feed", lit(feed))
        for feed in RAW_FEEDS
    )
    messages = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )
    dated_df = messages.withColumn("arrival_date", utc_day(arrival_epoch_seconds()))
    return find_offset_gaps(
        _drain_to_files(
            dated_df,
            resolve_output_folder(spark, output_dir),
            "archive",
            "feed",
            "arrival_date",
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Compute sizes and missing offsets per feed and partition, without sorting any partition.

    Offsets are aggregated into two 64-bit bitmaps per block: one of the offsets and one of the offsets plus one.
    A run of consecutive offsets starts wherever a bit is set in the first bitmap but not in the second.
    """
    group_keys = ["feed", "partition_id"]
    offset = col("msg_offset")
    payload_size = coalesce(length("payload"), lit(0))
    is_unshifted = col("shift") == 0
    bit = expr("shiftleft(1L, CAST((msg_offset + shift) & 63 AS INT))")
    blocks = (
        messages.select(
            *group_keys,
            offset,
            payload_size.alias("size"),
            explode(lit([0, 1])).alias("shift"),
        )
        .groupBy(*group_keys, shiftright(offset + col("shift"), 6))
        .agg(
            count_if(is_unshifted).alias("n_messages"),
            count_if(is_unshifted & (col("size") == 0)).alias("n_empty"),
            F.sum(when(is_unshifted, col("size"))).alias("payload_bytes"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            bit_or(when(is_unshifted, bit).otherwise(0)).alias("present"),
            bit_or(when(is_unshifted, 0).otherwise(bit)).alias("preceded"),
        )
    )
    run_starts = col("present").bitwiseAND(bitwise_not("preceded"))
    return blocks.groupBy(*group_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_messages", "n_empty", "payload_bytes")
        ),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum(bit_count(run_starts)) - 1).alias("n_gaps"),
        (
            F.max("last_offset")
            - F.min("first_offset")
            + 1
            - F.sum(bit_count("present"))
        ).alias("n_missing"),
    )


def get_committed_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Return the `next_offset` last committed by `group` for each partition, even if that commit was a rewind."""
    group_commits = commits.filter(
        (col("consumer_group") == group) & col("next_offset").isNotNull()
    )
    return group_commits.groupBy("partition_id").agg(
        max_by("next_offset", "commit_id").alias("next_offset")
    )


def resolve_start_offsets(
    messages: DataFrame, commits: DataFrame, group: str, how: str
) -> DataFrame:
    """Return each partition's `start_offset`: the offset committed by `group`, or else its end offset in `messages`."""
    end_offsets = messages.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("end")
    )
    return end_offsets.join(
        get_committed_offsets(commits, group), "partition_id", how
    ).select(
        "partition_id",
        coalesce("next_offset", "end").alias("start_offset"),
        col("next_offset").isNotNull().alias("from_commit"),
    )


class GroupPositions:
    """Tracks offsets for a job resuming from a consumer group: initial ones in `starts`, current ones in `positions`."""

    def __init__(self, spark: SparkSession, folder: str, group: str):
        def get_max_offsets(df: DataFrame) -> DataFrame:
            return df.groupBy("consumer_group", "partition_id").agg(
                F.max("next_offset").alias("next_offset")
            )

        self._group = group
        schema = "consumer_group STRING, partition_id BIGINT, next_offset BIGINT"
        self._starts = BatchLog(
            spark, f"{folder}/starts", "partition_id BIGINT, start_offset BIGINT"
        )
        self.saved = KeyedTable(spark, f"{folder}/positions", schema, get_max_offsets)

    def take_over(
        self, messages: DataFrame, commits: DataFrame, as_of: datetime
    ) -> None:
        """Persist start offsets on the first run only. A partition with no commit uses its end offset at `as_of`."""
        prior_messages = messages.filter(col("arrived_at") < timestamp_literal(as_of))
        self._starts.append(
            resolve_start_offsets(prior_messages, commits, self._group, "full"), 0
        )

    def unread(self, messages: DataFrame) -> DataFrame:
        joined_df = join_lookup(messages, self._starts.read(), ["partition_id"], "left")
        return joined_df.filter(
            "start_offset IS NULL OR msg_offset >= start_offset"
        ).drop("start_offset")

    def save(self, processed_df: DataFrame, batch_id: int) -> None:
        offset_cols = {
            "consumer_group": lit(self._group),
            "next_offset": col("msg_offset") + 1,
        }
        self.saved.upsert(processed_df.withColumns(offset_cols), batch_id)


def resume_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = "scoring",
) -> DataFrame:
    """Consume the JSON transaction feed from `group`'s committed offsets, or from the end of partitions without one.

    Messages are appended to `consumed`. Each run returns per-partition totals and appends them
    to `positions`. Later runs resume from there, so no message is consumed twice.
    """
    output_path = resolve_output_folder(spark, output_dir)
    positions_log = BatchLog(spark, f"{output_path}/positions", POSITIONS_SCHEMA)
    stored_messages, commits = (
        read_table(spark, data_dir, name)
        for name in ("transaction_json", "offset_commits")
    )
    start_offsets = resolve_start_offsets(stored_messages, commits, group, "left")
    null_long = lit(None).cast("long")
    initial_totals = {
        "n_consumed": lit(0).cast("long"),
        "first_seq": null_long,
        "last_seq": null_long,
    }
    positions_log.append(
        start_offsets.withColumns(
            {**initial_totals, "end_offset": col("start_offset")}
        ),
        0,
    )

    last_run_id = positions_log.batches()[-1]
    saved_offsets = positions_log.read([last_run_id])
    messages = stream_table(spark, data_dir, "transaction_json")
    unread_df = join_lookup(
        messages,
        saved_offsets.select("partition_id", "end_offset"),
        ["partition_id"],
        "left",
    )
    unread_df = unread_df.filter(
        col("end_offset").isNull() | (col("msg_offset") >= col("end_offset"))
    )
    totals = (
        _drain_to_files(unread_df.drop("end_offset"), output_path, "consumed")
        .groupBy("partition_id")
        .agg(
            count("*").alias("n_consumed"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("msg_offset").alias("least"),
            F.max("msg_offset").alias("greatest"),
        )
    )
    report = saved_offsets.select("partition_id", "start_offset", "from_commit").join(
        totals, "partition_id", "full"
    )
    report = report.fillna({"from_commit": False, "n_consumed": 0}).withColumns(
        {
            "start_offset": coalesce("start_offset", "least"),
            "end_offset": coalesce(col("greatest") + 1, "start_offset"),
        }
    )
    positions_log.append(report, last_run_id + 1)
    return positions_log.read([last_run_id + 1])
