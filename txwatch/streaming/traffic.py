"""Streaming views of the input feeds: current rules, hourly volume, heavy hitters, duplicates and fraud reviews."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)

from txwatch.functions.clock import HOUR, WEEK, arrival_epoch_seconds, period_index
from txwatch.operators.lookup import Lookup
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS
from txwatch.settings import ROWS_PER_RUN
from txwatch.sources.outputs import RETAINED_BATCHES, BatchLog, KeyedTable, latest_by
from txwatch.sources.sinks import Sink
from txwatch.sources.tables import filter_valid_transactions
from txwatch.streaming.intake import RULE_FEED, Arrivals, start_intake
from txwatch.streaming.jobs import LiveJob, StreamOptions, start_stateful_query
from txwatch.streaming.replay import NO_RESTART, ReplaySchedule, replay
from txwatch.workspace import run_concurrently, resolve_output_folder

CURRENT_RULES_SCHEMA = "card_type STRING, seq BIGINT, type STRING, amount FLOAT, duration INT, n_updates BIGINT"
DELIVERIES_SCHEMA = "id BIGINT, seq BIGINT, user_id BIGINT, receiver BIGINT, amount FLOAT, created_at BIGINT, card_type STRING"
HOURLY_VOLUME_SCHEMA = (
    "hour_start BIGINT, card_type STRING, n_transactions BIGINT, total_amount DOUBLE, max_amount DOUBLE, "
    "n_late BIGINT, max_delay BIGINT"
)
COUNTERS_SCHEMA = "side STRING, account BIGINT, estimated_count BIGINT"
MATCHES_SCHEMA = "seq BIGINT, review_id BIGINT, id BIGINT, user_id BIGINT, card_type STRING, is_fraud BOOLEAN, wait_seconds BIGINT"

LATE_AFTER_SECONDS = 10
MICROSECONDS_PER_SECOND = 1_000_000

# The join stores every transaction in state. Disable row count tracking to avoid a RocksDB lookup per write.
JOIN_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def stream_current_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
) -> DataFrame:
    """Keep the table `current_rules` up to date from the rule stream. An invalid update changes nothing."""
    output = resolve_output_folder(spark, output_dir)

    def merge_rules(df: DataFrame) -> DataFrame:
        agg_exprs = latest_by("seq", "seq", "type", "amount", "duration"), F.sum(
            "n_updates"
        ).alias("n_updates")
        return (
            df.groupBy("card_type")
            .agg(*agg_exprs)
            .select("card_type", "latest.*", "n_updates")
        )

    def upsert(updates: Arrivals) -> None:
        table.upsert(updates.rows.withColumn("n_updates", lit(1)), updates.batch_id)

    def start_job(rules: DataFrame, options: StreamOptions) -> LiveJob:
        return LiveJob(start_intake(rules, upsert, options, RULE_FEED))

    table = KeyedTable(
        spark, f"{output}/current_rules", CURRENT_RULES_SCHEMA, merge_rules
    )
    replay(Inputs(spark, data_dir), output, pace, ["rule_updates"], start_job)
    return table.read()


def start_deduplicating(
    transactions: DataFrame, firsts: Sink, repeats: Sink, options: StreamOptions
) -> LiveJob:
    """Write each id's first delivery to `firsts` and its duplicates to `repeats`, however late they arrive.

    `dropDuplicates` would keep an arbitrary row within a batch and discard the rest. Instead, the state tracks
    the minimum `seq` per id, and its updates are unioned with the batch's rows to identify the first deliveries.
    """
    valid_df = filter_valid_transactions(transactions)
    min_seq_df = valid_df.groupBy("id").agg(F.min("seq").alias("first_seq")).drop("id")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = batch_df.filter(col("first_seq").isNull())
        first_seq_df = batch_df.select(col("first_seq").alias("seq")).dropna()
        run_concurrently(
            batch_df.sparkSession,
            lambda: firsts(
                deliveries_df.join(first_seq_df, "seq", "left_semi"), batch_id
            ),
            lambda: repeats(
                deliveries_df.join(first_seq_df, "seq", "left_anti"), batch_id
            ),
        )

    combined_df = valid_df.unionByName(min_seq_df, allowMissingColumns=True)
    return LiveJob(
        start_stateful_query(combined_df, route_batch, options, "seen_ids", "update")
    )


def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
) -> DataFrame:
    """Write deduplicated payments to the `payments` table and their duplicates to `repeats`."""
    output = resolve_output_folder(spark, output_dir)
    payments, duplicates = (
        BatchLog(spark, f"{output}/{name}", DELIVERIES_SCHEMA)
        for name in ("payments", "repeats")
    )
    start_job = partial(
        start_deduplicating, firsts=payments.append, repeats=duplicates.append
    )
    replay(Inputs(spark, data_dir), output, pace, ["card_transactions"], start_job)
    return payments.read()


def hourly_volume(transactions: DataFrame) -> DataFrame:
    """Aggregate volume and lateness by event-time hour. There is no watermark, so any past hour may be updated."""
    delay = arrival_epoch_seconds() - col("created_at")
    return (
        filter_valid_transactions(transactions)
        .groupBy(
            (period_index(col("created_at"), HOUR) * HOUR).alias("hour_start"),
            "card_type",
        )
        .agg(
            F.count("*").alias("n_transactions"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").cast("double").alias("max_amount"),
            count_if(delay > LATE_AFTER_SECONDS).alias("n_late"),
            F.max(delay).alias("max_delay"),
        )
    )


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
) -> DataFrame:
    """Maintain the `hourly_volume` table by upserting the hours changed by each batch."""
    output = resolve_output_folder(spark, output_dir)

    def get_latest_totals(df: DataFrame) -> DataFrame:
        latest_record = latest_by("n_transactions", *df.columns)
        return (
            df.groupBy("hour_start", "card_type").agg(latest_record).select("latest.*")
        )

    def start_job(transactions: DataFrame, options: StreamOptions) -> LiveJob:
        return LiveJob(
            start_stateful_query(
                hourly_volume(transactions), table.upsert, options, "hours", "update"
            )
        )

    table = KeyedTable(
        spark, f"{output}/hourly_volume", HOURLY_VOLUME_SCHEMA, get_latest_totals
    )
    replay(Inputs(spark, data_dir), output, pace, ["card_transactions"], start_job)
    return table.read()


def merge_counters(
    counters: DataFrame, transactions: DataFrame, capacity: int
) -> DataFrame:
    """Merge transactions into a Misra-Gries summary per side. The 'all' side holds the exact row count.

    Subtracting the count at rank `capacity` leaves fewer than `capacity` counters. Each undercounts by
    at most the total divided by `capacity`, regardless of how the rows were batched.
    """
    count = col("estimated_count")
    side_window = Window.partitionBy("side")

    def get_top_accounts(side: str, account: Column) -> DataFrame:
        counts_df = counters.filter(col("side") == side).union(
            transactions.select(lit(side), account, lit(1))
        )
        totals_df = counts_df.groupBy("side", "account").agg(
            F.sum(count).alias("estimated_count")
        )
        return totals_df.orderBy(count.desc(), "account").limit(capacity)

    account_by_side = {
        "payer": col("user_id"),
        "receiver": col("receiver"),
        "all": lit(0),
    }
    decrement = when(
        F.count("*").over(side_window) == capacity, F.min(count).over(side_window)
    ).otherwise(0)
    return (
        reduce(
            lambda left, right: left.union(right),
            map(get_top_accounts, account_by_side, account_by_side.values()),
        )
        .withColumn("estimated_count", count - decrement)
        .filter(count > 0)
    )


def stream_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
    one_in: int = 200,
    capacity: int = 1000,
) -> DataFrame:
    """Return the payers and receivers that account for roughly 1 / `one_in` or more of all transactions.

    State is limited to `capacity` counters per side. An account is included if the upper bound on its
    true count reaches that share, so there are no false negatives.
    """
    output = resolve_output_folder(spark, output_dir)
    summaries = BatchLog(spark, f"{output}/counters", COUNTERS_SCHEMA, RETAINED_BATCHES)

    def update_counters(arrivals: Arrivals) -> None:
        merged_df = merge_counters(
            summaries.read_previous(arrivals.batch_id), arrivals.rows, capacity
        )
        summaries.append(merged_df, arrivals.batch_id)

    def start_job(transactions: DataFrame, options: StreamOptions) -> LiveJob:
        return LiveJob(start_intake(transactions, update_counters, options))

    replay(Inputs(spark, data_dir), output, pace, ["card_transactions"], start_job)

    counters = summaries.read(summaries.batches()[-1:])
    is_total = col("side") == "all"
    n_total = counters.filter(is_total).agg(F.sum("estimated_count")).first()[0] or 0
    heavy_hitters_df = counters.filter(
        ~is_total & (col("estimated_count") + n_total // capacity >= n_total / one_in)
    )
    return heavy_hitters_df.withColumn("n_total", lit(n_total).cast("long"))


def match_reviews(
    transactions: DataFrame,
    reviews: DataFrame,
    within_seconds: int = WEEK,
    busy_ids: DataFrame | None = None,
) -> DataFrame:
    """Join each review to every delivery of its payment that arrived in the preceding `within_seconds`.

    This stream-stream join has no watermark, so late and out-of-order rows still match, but its state grows
    with both streams. To reduce skew, the deliveries of each `id` in `busy_ids` are salted across `n_salts`
    join keys. That table must not change for a given checkpoint.
    """

    def add_salt_count(df: DataFrame) -> DataFrame:
        if busy_ids is None:
            return df.withColumn("n_salts", lit(1))
        return Lookup.measure(busy_ids).join_to(df, ["id"], "left").fillna(1, "n_salts")

    deliveries_df = add_salt_count(
        filter_valid_transactions(transactions).select(
            "seq", "id", *CARD_KEYS, "arrived_at"
        )
    )
    deliveries_df = deliveries_df.withColumn("salt", pmod(F.hash("seq"), "n_salts"))
    valid_reviews_df = reviews.dropna(
        subset=["transaction_id", "is_fraud"]
    ).dropDuplicates(["review_id"])
    salted_reviews_df = add_salt_count(
        valid_reviews_df.withColumnRenamed("transaction_id", "id")
    )
    salted_reviews_df = salted_reviews_df.withColumn(
        "salt", explode(sequence(lit(0), col("n_salts") - 1))
    )
    wait_micros = unix_micros("reviewed_at") - unix_micros("arrived_at")
    return (
        deliveries_df.join(salted_reviews_df, ["id", "salt"])
        .filter(wait_micros.between(0, within_seconds * MICROSECONDS_PER_SECOND))
        .select(
            "seq",
            "review_id",
            "id",
            *CARD_KEYS,
            "is_fraud",
            period_index(wait_micros, MICROSECONDS_PER_SECOND).alias("wait_seconds"),
        )
    )


def stream_review_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: ReplaySchedule = NO_RESTART,
) -> DataFrame:
    """Join the fraud review and transaction streams, and append the matches to `labelled`."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    labelled = BatchLog(spark, f"{output}/labelled", MATCHES_SCHEMA)
    hot_keys = BatchLog(
        spark, f"{output}/checkpoint/busy_ids", "id BIGINT, n_salts INT"
    )
    n_salts = ceil(F.count("*") / ROWS_PER_RUN.of(spark)).cast("int").alias("n_salts")
    hot_keys.append(
        inputs.transactions.groupBy("id").agg(n_salts).filter("n_salts > 1"), 0
    )

    def start_job(
        transactions: DataFrame, reviews: DataFrame, options: StreamOptions
    ) -> LiveJob:
        matches_df = match_reviews(transactions, reviews, busy_ids=hot_keys.read())
        join_options = replace(options, settings=JOIN_STATE_STORE_CONF)
        return LiveJob(
            start_stateful_query(matches_df, labelled.append, join_options, "matching")
        )

    replay(inputs, output, pace, ["card_transactions", "fraud_reviews"], start_job)
    return labelled.read()
