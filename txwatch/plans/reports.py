"""Reports for operations staff and analysts: alert summaries, episodes and supporting evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from txwatch.functions.clock import HOUR, created_date, period_index
from txwatch.functions.measures import max_of, min_of
from txwatch.operators.scoring import evaluate_rules, rule_window
from txwatch.operators.windows import WindowSpec, add_multi_window_totals, trailing_span
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS
from txwatch.workspace import materialize


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction volume, alerts and alert rate by card type and UTC creation date."""
    is_alert = col("is_alert")
    return (
        Inputs(spark, data_dir)
        .scored()
        .groupBy(created_date().alias("created_day"), "card_type")
        .agg(
            count("*").alias("n_scored"),
            count_if(is_alert).alias("n_alerts"),
            count_distinct(when(is_alert, col("user_id"))).alias("n_alerted_users"),
            F.sum(when(is_alert, col("amount")).otherwise(0.0)).alias("alerted_amount"),
        )
        .withColumn("alert_rate", col("n_alerts") / col("n_scored"))
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, gap_seconds: int = HOUR
) -> DataFrame:
    """Sessionize each card's alerts into episodes, starting a new one after a gap of more than `gap_seconds`.

    Alerts are pre-aggregated into periods too short to contain such a gap. The number of rows sorted per
    card therefore scales with the time range covered, not with alert volume.
    """
    aggregations = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_alerts").alias("n_alerts"),
        F.min("first_seq").alias("first_seq"),
        F.sum("alerted_amount").alias("alerted_amount"),
    )
    alerts = (
        Inputs(spark, data_dir)
        .alerts()
        .select(
            *CARD_KEYS,
            period_index(col("created_at"), gap_seconds + 1).alias("period"),
            col("created_at").alias("started_at"),
            col("created_at").alias("ended_at"),
            lit(1).alias("n_alerts"),
            col("seq").alias("first_seq"),
            col("amount").alias("alerted_amount"),
        )
    )
    card_window = Window.partitionBy(*CARD_KEYS).orderBy("period")
    return (
        alerts.groupBy(*CARD_KEYS, "period")
        .agg(*aggregations)
        .withColumn(
            "after_pause",
            col("started_at") - lag("ended_at").over(card_window) > gap_seconds,
        )
        .withColumn("episode", count_if("after_pause").over(card_window))
        .groupBy(*CARD_KEYS, "episode")
        .agg(*aggregations)
        .drop("episode")
    )


def alert_evidence(
    spark: SparkSession, data_dir: str, n_payments: int = 3
) -> DataFrame:
    """Return the `n_payments` largest payments in each alert's window, breaking ties by earliest arrival."""
    inputs = Inputs(spark, data_dir)
    with_rules = inputs.ruled("receiver")
    rank_measures = {
        "amount": max_of("amount"),
        "seq": min_of("seq"),
        "receiver": min_of("receiver"),
    }
    top_n_spec = WindowSpec(
        CARD_KEYS,
        {"top": trailing_span(col("duration"))},
        rank_measures,
        top=n_payments,
    )
    evidence = (
        struct(
            lit(rank).alias("evidence_rank"),
            col(f"top_seq_{rank}").alias("evidence_seq"),
            col(f"top_receiver_{rank}").alias("receiver"),
            col(f"top_amount_{rank}").cast("float").alias("amount"),
        )
        for rank in range(1, n_payments + 1)
    )
    return (
        evaluate_rules(
            add_multi_window_totals(
                with_rules, inputs.card_cuts, rule_window(), top_n_spec
            )
        )
        .filter("is_alert")
        .select(col("seq").alias("alert_seq"), inline(array(*evidence)), "window_count")
        .filter(col("evidence_rank") <= col("window_count"))
    )


def top_alerted_users(
    spark: SparkSession, data_dir: str, n_users: int = 10
) -> DataFrame:
    """Return the top `n_users` users by alert count for each card type, with their share of its alerts."""
    per_user = (
        Inputs(spark, data_dir)
        .alerts()
        .groupBy(*CARD_KEYS)
        .agg(
            count("*").alias("n_alerts"), count_distinct(created_date()).alias("n_days")
        )
    )
    per_user = materialize(per_user, "alerts-per-user")
    # Spark also applies the rank limit before the shuffle, so only each input partition's top rows are shuffled.
    rank_window = Window.partitionBy("card_type").orderBy(desc("n_alerts"), "user_id")
    return (
        per_user.withColumn("user_rank", row_number().over(rank_window))
        .filter(col("user_rank") <= n_users)
        .join(
            per_user.groupBy("card_type").agg(F.sum("n_alerts").alias("all_alerts")),
            "card_type",
        )
        .withColumn("alert_share", col("n_alerts") / col("all_alerts"))
        .select(
            "card_type", "user_rank", "user_id", "n_alerts", "alert_share", "n_days"
        )
    )


def near_limit_users(
    spark: SparkSession, data_dir: str, closeness: float = 0.75, least_misses: int = 3
) -> DataFrame:
    """Find cards that repeatedly reach `closeness` times a limit without alerting, suggesting probing or structuring."""
    value = col("agg_value")
    limit = col("rule_amount")
    is_near_limit = (closeness * limit <= value) & (value < limit)
    return (
        Inputs(spark, data_dir)
        .scored()
        .groupBy(*CARD_KEYS)
        .agg(
            count_if(is_near_limit).alias("n_near"),
            count("*").alias("n_scored"),
            count_if("is_alert").alias("n_alerts"),
            F.max(when(is_near_limit, try_divide(value, limit))).alias("closest_ratio"),
        )
        .filter(col("n_near") >= least_misses)
    )


def review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of transactions, stratified by card type and alert status, with sampling weights.

    Each stratum keeps the rows with the lowest seeded hash of `seq`, so the sample is independent of row order.
    """
    stratum_keys = ["card_type", "is_alert"]
    scored = materialize(
        Inputs(spark, data_dir).scored().select(*stratum_keys, "seq"), "strata"
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), "seq"), "seq"
    )
    size = col("stratum_size")
    return (
        scored.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= per_stratum)
        .join(
            scored.groupBy(*stratum_keys).agg(count("*").alias("stratum_size")),
            stratum_keys,
        )
        .select(
            *stratum_keys,
            "draw",
            "seq",
            size,
            (size / least(size, lit(per_stratum))).alias("weight"),
        )
    )
