"""Rule tuning: backtest candidate rules and derive limits from historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from txwatch.functions.alerts import window_mean, window_peak
from txwatch.functions.clock import DAY, HOUR, WEEK
from txwatch.functions.measures import amount_measures, sum_of
from txwatch.operators.candidates import CandidateSet
from txwatch.operators.quantiles import exact_quantile
from txwatch.operators.running import running_totals
from txwatch.operators.windows import WindowSpec, trailing_span, add_window_totals
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS, RULE_SCHEMA, WINDOW_INPUT_COLUMNS
from txwatch.sources.codecs import JSON
from txwatch.workspace import materialize, resolve_output_folder, create_small_dataframe

SELECTION_SCHEMA = "pick_order INT, candidate_id BIGINT, n_new_fraud BIGINT, n_new_false BIGINT, n_fraud_so_far BIGINT"


def _evaluate_candidates(inputs: Inputs, *extra: str) -> DataFrame:
    """Return each transaction whose card type has candidate rules, with the `candidate_ids` it triggers."""
    candidates = CandidateSet(inputs.candidates)
    eligible_df = candidates.admit(
        inputs.transactions.select(*WINDOW_INPUT_COLUMNS, *extra)
    )
    return candidates.with_fired(
        add_window_totals(eligible_df, candidates.windows(), inputs.card_cuts)
    )


def backtest_candidate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume that each candidate rule would have generated over the full history."""
    inputs = Inputs(spark, data_dir)
    alert_stats_df = (
        _evaluate_candidates(inputs)
        .select(
            explode("candidate_ids").alias("candidate_id"), "user_id", "amount", "seq"
        )
        .groupBy("candidate_id")
        .agg(
            count("*").alias("n_alerts"),
            count_distinct("user_id").alias("n_users"),
            F.sum("amount").alias("alerted_amount"),
            F.min("seq").alias("first_alert_seq"),
        )
    )
    scored_counts_df = inputs.transactions.groupBy("card_type").agg(
        count("*").alias("n_scored")
    )
    metric_columns = ["n_scored", "n_alerts", "n_users", "alerted_amount"]
    report_df = inputs.candidates.join(scored_counts_df, "card_type", "left").join(
        alert_stats_df, "candidate_id", "left"
    )
    return report_df.select("candidate_id", *metric_columns, "first_alert_seq").fillna(
        0, metric_columns
    )


def candidate_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise alert overlap between candidate rules to identify redundant ones.

    Transactions are pre-aggregated by the set of candidates they trigger, so pairs are generated once
    per distinct set rather than once per transaction.
    """
    patterns_df = materialize(
        _evaluate_candidates(Inputs(spark, data_dir)).groupBy("candidate_ids").count(),
        "alert-patterns",
    )
    exploded_df = patterns_df.withColumn("candidate_a", explode("candidate_ids"))
    alert_counts_df = exploded_df.groupBy("candidate_a").agg(
        F.sum("count").alias("n_a")
    )
    n_both = col("n_both")
    n_a = col("n_a")
    n_b = col("n_b")
    return (
        exploded_df.withColumn("candidate_b", explode("candidate_ids"))
        .filter(col("candidate_a") < col("candidate_b"))
        .groupBy("candidate_a", "candidate_b")
        .agg(F.sum("count").alias("n_both"))
        .join(alert_counts_df, "candidate_a")
        .join(alert_counts_df.toDF("candidate_b", "n_b"), "candidate_b")
        .select(
            "candidate_a",
            "candidate_b",
            "n_both",
            (n_a - n_both).alias("n_only_a"),
            (n_b - n_both).alias("n_only_b"),
            (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        )
    )


def select_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select candidate rules, each time taking the one that covers the most remaining confirmed fraud.

    Card types have disjoint transactions, so each iteration selects for all of them at once. A card type's
    marginal gain never increases between iterations, so sorting by gain gives the sequential greedy order.
    """
    inputs = Inputs(spark, data_dir)
    patterns_df = (
        inputs.with_verdicts(_evaluate_candidates(inputs, "id"))
        .groupBy("card_type", "candidate_ids")
        .agg(
            count_if("is_fraud").alias("n_fraud"),
            count_if(~col("is_fraud")).alias("n_false"),
        )
    )
    uncovered_df = materialize(patterns_df, "verdict-patterns")
    selected_rows = []
    while best_rows := _select_best_per_card_type(uncovered_df).collect():
        selected_rows += best_rows
        uncovered_df = uncovered_df.filter(
            ~arrays_overlap(
                "candidate_ids", lit([row.candidate_id for row in best_rows])
            )
        )

    ranked_rows, cumulative_fraud = [], 0
    for rank, row in enumerate(
        sorted(selected_rows, key=lambda row: (-row.n_fraud, row.candidate_id)), start=1
    ):
        cumulative_fraud += row.n_fraud
        ranked_rows.append((rank, *row, cumulative_fraud))
    return create_small_dataframe(spark, ranked_rows, SELECTION_SCHEMA)


def _select_best_per_card_type(patterns_df: DataFrame) -> DataFrame:
    """Return the candidate that detects the most fraud for each card type, if any detects fraud."""
    candidate_gain = struct("candidate_id", "n_fraud", "n_false")
    return (
        patterns_df.withColumn("candidate_id", explode("candidate_ids"))
        .groupBy("card_type", "candidate_id")
        .agg(F.sum("n_fraud").alias("n_fraud"), F.sum("n_false").alias("n_false"))
        .filter(col("n_fraud") > 0)
        .groupBy("card_type")
        .agg(
            min_by(candidate_gain, struct(-col("n_fraud"), "candidate_id")).alias(
                "best"
            )
        )
        .select("best.*")
    )


def limit_sweep(
    spark: SparkSession,
    data_dir: str,
    percents: tuple[int, ...] = (25, 50, 75, 100, 125, 150, 200, 400),
) -> DataFrame:
    """Count alerts and alerted users per card type with every limit scaled to each of `percents`."""
    value = col("agg_value")
    limit = col("rule_amount")
    sweep = array(
        *(
            struct(
                lit(percent).alias("limit_percent"),
                count_if(value >= limit * percent / 100).alias("alerts"),
            )
            for percent in percents
        )
    )
    return (
        Inputs(spark, data_dir)
        .scored()
        .groupBy(*CARD_KEYS)
        .agg(count("*").alias("scored"), sweep.alias("sweep"))
        .select("card_type", "scored", inline("sweep"))
        .groupBy("card_type", "limit_percent")
        .agg(
            F.sum("scored").alias("n_scored"),
            F.sum("alerts").alias("n_alerts"),
            count_if(col("alerts") > 0).alias("n_users"),
        )
    )


def calibrate_limits(
    spark: SparkSession,
    data_dir: str,
    percentile: int = 99,
    durations: tuple[int, ...] = (HOUR, DAY, WEEK),
) -> DataFrame:
    """Propose limits at the exact `percentile` of each window aggregate, per card type and duration."""
    inputs = Inputs(spark, data_dir)
    spans = {f"last{duration}": duration for duration in durations}
    spec = WindowSpec(
        CARD_KEYS,
        {span: trailing_span(duration) for span, duration in spans.items()},
        amount_measures(),
    )
    windowed_df = add_window_totals(
        inputs.transactions.select(*WINDOW_INPUT_COLUMNS), spec, inputs.card_cuts
    )
    rule_options = [
        (rule_type, duration, value)
        for span, duration in spans.items()
        for rule_type, value in (
            ("SUM", col(f"{span}_sum")),
            ("AVG", window_mean(span)),
            ("MAX", window_peak(span)),
        )
    ]
    columns = [
        value.alias(f"{rule_type}{duration}")
        for rule_type, duration, value in rule_options
    ]
    aggregates_df = materialize(
        windowed_df.select("card_type", *columns), "window-values"
    )
    unpivoted_df = aggregates_df.select(
        "card_type",
        posexplode(array(*aggregates_df.columns[1:])).alias("option", "value"),
    )
    return exact_quantile(
        unpivoted_df, ["card_type", "option"], "value", percentile
    ).select(
        "card_type",
        get(lit([rule_type for rule_type, _, _ in rule_options]), "option").alias(
            "type"
        ),
        get(lit([duration for _, duration, _ in rule_options]), "option").alias(
            "duration"
        ),
        col("n_values").alias("n_scored"),
        col("quantile").alias("proposed_limit"),
    )


def learned_rule_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    duration: int = HOUR,
) -> DataFrame:
    """Find the SUM limit per card type that maximizes the F1 score against analyst verdicts.

    The limits are also written to `learned_rules` as JSON rule messages, ready for the rule feed.
    """
    inputs = Inputs(spark, data_dir)
    spec = WindowSpec(
        CARD_KEYS, {"window": trailing_span(duration)}, {"sum": sum_of("amount")}
    )
    windowed_df = add_window_totals(
        inputs.transactions.select(*WINDOW_INPUT_COLUMNS, "id"), spec, inputs.card_cuts
    )
    label_counts_df = (
        inputs.with_verdicts(windowed_df)
        .groupBy("card_type", col("window_sum").alias("learned_limit"))
        .agg(
            count_if("is_fraud").alias("fraud"),
            count_if(~col("is_fraud")).alias("clear"),
        )
    )
    limits_df = running_totals(
        materialize(label_counts_df, "examples"),
        ["card_type"],
        ["learned_limit"],
        onward={"n_caught": sum_of("fraud"), "n_false": sum_of("clear")},
        overall={"n_fraud": sum_of("fraud")},
    )
    true_positives = col("n_caught")
    total_fraud = col("n_fraud")
    metrics = struct("learned_limit", "n_caught", "n_false", "n_missed", "f1")
    best_limits_df = (
        limits_df.filter(total_fraud > 0)
        .withColumns(
            {
                "n_missed": total_fraud - true_positives,
                "f1": 2
                * true_positives
                / (true_positives + total_fraud + col("n_false")),
            }
        )
        .groupBy("card_type")
        .agg(max_by(metrics, struct("f1", "learned_limit")).alias("best"))
        .select("card_type", "best.*")
    )
    best_limits_df = materialize(best_limits_df, "learned-limits")

    # Rule amounts are 32-bit floats. Never round above the learned limit, which would lose true positives.
    exact_limit = col("learned_limit")
    amount = (
        when(exact_limit.cast("float") <= exact_limit, exact_limit)
        .otherwise(exact_limit - F.abs(exact_limit) * 2**-24)
        .cast("float")
    )
    rules_df = best_limits_df.withColumns(
        {"type": lit("SUM"), "amount": amount, "duration": lit(duration)}
    )
    JSON.write_files(
        rules_df,
        RULE_SCHEMA,
        "Rule",
        f"{resolve_output_folder(spark, output_dir)}/learned_rules",
    )
    return best_limits_df
