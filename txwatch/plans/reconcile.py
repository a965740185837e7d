"""Reconciliation of transaction scores affected by late arrivals, state eviction and duplicate deliveries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, when

from txwatch.functions.alerts import reaches_limit, rule_value
from txwatch.functions.measures import Measure, amount_measures
from txwatch.operators.deliveries import flag_duplicates
from txwatch.operators.rules import join_effective_rules, select_rule_terms
from txwatch.operators.scoring import SCORING_COLUMNS, evaluate_rules, rule_window
from txwatch.operators.windows import (
    WindowSpec,
    add_multi_window_totals,
    trailing_span,
    add_window_totals,
)
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS


def late_arrival_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each transaction whose window was missing late-arriving payments.

    The late payments are aggregated with a second trailing window, evaluated in reverse arrival order.
    """
    inputs = Inputs(spark, data_dir)
    start, end = trailing_span(col("duration"))
    late_spec = WindowSpec(
        CARD_KEYS, {"late": (start, end - 1)}, amount_measures(), order=["countdown"]
    )
    with_rules = inputs.ruled().withColumn("countdown", bitwise_not("seq"))
    corrected_totals = {
        f"hindsight_{name}": measure.merge(col(f"window_{name}"), col(f"late_{name}"))
        for name, measure in late_spec.measures.items()
    }
    scored = evaluate_rules(
        add_multi_window_totals(with_rules, inputs.card_cuts, rule_window(), late_spec)
    )
    return _compare_scores(
        scored.withColumns({**corrected_totals, "n_late": col("late_count")}),
        "n_late",
        "hindsight",
    )


def eviction_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that the live job scores on less history than a replay because of state eviction."""
    inputs = Inputs(spark, data_dir)
    live_spec = rule_window("live", erasing=True)
    scored = evaluate_rules(
        add_multi_window_totals(
            inputs.ruled(), inputs.card_cuts, rule_window(), live_spec
        )
    )
    return _compare_scores(
        scored.withColumn("n_erased", col("window_count") - col("live_count")),
        "n_erased",
        "live",
    )


def _compare_scores(scored: DataFrame, diff_count_col: str, span: str) -> DataFrame:
    return scored.filter(col(diff_count_col) > 0).select(
        "seq",
        diff_count_col,
        "agg_value",
        col("is_alert").alias("alerted"),
        rule_value(span).alias(f"{span}_value"),
        reaches_limit(rule_value(span)).alias(f"{span}_alerted"),
    )


def redelivery_false_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that deduplication would remove: those raised on duplicates or on windows inflated by them."""
    inputs = Inputs(spark, data_dir)
    is_duplicate = col("is_repeat")
    spec = rule_window()
    dedup_measures = {
        f"once_{name}": Measure(m.kind, when(~is_duplicate, m.value))
        for name, m in spec.measures.items()
    }
    with_rules = join_effective_rules(
        flag_duplicates(inputs.transactions), select_rule_terms(inputs.rules)
    )
    with_totals = add_window_totals(
        with_rules.select(*SCORING_COLUMNS, "id", "is_repeat"),
        replace(spec, measures={**spec.measures, **dedup_measures}),
        inputs.card_cuts,
    )
    return (
        evaluate_rules(with_totals)
        .filter(
            col("is_alert") & (is_duplicate | ~reaches_limit(rule_value("window_once")))
        )
        .select(
            "seq",
            "id",
            *CARD_KEYS,
            "agg_value",
            when(is_duplicate, "repeat").otherwise("inflated").alias("cause"),
            when(~is_duplicate, rule_value("window_once")).alias("deduplicated_value"),
        )
    )
