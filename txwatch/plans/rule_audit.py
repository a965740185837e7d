"""Rule audit reports: version history, coverage gaps and detection performance."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    try_divide,
    when,
)

from txwatch.functions.alerts import effective_type, reaches_limit, rule_value
from txwatch.functions.measures import max_of, min_of
from txwatch.operators.lookup import join_lookup
from txwatch.operators.rules import (
    join_effective_rules,
    select_rule_terms,
    rule_version_window,
)
from txwatch.operators.running import running_totals
from txwatch.operators.scoring import SCORING_COLUMNS, rule_window
from txwatch.operators.windows import trailing_span, add_window_totals
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS
from txwatch.workspace import resolve_output_folder, write_table


def _previous_version_value(name: str) -> Column:
    return lag(name).over(rule_version_window())


def rule_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 table `rule_versions`: one row per update, effective over [`from_seq`, `to_seq`)."""
    same_type, same_amount, same_duration = (
        col(n).eqNullSafe(_previous_version_value(n))
        for n in ("type", "amount", "duration")
    )
    versions = Inputs(spark, data_dir).rules.select(
        "card_type",
        row_number().over(rule_version_window()).alias("version"),
        col("seq").alias("from_seq"),
        lead("seq").over(rule_version_window()).alias("to_seq"),
        "type",
        effective_type(col("type")).alias("effective_type"),
        "amount",
        "duration",
        (same_type & same_amount & same_duration).alias("is_repeat"),
        coalesce(
            col("duration") > _previous_version_value("duration"), lit(False)
        ).alias("duration_grew"),
    )
    return write_table(
        versions, f"{resolve_output_folder(spark, output_dir)}/rule_versions"
    )


def rule_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per card type, transactions left unscored because the type had no rule yet or never had one."""
    inputs = Inputs(spark, data_dir)
    first_rules = inputs.rules.groupBy("card_type").agg(
        F.min("seq").alias("ruled_from")
    )
    has_no_rule = col("ruled_from").isNull()

    def value_if_unscored(name: str) -> Column:
        return when(has_no_rule | (col("seq") < col("ruled_from")), col(name))

    return (
        join_lookup(inputs.transactions, first_rules, ["card_type"], "left")
        .groupBy(
            "card_type",
            when(has_no_rule, "never_ruled")
            .otherwise("before_first_rule")
            .alias("reason"),
        )
        .agg(
            count(value_if_unscored("seq")).alias("n_unchecked"),
            count_distinct(value_if_unscored("user_id")).alias("n_users"),
            F.sum(value_if_unscored("amount")).alias("total_amount"),
            F.min(value_if_unscored("seq")).alias("first_seq"),
            F.max(value_if_unscored("seq")).alias("last_seq"),
            (count(value_if_unscored("seq")) / count("*")).alias("unchecked_share"),
        )
        .filter(col("n_unchecked") > 0)
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts gained and lost by each rule change, compared with keeping the previous version."""
    inputs = Inputs(spark, data_dir)
    old_terms = {
        f"old_{name}": _previous_version_value(name)
        for name in ("window_type", "rule_amount", "duration")
    }
    terms = select_rule_terms(inputs.rules).withColumns(old_terms)
    with_rules = join_effective_rules(inputs.transactions, terms).select(
        *SCORING_COLUMNS, "rule_seq", *old_terms
    )
    spec = rule_window()
    comparison_spec = replace(
        spec, spans={**spec.spans, "old": trailing_span(col("old_duration"))}
    )

    is_alert = reaches_limit(rule_value())
    was_alert = reaches_limit(rule_value("old", "old_window_type"), "old_rule_amount")
    counts = (
        add_window_totals(with_rules, comparison_spec, inputs.card_cuts)
        .groupBy("rule_seq")
        .agg(
            count("*").alias("n_scored"),
            count_if(is_alert & was_alert).alias("n_both"),
            count_if(is_alert & ~was_alert).alias("n_gained"),
            count_if(~is_alert & was_alert).alias("n_lost"),
        )
    )
    changes = terms.filter(col("old_duration").isNotNull()).select(
        "rule_seq", "card_type"
    )
    return changes.join(counts, "rule_seq", "left").fillna(0)


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule version's confusion matrix, precision and recall, using analyst verdicts as labels."""
    inputs = Inputs(spark, data_dir)
    is_alert = col("is_alert")
    is_fraud = col("is_fraud")
    true_positives = col("n_caught")
    return (
        inputs.with_verdicts(inputs.scored("id", "rule_seq"))
        .groupBy("rule_seq", "card_type")
        .agg(
            count_if(is_alert & is_fraud).alias("n_caught"),
            count_if(is_alert & ~is_fraud).alias("n_false"),
            count_if(~is_alert & is_fraud).alias("n_missed"),
            count_if(~is_alert & ~is_fraud).alias("n_clear"),
        )
        .withColumns(
            {
                "alert_precision": try_divide(
                    true_positives, true_positives + col("n_false")
                ),
                "alert_recall": try_divide(
                    true_positives, true_positives + col("n_missed")
                ),
            }
        )
    )


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from each defrauded card's first fraud to its next alert, and the amount lost before it."""
    inputs = Inputs(spark, data_dir)
    seq = col("seq")
    is_alert = col("is_alert")
    is_fraud = col("is_fraud")
    events = inputs.with_verdicts(inputs.scored("id"), "left").filter(
        is_alert | is_fraud
    )
    events = inputs.card_cuts.store_if_cut(
        events.select(seq, *CARD_KEYS, "created_at", "amount", is_alert, is_fraud),
        "events",
    )
    running_measures = {
        "first_fraud": min_of(when(is_fraud, seq)),
        "last_alert": max_of(when(is_alert, seq)),
    }
    is_undetected = coalesce(col("last_alert") < col("first_fraud"), lit(True))
    return (
        running_totals(
            events, CARD_KEYS, ["seq"], through=running_measures, cuts=inputs.card_cuts
        )
        .filter(col("first_fraud").isNotNull())
        .groupBy(*CARD_KEYS)
        .agg(
            F.min(seq).alias("fraud_seq"),
            F.min(when(is_alert, seq)).alias("alert_seq"),
            (
                min_by("created_at", when(is_alert, seq)) - min_by("created_at", seq)
            ).alias("delay_seconds"),
            F.sum(when(is_fraud & is_undetected, col("amount")).otherwise(0.0)).alias(
                "lost_amount"
            ),
        )
    )
