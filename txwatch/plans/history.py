"""Jobs that snapshot and purge the retained scoring history, and use it for incremental batch scoring."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)

from txwatch.functions.alerts import ALERT_SCHEMA
from txwatch.functions.clock import arrival_epoch_seconds
from txwatch.functions.measures import Measure, amount_measures
from txwatch.operators.lookup import join_lookup
from txwatch.operators.rules import (
    join_effective_rules,
    get_latest_rules,
    select_rule_terms,
)
from txwatch.operators.runs import find_skew_splits
from txwatch.operators.scoring import (
    SCORING_COLUMNS,
    evaluate_rules,
    rule_window,
    get_retained_history,
)
from txwatch.operators.slices import compute_slice_bounds
from txwatch.operators.windows import add_window_totals
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS, TABLE_SCHEMAS, TRANSACTION_SCHEMA
from txwatch.sources.outputs import BatchLog
from txwatch.workspace import run_concurrently, resolve_output_folder, write_table

# Entries in the same second are evicted together, so later runs only need per-second aggregates.
HISTORY_SCHEMA = "user_id BIGINT, card_type STRING, created_at BIGINT, seq BIGINT, count BIGINT, sum DOUBLE, max DOUBLE"


def history_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a `snapshot` of the streaming job's state after all input, per user, card type and second."""
    inputs = Inputs(spark, data_dir)
    snapshot = (
        get_retained_history(inputs.ruled(), inputs.card_cuts)
        .groupBy(*CARD_KEYS, "created_at")
        .agg(
            count("*").alias("n_entries"),
            sort_array(collect_list(struct("seq", "amount")))["amount"].alias(
                "amounts"
            ),
            F.max("seq").alias("last_seq"),
        )
    )
    return write_table(snapshot, f"{resolve_output_folder(spark, output_dir)}/snapshot")


def expire_idle_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write to `history` only the rows that can still fall in an on-time transaction's window under current rules.

    Scoring evicts a user's history only on that user's next transaction, so idle users need this purge.
    Returns retained and purged counts per card type. The latest stored arrival is used as the current time.
    """
    inputs = Inputs(spark, data_dir)
    history = inputs.ruled("id", "receiver", "arrived_at").select(
        "seq", *TRANSACTION_SCHEMA.names, "arrived_at"
    )
    now = lit(history.agg(F.max(arrival_epoch_seconds())).first()[0]).cast("long")
    cutoffs = get_latest_rules(inputs.rules).select(
        "card_type", (now - col("duration")).alias("cutoff")
    )
    joined_df = join_lookup(history, cutoffs, ["card_type"])
    is_retained = col("created_at") >= col("cutoff")
    write_table(
        joined_df.filter(is_retained).drop("cutoff"),
        f"{resolve_output_folder(spark, output_dir)}/history",
    )
    return (
        joined_df.groupBy(*CARD_KEYS, "cutoff")
        .agg(
            count_if(is_retained).alias("kept"), count_if(~is_retained).alias("purged")
        )
        .groupBy("card_type", "cutoff")
        .agg(
            F.sum("kept").alias("n_kept"),
            F.sum("purged").alias("n_purged"),
            count_if(col("kept") > 0).alias("n_users_kept"),
            count_if(col("kept") == 0).alias("n_users_cleared"),
        )
    )


class IncrementalScorer:
    """Score transactions in scheduled batch runs, producing the same alerts as the streaming job.

    A run's batch ID is the last `seq` that it covers. Each run appends to `alerts` and saves the effective
    rules. The retained history is saved last, so its batch ID serves as the checkpoint.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.alerts = BatchLog(spark, f"{output_dir}/alert_log", ALERT_SCHEMA)
        self.rules = BatchLog(
            spark, f"{output_dir}/saved_rules", TABLE_SCHEMAS["rule_updates"]
        )
        self.history = BatchLog(spark, f"{output_dir}/saved_history", HISTORY_SCHEMA)

    def run(self, transactions: DataFrame, rules: DataFrame, through_seq: int) -> None:
        """Score the valid rows after the last checkpoint, completing any interrupted run first."""
        for end_seq in (*self.alerts.batches()[-1:], through_seq):
            checkpoint = self.history.batches()[-1:]
            if not checkpoint or checkpoint[0] < end_seq:
                self._score_range(transactions, rules, checkpoint, end_seq)

    def _score_range(
        self,
        transactions: DataFrame,
        rules: DataFrame,
        checkpoint: list[int],
        end_seq: int,
    ) -> None:
        in_range = (
            col("seq").between(checkpoint[0] + 1, end_seq)
            if checkpoint
            else col("seq") <= end_seq
        )
        rules = self.rules.read(checkpoint).unionByName(rules.filter(in_range))
        measures = amount_measures()
        batch_df = join_effective_rules(
            transactions.filter(in_range), select_rule_terms(rules)
        ).select(
            *SCORING_COLUMNS,
            *(measure.value.alias(name) for name, measure in measures.items()),
        )
        # Checkpointed entries have no rule, so their windows are empty and they evict nothing.
        combined_df = batch_df.unionByName(
            self.history.read(checkpoint), allowMissingColumns=True
        )
        merge_measures = {
            name: Measure(measure.kind, col(name)) for name, measure in measures.items()
        }
        splits = find_skew_splits(combined_df, CARD_KEYS)

        scored_df = evaluate_rules(
            add_window_totals(
                combined_df,
                replace(rule_window(erasing=True), measures=merge_measures),
                splits,
            )
        )
        run_concurrently(
            combined_df.sparkSession,
            lambda: self.alerts.append(scored_df.filter("is_alert"), end_seq),
            lambda: self.rules.append(get_latest_rules(rules), end_seq),
        )
        agg_exprs = (
            measure.aggregate(name).alias(name)
            for name, measure in merge_measures.items()
        )
        retained_by_second = get_retained_history(combined_df, splits).groupBy(
            *CARD_KEYS, "created_at"
        )
        self.history.append(
            retained_by_second.agg(F.max("seq").alias("seq"), *agg_exprs), end_seq
        )


def incremental_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Score the input in `runs` incremental batches, keeping only rules and unexpired history as state."""
    inputs = Inputs(spark, data_dir)
    scorer = IncrementalScorer(spark, resolve_output_folder(spark, output_dir))
    for end_seq in compute_slice_bounds(inputs.deliveries, col("seq"), runs):
        scorer.run(inputs.transactions, inputs.rules, end_seq)
    return scorer.alerts.read()
