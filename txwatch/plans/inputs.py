"""Views of the input tables shared by most batch jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txwatch.operators.deliveries import get_latest_verdicts, keep_first_deliveries
from txwatch.operators.rules import join_effective_rules, select_rule_terms
from txwatch.operators.runs import SkewSplits, find_skew_splits
from txwatch.operators.scoring import SCORING_COLUMNS, score
from txwatch.schemas import CARD_KEYS
from txwatch.sources.tables import (
    read_table,
    filter_valid_rules,
    filter_valid_transactions,
)

# Payments below this amount are treated as everyday spending rather than transfers.
MIN_TRANSFER_AMOUNT = 100


class Inputs:
    """The input tables under `data_dir`, with views that filter out invalid rows."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def deliveries(self) -> DataFrame:
        """All stored transactions, including invalid rows."""
        return self.table("card_transactions")

    @cached_property
    def transactions(self) -> DataFrame:
        return filter_valid_transactions(self.deliveries)

    @cached_property
    def rules(self) -> DataFrame:
        return filter_valid_rules(self.table("rule_updates"))

    @cached_property
    def candidates(self) -> DataFrame:
        return filter_valid_rules(self.table("candidate_rules"))

    @cached_property
    def verdicts(self) -> DataFrame:
        return get_latest_verdicts(self.table("fraud_reviews"))

    @cached_property
    def card_cuts(self) -> SkewSplits:
        return find_skew_splits(self.deliveries, CARD_KEYS)

    @cached_property
    def id_cuts(self) -> SkewSplits:
        return find_skew_splits(self.deliveries, ["id"])

    def ruled(self, *extra_cols: str) -> DataFrame:
        """Return transactions that had a rule in effect on arrival, with the scoring columns and `extra_cols`."""
        return join_effective_rules(
            self.transactions, select_rule_terms(self.rules)
        ).select(*SCORING_COLUMNS, *extra_cols)

    def scored(self, *extra_cols: str) -> DataFrame:
        return score(self.ruled(*extra_cols), self.card_cuts)

    def alerts(self, *extra_cols: str) -> DataFrame:
        return self.scored(*extra_cols).filter("is_alert")

    def with_verdicts(self, transactions: DataFrame, how: str = "inner") -> DataFrame:
        """Join the `is_fraud` verdict onto `transactions`, which must have `id` and `seq` columns."""
        return self.id_cuts.join(transactions, self.verdicts, how)

    def payments(self) -> DataFrame:
        """Return positive-amount payments between different accounts, deduplicated to their first delivery."""
        is_payment = (col("amount") > 0) & (col("user_id") != col("receiver"))
        columns = ("seq", "id", "user_id", "receiver", "amount", "created_at")
        return (
            keep_first_deliveries(self.transactions).filter(is_payment).select(*columns)
        )

    def transfers(self) -> DataFrame:
        return self.payments().filter(col("amount") >= MIN_TRANSFER_AMOUNT)
