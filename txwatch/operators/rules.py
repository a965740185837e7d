"""Match transactions to the rule version in effect. Updates replace a card type's rule and never delete it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lead, max_by, struct

from txwatch.operators.lookup import Lookup
from txwatch.operators.running import asof_join
from txwatch.operators.runs import STORED_ROW_BYTES
from txwatch.workspace import stored_bytes

# Up to this many versions per card type, checking each against every transaction is cheaper than a shuffle.
MOST_VERSIONS_TO_SCAN = 500


def rule_version_window() -> WindowSpec:
    return Window.partitionBy("card_type").orderBy("seq")


def select_rule_terms(rules: DataFrame) -> DataFrame:
    """Rename and cast the columns of rule updates for joining to transactions."""
    return rules.select(
        "card_type",
        "seq",
        col("seq").alias("rule_seq"),
        col("type").alias("window_type"),
        col("amount").cast("double").alias("rule_amount"),
        col("duration").cast("long").alias("duration"),
    )


def get_latest_rules(rules: DataFrame) -> DataFrame:
    """Return the latest rule for each card type."""
    latest_rule = max_by(struct(*rules.columns), "seq").alias("last")
    return rules.groupBy("card_type").agg(latest_rule).select("last.*")


class RuleVersions:
    """Rule history from `select_rule_terms`, with its size estimated once for reuse across joins.

    A small history is broadcast as `seq` validity ranges to avoid shuffling the transactions.
    A larger one uses an as-of join.
    """

    def __init__(self, terms: DataFrame):
        self._terms, self._ranges = terms, None
        lookup = Lookup.measure(terms)
        if lookup.fits_broadcast and _has_few_versions(terms):
            ranges_df = terms.withColumn(
                "_until", lead("seq").over(rule_version_window())
            ).drop("seq")
            self._ranges = replace(lookup, table=ranges_df)

    def join_to(self, transactions: DataFrame, keep_unruled: bool = False) -> DataFrame:
        if self._ranges:
            is_effective = expr("rule_seq <= seq AND (_until IS NULL OR seq < _until)")
            joined_df = self._ranges.join_to(
                transactions, ["card_type"], "left", is_effective
            ).drop("_until")
        else:
            joined_df = asof_join(transactions, self._terms, ["card_type"], "seq")
        return (
            joined_df if keep_unruled else joined_df.filter(col("rule_seq").isNotNull())
        )


def join_effective_rules(
    transactions: DataFrame, terms: DataFrame, keep_unruled: bool = False
) -> DataFrame:
    """Join each transaction to its card type's latest `select_rule_terms` row at or before the transaction's `seq`."""
    return RuleVersions(terms).join_to(transactions, keep_unruled)


def _has_few_versions(terms: DataFrame) -> bool:
    if stored_bytes(terms) <= MOST_VERSIONS_TO_SCAN * STORED_ROW_BYTES:
        return True
    return (
        terms.groupBy("card_type")
        .count()
        .filter(col("count") > MOST_VERSIONS_TO_SCAN)
        .isEmpty()
    )
