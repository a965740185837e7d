"""Deduplicate payments from an at-least-once feed and select the latest verdict for each payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, max_by


def _deduplicate_by_id(transactions: DataFrame, order: Column) -> DataFrame:
    """Keep the first row per id by `order`. Spark also applies the rank limit before the shuffle, so hot ids cause no skew."""
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(order))
    return (
        transactions.withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def keep_first_deliveries(transactions: DataFrame) -> DataFrame:
    return _deduplicate_by_id(transactions, asc("seq"))


def keep_last_deliveries(transactions: DataFrame) -> DataFrame:
    """Keep the latest delivery of each payment, so that an amendment replaces the original."""
    return _deduplicate_by_id(transactions, desc("seq"))


def flag_duplicates(transactions: DataFrame) -> DataFrame:
    """Add `is_repeat`, true for every delivery of an id after the first. The join key `seq` is unique, which avoids skew."""
    first_seq_df = (
        transactions.groupBy("id")
        .agg(F.min("seq").alias("seq"))
        .select("seq", lit(False).alias("is_repeat"))
    )
    return transactions.join(first_seq_df, "seq", "left").fillna(True, "is_repeat")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return `id` and `is_fraud` from each payment's latest review that has a verdict."""
    decided_df = reviews.dropna(subset=["transaction_id", "is_fraud"])
    return decided_df.groupBy(col("transaction_id").alias("id")).agg(
        max_by("is_fraud", "review_id").alias("is_fraud")
    )
