"""Column expressions for evaluating rules against window totals and building alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, greatest, lit, try_divide, when

# Alert message template. The placeholders are the window's aggregate value and the rule's limit.
MESSAGE_FORMAT = "Rule violated! {} is greater than limit {}"

# Alert table columns, with one row per transaction that triggers an alert.
ALERT_COLUMNS = (
    "seq",
    "user_id",
    "card_type",
    "window_type",
    "agg_value",
    "rule_amount",
)
ALERT_SCHEMA = "seq BIGINT, user_id BIGINT, card_type STRING, window_type STRING, agg_value DOUBLE, rule_amount DOUBLE"


def effective_type(rule_type: Column) -> Column:
    """Return SUM or MAX on an exact match, and AVG for any other value, including null."""
    return when(rule_type.isin("SUM", "MAX"), rule_type).otherwise("AVG")


def window_mean(span: str = "window") -> Column:
    return try_divide(col(f"{span}_sum"), col(f"{span}_count"))


def window_peak(span: str = "window") -> Column:
    """Return the maximum amount, floored at 0 so that a refund-only window counts as zero spend."""
    return greatest(col(f"{span}_max"), lit(0.0))


def select_aggregate(
    rule_type: Column, count: Column, total: Column, maximum: Column
) -> Column:
    sum_or_max = when(rule_type == "SUM", total).when(
        rule_type == "MAX", greatest(maximum, lit(0.0))
    )
    return sum_or_max.otherwise(try_divide(total, count))


def rule_value(span: str = "window", rule_type: str = "window_type") -> Column:
    """Compute the rule's aggregate from the `<span>_count`, `<span>_sum` and `<span>_max` columns."""
    return select_aggregate(
        col(rule_type), *(col(f"{span}_{name}") for name in ("count", "sum", "max"))
    )


def reaches_limit(value: Column, limit: str = "rule_amount") -> Column:
    """Check whether `value` violates the limit. A value equal to the limit is a violation."""
    return value >= col(limit)


def alert_message() -> Column:
    prefix, separator, _ = map(lit, MESSAGE_FORMAT.split("{}"))
    return concat(
        prefix,
        col("agg_value").cast("string"),
        separator,
        col("rule_amount").cast("string"),
    )
