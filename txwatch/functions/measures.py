"""Aggregates with mergeable partial results, so that hot keys can be aggregated in chunks."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit


@dataclass(frozen=True)
class Measure:
    """The sum, maximum or minimum of a column, ignoring nulls."""

    kind: Literal["sum", "max", "min"]
    value: Column

    def aggregate(self, values: Column | str) -> Column:
        """Aggregate either raw values or partial results."""
        return {"sum": F.sum, "max": F.max, "min": F.min}[self.kind](values)

    def merge(self, left: Column, right: Column) -> Column:
        if self.kind == "sum":
            return coalesce(left + right, left, right)
        return (greatest if self.kind == "max" else least)(left, right)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_of(value: Column | str) -> Measure:
    return Measure("sum", _to_column(value))


def max_of(value: Column | str) -> Measure:
    return Measure("max", _to_column(value))


def min_of(value: Column | str) -> Measure:
    return Measure("min", _to_column(value))


def count_of(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching `condition` if given."""
    return sum_of((lit(1) if condition is None else condition).cast("long"))


def amount_measures() -> dict[str, Measure]:
    """Return the count, sum and maximum measures of `amount`, from which all built-in rules are computed."""
    amount = col("amount").cast("double")
    return {"count": count_of(), "sum": sum_of(amount), "max": max_of(amount)}
