"""Schema-based validation of transactions and rules."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.types import FloatType, StructField, StructType

INFINITY = float("inf")


def is_finite(amount: Column) -> Column:
    """Check that `amount` is finite. Spark orders NaN above infinity, so the comparison also rejects NaN."""
    return F.abs(amount) < INFINITY


def field_is_valid(field: StructField) -> Column:
    """Check that a required field is non-null, finite if a float, and meets any minimum. Never evaluates to null."""
    if field.nullable:
        return lit(True)
    value = col(field.name)
    valid = value.isNotNull()
    if isinstance(field.dataType, FloatType):
        valid &= is_finite(value)
    if "minimum" in field.metadata:
        valid &= value >= field.metadata["minimum"]
    return valid


def is_valid(schema: StructType) -> Column:
    return reduce(operator.and_, map(field_is_valid, schema.fields))


def bad_fields(schema: StructType) -> Column:
    """Return the invalid field names, comma-separated in schema order, or an empty string for a valid row."""
    return concat_ws(
        ",", *(when(~field_is_valid(field), field.name) for field in schema.fields)
    )
