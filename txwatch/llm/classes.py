"""Assign rows to connected components, given the edges between their distinct values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from txwatch.operators.graphs import connected_components
from txwatch.operators.runs import find_skew_splits


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the (`left`, `right`) pairs, updating `roots` in place to each set's smallest member.

    This lets a task emit at most one edge per member, however many edges it has processed.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def with_components(
    df: DataFrame,
    distinct_values: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Add the columns of each row's distinct value and a `component_id` to `df`; all are null for unmatched rows.

    `distinct_values` has one row per `keys`, whose `id` is the minimum `id_col` with that value. `edges` connects
    these ids through its `source` and `target` columns.
    """
    components = connected_components(edges).select(
        col("node").alias("id"), "component"
    )
    labelled_values = distinct_values.join(components, "id", "left").withColumn(
        "component_id", coalesce("component", "id")
    )
    return find_skew_splits(df, keys, [id_col]).join(
        df, labelled_values.drop("id", "component"), "left"
    )
