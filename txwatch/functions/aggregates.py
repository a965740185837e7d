"""Custom rule types beyond SUM, AVG and MAX, which callers define and pass to the scoring job by name."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, shiftright

from txwatch.functions.measures import Measure


@dataclass(frozen=True)
class Aggregate:
    """A window aggregate and its violation predicate, used in both batch and streaming scoring.

    `function` receives a window's amounts as an array ordered by time. It is called once per
    transaction, so its cost grows with the window size.

    `value` is a column expression whose cost is independent of window size, and is preferred where supported.
    It may reference `window_count`, `window_sum`, `window_max`, and `window_<name>` for each name in `measures`
    and `ranks`; those names are scoped to this aggregate and shadow others with the same name. A measure is an
    additional sum, maximum or minimum over the window. A rank maps the window size to a 1-based position and
    yields the amount at that position in ascending order. Streaming does not support ranks and needs `function`.

    `violated` compares the result with the rule's limit.
    """

    value: Column | None = None
    violated: Callable[[Column, Column], Column] = operator.ge
    measures: Mapping[str, Measure] = field(default_factory=dict)
    ranks: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    function: Callable[[np.ndarray], float] | None = None

    def __post_init__(self):
        if self.value is None and self.function is None:
            raise ValueError(
                "An aggregate needs a function or a value, and in a live job a value without ranks."
            )

    def without_ranks(self) -> Aggregate:
        return (
            Aggregate(violated=self.violated, function=self.function)
            if self.ranks
            else self
        )


MEDIAN_RANKS = {
    "lower_middle": lambda size: shiftright(size + 1, 1),
    "upper_middle": lambda size: shiftright(size, 1) + 1,
}


def median_amount() -> Aggregate:
    """Return an exact median aggregate, which is robust to a single large payment."""
    median = (col("window_lower_middle") + col("window_upper_middle")) / 2
    return Aggregate(median, ranks=MEDIAN_RANKS, function=np.median)


def distinct_amounts() -> Aggregate:
    """Return an aggregate that counts distinct amounts and alerts only when the count exceeds the limit."""
    return Aggregate(
        function=lambda amounts: np.unique(amounts).size, violated=operator.gt
    )


def payment_count() -> Aggregate:
    """Return an aggregate that counts payments and alerts only when the count exceeds the limit."""
    return Aggregate(col("window_count").cast("double"), violated=operator.gt)
