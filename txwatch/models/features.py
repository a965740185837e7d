"""Point-in-time features available when a transaction arrives, shared by training and serving."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, ln, log1p, sin, try_divide

from txwatch.functions.clock import DAY, MINUTE, WEEK
from txwatch.functions.measures import count_of, sum_of
from txwatch.operators.windows import WindowSpec, trailing_span
from txwatch.schemas import CARD_KEYS

HORIZONS = {"minutes": 10 * MINUTE, "day": DAY, "week": WEEK}
LARGEST_PROBE, LARGE_AMOUNT = 2, 100


def feature_input(transactions: DataFrame, *extra: str) -> DataFrame:
    return transactions.select("seq", "id", *CARD_KEYS, "created_at", "amount", *extra)


def log_amount() -> Column:
    return log1p(F.abs("amount"))


def _is_probe() -> Column:
    return col("amount").between(0, LARGEST_PROBE)


def _is_large() -> Column:
    return col("amount") >= LARGE_AMOUNT


def feature_windows() -> WindowSpec:
    """Define the trailing windows per card. State is never evicted, so arbitrarily late rows get a full week of history."""
    return WindowSpec(
        keys=CARD_KEYS,
        spans={name: trailing_span(seconds) for name, seconds in HORIZONS.items()},
        measures={
            "count": count_of(),
            "volume": sum_of(F.abs("amount")),
            "size": sum_of(log_amount()),
            "probes": count_of(_is_probe()),
            "large": count_of(_is_large()),
        },
    )


def features() -> dict[str, Column]:
    """Return numeric feature expressions by name. They require the window totals from `feature_windows`."""
    time_of_day = col("created_at") * (2 * math.pi / DAY)
    feature_cols = {
        "amount": log_amount(),
        "amount_squared": F.pow(log_amount(), 2),
        "is_refund": col("amount") < 0,
        "is_probe": _is_probe(),
        "is_large": _is_large(),
        "time_sine": sin(time_of_day),
        "time_cosine": cos(time_of_day),
    }
    for horizon in HORIZONS:
        count_col = f"{horizon}_count"
        feature_cols[count_col] = ln(count_col)
        feature_cols[f"{horizon}_volume"] = log1p(f"{horizon}_volume")
        for name in ("size", "probes", "large"):
            feature_cols[f"{horizon}_mean_{name}"] = try_divide(
                f"{horizon}_{name}", count_col
            )
    return {name: column.cast("double") for name, column in feature_cols.items()}
