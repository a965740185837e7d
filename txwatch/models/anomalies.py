"""Unsupervised anomaly scoring to surface fraud patterns not yet covered by rules or analyst verdicts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    ln,
    log2,
    map_from_arrays,
    pmod,
    signum,
    struct,
    try_divide,
    try_element_at,
    when,
)

from txwatch.functions.clock import DAY, HOUR
from txwatch.functions.measures import count_of
from txwatch.models.features import feature_input, feature_windows, log_amount
from txwatch.operators.running import running_totals
from txwatch.operators.runs import find_skew_splits
from txwatch.operators.windows import add_window_totals
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS
from txwatch.workspace import materialize, resolve_output_folder, write_table

ANOMALY_FEATURES = ("amount", "change", "pace", "receiver", "hour")


def _log2_bin(count: Column | str) -> Column:
    return floor(log2(count))


def bin_features(inputs: Inputs) -> DataFrame:
    """Bin each transaction's anomaly features. Log-scale binning limits the bins to a few hundred at most.

    The features are the amount, its increase over the card's average for the past week, the card's
    velocity in the last few minutes relative to its weekly rate, the receiver's transaction history
    with this payer and with all payers, and the hour of day.
    """
    df = feature_input(inputs.transactions, "receiver")
    window_totals = add_window_totals(df, feature_windows(), inputs.card_cuts)
    df = window_totals.select(*df.columns, "minutes_count", "week_count", "week_size")
    for name, keys in {
        "n_from_payer": ["user_id", "receiver"],
        "n_from_all": ["receiver"],
    }.items():
        splits = find_skew_splits(inputs.deliveries, keys)
        df = running_totals(
            splits.store_if_cut(df, "paced"),
            keys,
            ["seq"],
            through={name: count_of()},
            cuts=splits,
        )

    avg_log_amount = try_divide(col("week_size") - log_amount(), col("week_count") - 1)
    expected_count = 1 + col("week_count") / 1000
    bins = {
        "amount": floor(signum("amount") * log_amount() * 2),
        "change": floor(greatest(log_amount() - avg_log_amount, lit(0)) * 2),
        "pace": _log2_bin(
            greatest(ceil(col("minutes_count") / expected_count), lit(1))
        ),
        "receiver": when(col("n_from_payer") > 1, -1).otherwise(
            floor(_log2_bin("n_from_all") / 4)
        ),
        "hour": floor(pmod("created_at", lit(DAY)) / HOUR),
    }
    return df.select(
        "seq",
        "id",
        *CARD_KEYS,
        *(bins[feature].cast("int").alias(feature) for feature in ANOMALY_FEATURES),
    )


def _rarity_scores(histograms: DataFrame) -> Column:
    """Score each feature as ln(most frequent bin's count / this row's bin count), with add-one smoothing."""
    counts = {feature: Counter() for feature in ANOMALY_FEATURES}
    for feature, bin_id, count in histograms.collect():
        counts[feature][bin_id] = count

    def score_feature(feature: str, bins: Counter) -> Column:
        lookup = map_from_arrays(
            lit(list(bins)).cast("array<int>"),
            lit(list(bins.values())).cast("array<long>"),
        )
        bin_count = coalesce(try_element_at(lookup, feature), lit(0))
        max_count = max(bins.values(), default=0)
        return struct(
            ln((max_count + 1) / (bin_count + 1)).alias("size"),
            lit(feature).alias("trait"),
        )

    return array(*(score_feature(feature, bins) for feature, bins in counts.items()))


def anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each transaction's histogram-based outlier score (HBOS) from the rarity of its feature values.

    A score of 0 is the least anomalous. `strangest_trait` points analysts to the top contributing feature,
    and the fitted `histograms` are written out for inspection.
    """
    binned = materialize(bin_features(Inputs(spark, data_dir)), "traits")
    histograms = (
        binned.unpivot([], list(ANOMALY_FEATURES), "trait", "bin")
        .groupBy("trait", "bin")
        .count()
    )
    histograms = write_table(
        histograms, f"{resolve_output_folder(spark, output_dir)}/histograms"
    )
    return binned.withColumn("surprises", _rarity_scores(histograms)).select(
        "seq",
        "id",
        *CARD_KEYS,
        sum(col("surprises")[i]["size"] for i in range(len(ANOMALY_FEATURES))).alias(
            "anomaly_score"
        ),
        array_max("surprises")["trait"].alias("strangest_trait"),
    )
