"""Spending statistics per transaction, card and card type, independent of any rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    ln,
    min_by,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from txwatch.functions.aggregates import MEDIAN_RANKS
from txwatch.functions.alerts import window_mean, window_peak
from txwatch.functions.clock import DAY, HOUR, WEEK, created_date
from txwatch.functions.measures import amount_measures, count_of, max_of, min_of, sum_of
from txwatch.operators.deliveries import keep_last_deliveries
from txwatch.operators.quantiles import get_values_at_ranks
from txwatch.operators.running import running_totals
from txwatch.operators.runs import find_skew_splits
from txwatch.operators.windows import WindowSpec, trailing_span, add_window_totals
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS, WINDOW_INPUT_COLUMNS
from txwatch.workspace import materialize, resolve_output_folder, write_table

HORIZONS = {"1h": HOUR, "1d": DAY, "7d": WEEK}
AMOUNT_BIN_EDGES = (0, 10, 25, 50, 100, 250, 1000)

# 2 ** 14 registers use at most 16 kB and give a relative standard error below 1%.
SKETCH_PRECISION = 14
# A quantile's rank error is at most the number of amounts divided by this value.
QUANTILE_ACCURACY = 10_000


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean and maximum over the trailing hour, day and week as of each transaction's arrival."""
    inputs = Inputs(spark, data_dir)
    spec = WindowSpec(
        CARD_KEYS,
        {name: trailing_span(seconds) for name, seconds in HORIZONS.items()},
        amount_measures(),
    )
    windowed_df = add_window_totals(
        inputs.transactions.select(*WINDOW_INPUT_COLUMNS), spec, inputs.card_cuts
    )
    features = []
    for horizon in HORIZONS:
        features += [
            col(f"{horizon}_count").alias(f"count_{horizon}"),
            col(f"{horizon}_sum").alias(f"sum_{horizon}"),
            window_mean(horizon).alias(f"avg_{horizon}"),
            window_peak(horizon).alias(f"max_{horizon}"),
        ]
    return windowed_df.select("seq", *features)


def user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write spending statistics per user and card type to `profiles`, using the latest version of each payment."""
    latest_df = keep_last_deliveries(Inputs(spark, data_dir).transactions)
    payments_df = materialize(
        latest_df.select(*CARD_KEYS, "receiver", "amount", "created_at"), "payments"
    )
    stats_df = payments_df.groupBy(*CARD_KEYS).agg(
        count("*").alias("n_payments"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").cast("double").alias("max_amount"),
        count_distinct(created_date()).alias("n_active_days"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    top_receiver = min_by("receiver", struct(-col("count"), "receiver"))
    receiver_counts_df = payments_df.groupBy(*CARD_KEYS, "receiver").count()
    receivers_df = receiver_counts_df.groupBy(*CARD_KEYS).agg(
        count("*").alias("n_receivers"), top_receiver.alias("top_receiver")
    )
    amount_counts_df = payments_df.groupBy(*CARD_KEYS, "amount").count()
    median_bounds_df = get_values_at_ranks(
        amount_counts_df,
        CARD_KEYS,
        "amount",
        MEDIAN_RANKS,
        find_skew_splits(payments_df, CARD_KEYS, ["amount"]),
    )

    profiles_df = stats_df.join(receivers_df, list(CARD_KEYS)).join(
        median_bounds_df, list(CARD_KEYS)
    )
    profiles_df = profiles_df.select(
        *CARD_KEYS,
        "n_payments",
        "total_amount",
        (sum(col(name).cast("double") for name in MEDIAN_RANKS) / 2).alias(
            "median_amount"
        ),
        "max_amount",
        "n_receivers",
        "top_receiver",
        "n_active_days",
        "first_created_at",
        "last_created_at",
    )
    return write_table(
        profiles_df, f"{resolve_output_folder(spark, output_dir)}/profiles"
    )


def personal_baseline_outliers(
    spark: SparkSession,
    data_dir: str,
    least_history: int = 10,
    least_z_score: float = 4.0,
) -> DataFrame:
    """Return payments more than `least_z_score` standard deviations above the mean of the card's prior payments.

    The variance uses a running sum of Welford's non-negative increments. Unlike a difference of sums
    of squares, this is numerically stable when amounts are large and close together.
    """
    inputs = Inputs(spark, data_dir)
    amount = col("amount").cast("double")
    n = col("n_before")
    mean = col("baseline_mean")
    measures = {
        "n_before": count_of(),
        "total": sum_of(amount),
        "least": min_of(amount),
        "most": max_of(amount),
    }
    df = inputs.transactions.select("seq", *CARD_KEYS, "amount")
    df = running_totals(df, CARD_KEYS, ["seq"], before=measures, cuts=inputs.card_cuts)
    df = inputs.card_cuts.store_if_cut(
        df.withColumn("baseline_mean", col("total") / n).drop("total"), "means"
    )
    sum_squared_deviations = sum_of((amount - mean) * (amount - mean) * n / (n + 1))
    return (
        running_totals(
            df,
            CARD_KEYS,
            ["seq"],
            before={"scatter": sum_squared_deviations},
            cuts=inputs.card_cuts,
        )
        .withColumn("baseline_stddev", sqrt(try_divide("scatter", n - 1)))
        .withColumn("z_score", try_divide(amount - mean, "baseline_stddev"))
        .filter(
            (n >= least_history)
            & (col("least") < col("most"))
            & (col("z_score") > least_z_score)
        )
        .select(
            "seq",
            *CARD_KEYS,
            "amount",
            "n_before",
            "baseline_mean",
            "baseline_stddev",
            "z_score",
        )
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week population stability index (PSI) of amounts per card type."""
    bins = range(len(AMOUNT_BIN_EDGES) + 1)
    bin_index = sum((col("amount") >= edge).cast("int") for edge in AMOUNT_BIN_EDGES)
    weekly_df = (
        Inputs(spark, data_dir)
        .transactions.withColumn("bin", bin_index)
        .groupBy("card_type", trunc(created_date(), "week").alias("week_start"))
        .agg(
            count("*").alias("n_transactions"),
            array(
                *(
                    (count_if(col("bin") == i) + 1) / (count("*") + len(bins))
                    for i in bins
                )
            ).alias("shares"),
        )
    )

    def lag_column(name: str) -> Column:
        return lag(name).over(Window.partitionBy("card_type").orderBy("week_start"))

    previous_week_shares = when(
        lag_column("week_start") == date_sub("week_start", 7), lag_column("shares")
    )
    psi_terms = zip_with(
        "shares", "week_before", lambda curr, prev: (curr - prev) * ln(curr / prev)
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias(
        "stability_index"
    )
    return weekly_df.withColumn("week_before", previous_week_shares).select(
        "card_type", "week_start", "n_transactions", psi
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and rolling seven-day distinct user counts per card type.

    Writes one HyperLogLog sketch per card type and day to `user_sketches`; seven-day counts use their unions.
    """
    daily_df = (
        Inputs(spark, data_dir)
        .transactions.groupBy("card_type", created_date().alias("created_day"))
        .agg(
            count("*").alias("n_transactions"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    sketches_df = write_table(
        daily_df, f"{resolve_output_folder(spark, output_dir)}/user_sketches"
    )
    window_7d = (
        Window.partitionBy("card_type")
        .orderBy(unix_date("created_day"))
        .rangeBetween(-6, 0)
    )
    return sketches_df.select(
        "card_type",
        "created_day",
        "n_transactions",
        hll_sketch_estimate("sketch").alias("users_1d"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window_7d)).alias("users_7d"),
    )


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    per_milles: tuple[int, ...] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per card type, as a quick guide for setting limits."""
    quantiles = percentile_approx(
        "amount", [per_mille / 1000 for per_mille in per_milles], QUANTILE_ACCURACY
    )
    return (
        Inputs(spark, data_dir)
        .transactions.groupBy("card_type")
        .agg(count("*").alias("n_transactions"), quantiles.alias("quantiles"))
        .select(
            "card_type",
            "n_transactions",
            posexplode("quantiles").alias("place", "amount"),
        )
        .select(
            "card_type",
            get(lit(list(per_milles)), "place").alias("per_mille"),
            "n_transactions",
            "amount",
        )
    )
