"""Detection of fraud patterns that per-card sum and average thresholds miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from txwatch.functions.clock import DAY, HOUR, MINUTE, period_index
from txwatch.functions.measures import count_of, max_of, min_of, sum_of
from txwatch.operators.deliveries import keep_first_deliveries
from txwatch.operators.graphs import find_directed_triangles
from txwatch.operators.running import asof_join, running_totals
from txwatch.operators.runs import find_skew_splits
from txwatch.operators.window_distinct import window_distinct
from txwatch.plans.inputs import Inputs
from txwatch.schemas import CARD_KEYS
from txwatch.workspace import materialize

RING_COLUMNS = ("account_a", "account_b", "account_c")
LEGS = tuple(zip(RING_COLUMNS, RING_COLUMNS[1:] + RING_COLUMNS[:1]))
EDGE_KEYS = ("source", "target")


def receiver_fan_in(
    spark: SparkSession, data_dir: str, duration: int = HOUR, least_payers: int = 3
) -> DataFrame:
    """Find payments whose receiver had at least `least_payers` distinct payers in the trailing `duration` seconds."""
    payments = Inputs(spark, data_dir).transactions.select(
        "seq", "receiver", "user_id", "created_at", "amount"
    )
    return (
        window_distinct(
            payments,
            ["receiver"],
            "user_id",
            duration,
            {"count": count_of(), "sum": sum_of("amount")},
        )
        .withColumnsRenamed(
            {"window_distinct": "n_payers", "window_count": "n_payments"}
        )
        .filter(col("n_payers") >= least_payers)
        .select("seq", "receiver", "n_payers", "n_payments", "window_sum")
    )


def card_testing_sequences(
    spark: SparkSession,
    data_dir: str,
    duration: int = 10 * MINUTE,
    largest_probe: float = 2.0,
    least_probes: int = 3,
    least_amount: float = 100.0,
) -> DataFrame:
    """Detect card testing: large payments made shortly after several small probe payments on the same card."""
    is_probe = col("amount").between(0, largest_probe)
    is_large = col("amount") >= least_amount
    payments = keep_first_deliveries(Inputs(spark, data_dir).transactions).filter(
        is_probe | is_large
    )
    payments = payments.select(
        "seq",
        *CARD_KEYS,
        "created_at",
        "amount",
        when(is_probe, col("receiver")).alias("probed"),
    )
    probe_measures = {
        "probes": count_of(is_probe),
        "first_probe": min_of(when(is_probe, col("created_at"))),
    }
    return (
        window_distinct(
            materialize(payments, "probes"),
            CARD_KEYS,
            "probed",
            duration,
            probe_measures,
        )
        .filter(is_large & (col("window_probes") >= least_probes))
        .select(
            "seq",
            *CARD_KEYS,
            "amount",
            col("window_probes").alias("n_probes"),
            col("window_distinct").alias("n_probe_receivers"),
            col("window_first_probe").alias("first_probe_at"),
        )
    )


def pass_through_payments(
    spark: SparkSession,
    data_dir: str,
    within_seconds: int = DAY,
    least_share: float = 0.75,
) -> DataFrame:
    """Find transfers that forward most of the account's latest incoming transfer, a money mule indicator."""
    transfers = materialize(Inputs(spark, data_dir).transfers().drop("id"), "transfers")
    transfers = transfers.withColumn("amount", col("amount").cast("double"))
    incoming = transfers.select(
        col("receiver").alias("account"),
        "created_at",
        col("seq").alias("source_seq"),
        col("user_id").alias("source_user"),
        col("created_at").alias("received_at"),
        col("amount").alias("received"),
    )
    amount = col("amount")
    received = col("received")
    return (
        asof_join(
            transfers.withColumnRenamed("user_id", "account"),
            incoming,
            ["account"],
            "created_at",
            strict=True,
        )
        .withColumns(
            {
                "held_seconds": col("created_at") - col("received_at"),
                "passed_share": amount / received,
            }
        )
        .filter(
            (col("held_seconds") <= within_seconds)
            & amount.between(least_share * received, received)
        )
        .select(
            "seq",
            "account",
            "receiver",
            "source_seq",
            "source_user",
            "held_seconds",
            "passed_share",
        )
    )


def round_trip_payments(
    spark: SparkSession, data_dir: str, within_seconds: int = DAY
) -> DataFrame:
    """Find three-account rings in which a sequence of transfers returns to its origin in at most `within_seconds`.

    Candidate rings are first found as directed triangles over the distinct account pairs in each two-period
    window. Individual transfers are then matched starting from the ring's leg with the fewest transfers. Each
    second-leg transfer and the earliest third-leg transfer after it define a range of valid starting transfers,
    which is counted with running totals instead of being enumerated.
    """
    legs = (
        Inputs(spark, data_dir)
        .transfers()
        .groupBy("user_id", "receiver", "created_at")
        .count()
    )
    legs = materialize(legs.toDF(*EDGE_KEYS, "at", "n"), "legs")
    legs = materialize(
        running_totals(legs, EDGE_KEYS, ["at"], through={"n_through": sum_of("n")}),
        "counted-legs",
    )

    def join_leg(
        trips: DataFrame, name: str, leg_index: int, asof_time: Column, later: bool
    ) -> DataFrame:
        return materialize(
            _join_nearest_transfer(
                trips, legs, name, LEGS[leg_index], asof_time, later
            ),
            "trips",
        )

    sparsest = materialize(_find_sparsest_legs(legs, within_seconds), "sparsest-legs")
    leg_time = col("at")
    from_first = _join_nearest_transfer(
        sparsest.filter("leg = 0"), legs, "second", LEGS[1], leg_time + 1, later=True
    )
    max_time = when(col("leg") == 1, leg_time).otherwise(leg_time - 1)
    from_others = _join_nearest_transfer(
        sparsest.filter("leg > 0"), legs, "second", LEGS[1], max_time, later=False
    )
    trips = materialize(
        from_first.unionByName(from_others)
        .select(*RING_COLUMNS, "second.at")
        .distinct(),
        "trips",
    )
    trips = join_leg(trips, "third", 2, leg_time + 1, later=True)
    trips = join_leg(
        trips, "first_start", 0, col("third.at") - within_seconds, later=True
    )
    trips = join_leg(
        trips.filter(col("first_start.at") < leg_time),
        "last_start",
        0,
        leg_time - 1,
        later=False,
    )

    trips = running_totals(
        trips,
        RING_COLUMNS,
        ["at"],
        before={"n_counted": max_of("last_start.n_through")},
    )
    n_excluded = greatest(
        "n_counted", col("first_start.n_through") - col("first_start.n")
    )
    return trips.groupBy(*RING_COLUMNS).agg(
        F.sum(col("last_start.n_through") - n_excluded).alias("n_starts"),
        F.min("first_start.at").alias("first_started_at"),
        F.min(col("third.at") - col("last_start.at")).alias("shortest_seconds"),
    )


def _find_sparsest_legs(legs: DataFrame, within_seconds: int) -> DataFrame:
    """Return the `leg` with the fewest distinct transfer times, and those times (`at`), per ring and two-period window."""
    period = period_index(col("at"), within_seconds)
    join_keys = ["graph", *EDGE_KEYS]
    bucketed = legs.select(
        explode(array(period, period - 1)).alias("graph"), *EDGE_KEYS, "at"
    )
    edges = materialize(bucketed.groupBy(*join_keys).count(), "links")

    node_cols = ("first", "second", "third")
    rotations = (
        struct(lit(shift).alias("turn"), *_rotate_columns(node_cols, shift, EDGE_KEYS))
        for shift in range(3)
    )
    ring_edges = materialize(
        find_directed_triangles(edges.drop("count")).select(
            "*", inline(array(*rotations))
        ),
        "ring-sides",
    )
    min_edge = F.min(struct("count", "turn", *EDGE_KEYS)).alias("fewest")
    sparsest = (
        find_skew_splits(ring_edges, join_keys, node_cols)
        .join(ring_edges, edges)
        .groupBy("graph", *node_cols)
        .agg(min_edge)
    )
    leg_times = find_skew_splits(bucketed, join_keys, ["at"]).join(
        bucketed, sparsest.select("graph", *node_cols, "fewest.*")
    )

    def rotate_ring(shift: int) -> Column:
        return struct(
            *_rotate_columns(node_cols, shift, RING_COLUMNS),
            pmod(col("turn") - shift, lit(3)).alias("leg"),
        )

    return leg_times.select(inline(array(*map(rotate_ring, range(3)))), "at")


def _rotate_columns(
    columns: tuple[str, ...], shift: int, names: tuple[str, ...]
) -> list[Column]:
    return [
        col(column).alias(name)
        for column, name in zip(columns[shift:] + columns[:shift], names)
    ]


def _join_nearest_transfer(
    trips: DataFrame,
    legs: DataFrame,
    name: str,
    join_keys: tuple[str, str],
    asof_time: Column,
    later: bool,
) -> DataFrame:
    """Join as `name` the nearest transfer at or before `asof_time` (at or after if `later`), dropping unmatched trips."""
    sign = -1 if later else 1
    candidates = legs.select(
        *EDGE_KEYS, sign * col("at"), struct("at", "n", "n_through")
    ).toDF(*join_keys, "moment", name)
    joined = asof_join(
        trips.withColumn("moment", sign * asof_time), candidates, join_keys, "moment"
    )
    return joined.filter(col(name).isNotNull()).drop("moment")
