"""Payment graph analysis, used to group related fraud into a single investigation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from txwatch.functions.clock import DAY
from txwatch.functions.measures import min_of, sum_of
from txwatch.operators.graphs import (
    connected_components,
    join_node_attribute,
    find_hub_splits,
    personalized_pagerank,
    detect_communities,
)
from txwatch.operators.lookup import join_lookup
from txwatch.operators.running import running_totals
from txwatch.operators.runs import find_skew_splits
from txwatch.operators.windows import WindowSpec, trailing_span, add_window_totals
from txwatch.plans.inputs import Inputs
from txwatch.workspace import materialize, materialize_with_metrics


def _filter_user_edges(edges: DataFrame, inputs: Inputs) -> DataFrame:
    """Drop edges to merchants, defined as accounts with no outgoing transactions."""
    edges = materialize(edges, "edges")
    users = inputs.transactions.select(col("user_id").alias("target")).distinct()
    return find_hub_splits(edges, "target").join(edges, users, "left_semi")


def alert_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by payments that triggered alerts."""
    inputs = Inputs(spark, data_dir)
    edges = (
        inputs.alerts("receiver")
        .select("user_id", "receiver")
        .toDF("source", "target")
        .distinct()
    )
    components = connected_components(_filter_user_edges(edges, inputs))
    return components.select("node", "component", "size").toDF(
        "account", "network_id", "network_size"
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Score accounts for review using amount-weighted personalized PageRank, seeded with receivers of confirmed fraud."""
    inputs = Inputs(spark, data_dir)
    edges = (
        inputs.with_verdicts(inputs.payments(), "left")
        .groupBy(col("user_id").alias("source"), col("receiver").alias("target"))
        .agg(
            F.sum("amount").alias("weight"),
            (count_if("is_fraud") > 0).alias("has_fraud"),
        )
    )
    edges = materialize(edges, "payment-edges")
    endpoints = (
        edges.select("target", "has_fraud")
        .union(edges.select("source", lit(False)))
        .toDF("node", "is_seed")
    )
    accounts = endpoints.groupBy("node").agg(bool_or("is_seed").alias("is_seed"))
    ranked = personalized_pagerank(edges, accounts, damping, iterations)
    return ranked.select("node", "is_seed", "rank").toDF("account", "is_source", "risk")


def fraud_money_trail(
    spark: SparkSession, data_dir: str, most_hops: int = 5, within_seconds: int = DAY
) -> DataFrame:
    """Trace transfers downstream of confirmed fraud, each made at most `within_seconds` after the previous hop.

    This is a breadth-first search. Each hop uses one trailing window per account to match unvisited transfers
    against the frontier. Only accounts paid in the previous hop are processed, and transfers are never
    joined pairwise.
    """
    inputs = Inputs(spark, data_dir)
    columns = ("seq", "user_id", "receiver", "amount", "created_at")
    transfers = inputs.with_verdicts(inputs.transfers(), "left")
    transfers = materialize(transfers.select(*columns, "is_fraud"), "transfers")
    frontier = transfers.filter("is_fraud").select(
        *columns, col("seq").alias("origin_seq")
    )
    candidates = transfers.filter("is_fraud IS NOT TRUE").select(*columns)
    is_visited = col("origin_seq").isNotNull()
    start, end = trailing_span(within_seconds)
    lookback_spec = WindowSpec(
        keys=["account"],
        spans={"paid": (when(~is_visited, start), end - 1)},
        measures={"origin": min_of("origin_seq")},
        order=["is_waiting", "seq"],
    )

    hop_dfs = [frontier.withColumn("hops", lit(0))]
    with find_skew_splits(candidates, ["user_id"]).joining(
        candidates
    ) as join_candidates:
        for hops in range(1, most_hops + 1):
            outgoing = join_candidates(
                frontier.select(col("receiver").alias("user_id")).distinct()
            )
            unvisited = outgoing.join(
                reduce(DataFrame.unionByName, hop_dfs).select("seq"), "seq", "left_anti"
            )
            account = when(is_visited, col("receiver")).otherwise(col("user_id"))
            combined = frontier.unionByName(unvisited, allowMissingColumns=True)
            combined = materialize(
                combined.withColumns({"account": account, "is_waiting": ~is_visited}),
                "hop",
            )
            matched = add_window_totals(combined, lookback_spec).filter(
                "is_waiting AND paid_origin IS NOT NULL"
            )
            frontier = matched.select(*columns, col("paid_origin").alias("origin_seq"))
            frontier, metrics = materialize_with_metrics(
                frontier, "trail", n=count("*")
            )
            if not metrics["n"]:
                break
            hop_dfs.append(frontier.withColumn("hops", lit(hops)))
    return reduce(DataFrame.unionByName, hop_dfs).select(
        "seq", "user_id", "receiver", "amount", "hops", "origin_seq"
    )


def payment_communities(
    spark: SparkSession,
    data_dir: str,
    resolution: float = 0.005,
    prior_payments: int = 10,
) -> DataFrame:
    """Detect communities in the user-to-user payment graph and rank them by fraud rate.

    Returns one row per account with its community's metrics. `fraud_rate` is the fraction of intra-community
    payments confirmed as fraud, smoothed by adding `prior_payments` to the denominator so that a single
    fraudulent payment does not look like a fraud ring. Rank 1 has the highest rate, and ties share a rank.
    """
    inputs = Inputs(spark, data_dir)
    edges = (
        inputs.with_verdicts(inputs.payments(), "left")
        .groupBy(col("user_id").alias("source"), col("receiver").alias("target"))
        .agg(
            count("*").alias("weight"),
            count_if("is_fraud").alias("n_fraud"),
            F.sum(when(col("is_fraud"), col("amount")).otherwise(0.0)).alias(
                "fraud_amount"
            ),
        )
    )
    edges = materialize(_filter_user_edges(edges, inputs), "user-edges")
    members = materialize(detect_communities(edges, resolution), "members")

    community_totals = (
        join_node_attribute(edges, members, "community")
        .filter(col("source_community") == col("target_community"))
        .groupBy(col("source_community").alias("community"))
        .agg(
            F.sum("weight").alias("n_payments"),
            *(F.sum(name).alias(name) for name in ("n_fraud", "fraud_amount")),
        )
    )
    rate = col("n_fraud") / (col("n_payments") + prior_payments)
    scored = materialize(
        members.join(community_totals, "community", "left")
        .fillna(0)
        .withColumn("fraud_rate", rate),
        "rated",
    )
    rate_counts = materialize(
        scored.filter("node = community").groupBy("fraud_rate").count(), "rates"
    )
    ranks = running_totals(
        rate_counts, [], ["fraud_rate"], onward={"n_as_high": sum_of("count")}
    )
    ranks = ranks.select(
        "fraud_rate", (col("n_as_high") - col("count") + 1).alias("community_rank")
    )
    return join_lookup(scored, ranks, ["fraud_rate"]).select(
        col("node").alias("account"),
        col("community").alias("community_id"),
        "community_rank",
        col("size").alias("n_members"),
        "n_payments",
        "n_fraud",
        "fraud_amount",
        "fraud_rate",
    )
