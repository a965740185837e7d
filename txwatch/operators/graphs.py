"""Graph algorithms over edge DataFrames with `source` and `target` columns.

Every iteration is materialized to shared storage, which truncates lineage and limits recomputation
after executor loss to one step. To avoid skew, a hub's edges are split into runs for each join and
are otherwise processed only by partial aggregation.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from txwatch.operators.runs import SkewSplits, find_skew_splits
from txwatch.settings import ROWS_PER_RUN
from txwatch.workspace import drop_materialized, materialize, materialize_with_metrics

OPPOSITE_ENDPOINT = {"source": "target", "target": "source"}


def find_hub_splits(edges: DataFrame, endpoint: str) -> SkewSplits:
    return find_skew_splits(edges, [endpoint], [OPPOSITE_ENDPOINT[endpoint]])


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.withColumns(
            {
                endpoint: col(opposite)
                for endpoint, opposite in OPPOSITE_ENDPOINT.items()
            }
        )
    )


def join_node_attribute(
    edges: DataFrame, nodes: DataFrame, attribute: str, graph_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Add `source_<attribute>` and `target_<attribute>` to each edge, dropping edges with an endpoint not in `nodes`."""
    joined_df = edges
    for endpoint, opposite in OPPOSITE_ENDPOINT.items():
        endpoint_df = nodes.select(
            *graph_keys,
            col("node").alias(endpoint),
            col(attribute).alias(f"{endpoint}_{attribute}"),
        )
        joined_df = find_skew_splits(edges, [*graph_keys, endpoint], [opposite]).join(
            joined_df, endpoint_df
        )
    return joined_df


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each cycle `first` -> `second` -> `third` -> `first` once. Edges must be distinct and have a `graph` id.

    Each cycle is enumerated from its lowest-degree node. No node has more than sqrt(2 * edges)
    higher-degree neighbours, which avoids a quadratic self-join on a hub's edges.
    """
    edges = materialize(edges, "edges")
    endpoints = array(
        *(
            struct(col(endpoint).alias("node"), lit(endpoint).alias("end"))
            for endpoint in OPPOSITE_ENDPOINT
        )
    )
    node_ranks = (
        edges.select("graph", inline(endpoints))
        .groupBy("graph", "node")
        .agg(
            F.count("*").alias("degree"),
            count_if(col("end") == "source").alias("n_out"),
        )
        .filter(col("n_out").between(1, col("degree") - 1))
        .withColumn("rank", struct("degree", "node"))
    )
    ranked_edges = join_node_attribute(edges, node_ranks, "rank", ("graph",))
    rank_increases = (col("source_rank") < col("target_rank")).alias("rises")
    ranked_edges = materialize(
        ranked_edges.select("graph", "source", "target", rank_increases), "ranked-edges"
    )
    out_edges = (
        ranked_edges.filter("rises").drop("rises").toDF("graph", "first", "second")
    )
    in_edges = (
        ranked_edges.filter("NOT rises").drop("rises").toDF("graph", "third", "first")
    )
    closing_edges = ranked_edges.drop("rises").toDF("graph", "second", "third")
    return out_edges.join(in_edges, ["graph", "first"]).join(
        closing_edges, ["graph", "second", "third"], "left_semi"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node`, its `component` (identified by the smallest node id) and the component's `size`.

    Each iteration contracts every node into the node with the smallest hash among itself and its
    neighbours. This shrinks any graph by a constant factor, including long chains. Once the remaining
    edges fit in one run, a single task resolves them in memory.
    """

    def deduplicate_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
        canonical_edges = raw_edges.select(
            least("source", "target"), greatest("source", "target")
        ).toDF("source", "target")
        unique_edges, metrics = materialize_with_metrics(
            canonical_edges.filter("source < target").distinct(),
            "edges",
            n=F.count("*"),
        )
        return unique_edges, metrics["n"]

    (edges, n_edges), contractions = deduplicate_edges(edges), []
    while n_edges > ROWS_PER_RUN.of(edges.sparkSession):
        priorities = (
            struct(
                xxhash64(endpoint, lit(len(contractions))).alias("lot"),
                col(endpoint).alias("id"),
            )
            for endpoint in OPPOSITE_ENDPOINT
        )
        leaders = (
            symmetrize_edges(edges)
            .groupBy(col("source").alias("node"))
            .agg(F.min(least(*priorities))["id"].alias("into"))
        )
        contractions.append(materialize(leaders, "merges"))
        contracted_edges = join_node_attribute(edges, contractions[-1], "into").select(
            "source_into", "target_into"
        )
        previous_edges, (edges, n_edges) = edges, deduplicate_edges(
            contracted_edges.toDF("source", "target")
        )
        drop_materialized(previous_edges)

    roots = edges.coalesce(1).mapInArrow(
        _find_roots_in_memory, "node BIGINT, root BIGINT"
    )
    for contraction in reversed(contractions):
        joined_df = find_skew_splits(contraction, ["into"], ["node"]).join(
            contraction, roots.withColumnRenamed("node", "into"), "left"
        )
        roots = materialize(
            joined_df.select("node", coalesce("root", "into").alias("root")), "roots"
        )
    if not contractions:
        roots = materialize(roots, "roots")
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return (
        find_skew_splits(roots, ["root"], ["node"]).join(roots, components).drop("root")
    )


def _find_roots_in_memory(batches):
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.stack([edges[endpoint].to_numpy() for endpoint in OPPOSITE_ENDPOINT]),
        return_inverse=True,
    )
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})


def personalized_pagerank(
    edges: DataFrame, nodes: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Add `rank` to `nodes` using weighted PageRank with restarts at the nodes marked `is_seed`.

    `edges` is read several times, so it should be materialized.
    """
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("_out")
    )
    is_seed, rank = col("is_seed"), col("rank")
    nodes, seed_metrics = materialize_with_metrics(
        nodes.join(out_weights, "node", "left"),
        "nodes",
        seeds=count_if(is_seed),
        passing=count_if(is_seed & col("_out").isNotNull()),
    )
    if not seed_metrics["seeds"]:
        return nodes.withColumn("rank", lit(0.0)).drop("_out")

    def distribute_to_seeds(mass: float) -> Column:
        return when(is_seed, mass / seed_metrics["seeds"]).otherwise(0.0)

    ranks = nodes.withColumn("rank", distribute_to_seeds(1.0))
    non_dangling_mass = seed_metrics["passing"] / seed_metrics["seeds"]
    with find_hub_splits(edges, "source").joining(
        edges.select(*OPPOSITE_ENDPOINT, "weight")
    ) as join_edges:
        for _ in range(iterations):
            rates = ranks.filter(rank > 0).select(
                col("node").alias("source"), (rank / col("_out")).alias("rate")
            )
            contributions = join_edges(rates).select(
                col("target").alias("node"),
                (damping * col("rate") * col("weight")).alias("rank"),
            )
            next_ranks = (
                nodes.withColumn(
                    "rank", distribute_to_seeds(1 - damping * non_dangling_mass)
                )
                .unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    bool_or(is_seed).alias("is_seed"),
                    F.max("_out").alias("_out"),
                    F.sum(rank).alias("rank"),
                )
            )
            non_dangling_sum = F.sum(when(col("_out").isNotNull(), rank).otherwise(0.0))
            previous_ranks, (ranks, rank_metrics) = ranks, materialize_with_metrics(
                next_ranks, "ranks", moving=non_dangling_sum
            )
            drop_materialized(previous_ranks)
            non_dangling_mass = rank_metrics["moving"]
    return ranks.drop("_out")


def detect_communities(edges: DataFrame, resolution: float) -> DataFrame:
    """Assign each `node` of a weighted graph a `community` by label propagation under the constant Potts model.

    A node joins the community that maximizes its total normalized edge weight to the members, minus
    `resolution` per member. The normalized weight (`tie`) is the edge weight divided by the geometric mean
    of its endpoints' weighted degrees. A node's squared normalized weights sum to at most 1, so hubs do not
    absorb their neighbours and community size does not grow with the graph. Only a pseudorandom subset of
    nodes is updated per iteration, which prevents label oscillation. Stops when no move improves the objective.
    """
    undirected_edges = materialize(
        symmetrize_edges(edges)
        .groupBy(*OPPOSITE_ENDPOINT)
        .agg(F.sum("weight").alias("weight")),
        "links",
    )
    nodes = materialize(
        undirected_edges.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("total")
        ),
        "nodes",
    )
    normalized_weight = col("weight") / sqrt("source_total") / sqrt("target_total")
    normalized_edges = materialize(
        join_node_attribute(undirected_edges, nodes, "total").select(
            *OPPOSITE_ENDPOINT, normalized_weight.alias("tie")
        ),
        "ties",
    )

    community_window = Window.partitionBy("community")
    labels = nodes.select("node", col("node").alias("community"), lit(1).alias("size"))
    with find_hub_splits(normalized_edges, "target").joining(
        normalized_edges
    ) as join_edges:
        for iteration in count():
            candidates = join_edges(labels.withColumnRenamed("node", "target"))
            candidates = candidates.select(
                col("source").alias("node"), "community", "size", "tie"
            )
            current_labels = labels.withColumns(
                {"size": col("size") - 1, "tie": lit(0.0), "own": col("community")}
            )
            ranking_key = struct("gain", col("own").isNotNull(), xxhash64("community"))
            should_update = pmod(F.hash("node", lit(iteration)), lit(3)) > 0
            next_labels = (
                candidates.unionByName(current_labels, allowMissingColumns=True)
                .groupBy("node", "community")
                .agg(
                    (F.sum("tie") - resolution * F.min("size"))
                    .cast("float")
                    .alias("gain"),
                    F.max("own").alias("own"),
                )
                .groupBy("node")
                .agg(
                    max_by("community", ranking_key).alias("best"),
                    F.max("own").alias("own"),
                )
                .withColumn(
                    "community", when(should_update, col("best")).otherwise(col("own"))
                )
                .withColumn("size", F.count("*").over(community_window))
            )
            n_improvable = count_if(col("best") != col("own"))
            previous_labels, (labels, metrics) = labels, materialize_with_metrics(
                next_labels, "labels", n_gaining=n_improvable
            )
            drop_materialized(previous_labels)
            if not metrics["n_gaining"]:
                break
    return labels.select(
        "node", F.min("node").over(community_window).alias("community"), "size"
    )
