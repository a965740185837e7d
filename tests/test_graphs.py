import random
from collections import Counter, defaultdict
from itertools import permutations

from txwatch.operators.graphs import (
    connected_components,
    find_directed_triangles,
    find_hub_splits,
    personalized_pagerank,
    detect_communities,
)
from txwatch.settings import ROWS_PER_RUN, overridden
from txwatch.workspace import materialize, create_small_dataframe

EDGE_SCHEMA = "source BIGINT, target BIGINT"


def test_connected_components_of_chain_star_and_pairs(spark):
    chain = random.Random(0).sample(range(300), 300)
    components = [chain, [1000, *range(900, 1000)], [-7, 2**62], [2000, 2001]]
    star = [(1000, leaf) for leaf in range(900, 1000)]
    pairs = [(2**62, -7), (2000, 2001), (2001, 2000)]
    edges = [*zip(chain, chain[1:]), *star, *pairs]
    expected = sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )
    for rows_per_run in (40, ROWS_PER_RUN.default):
        with overridden(spark, {ROWS_PER_RUN.key: rows_per_run}):
            assert (
                sorted(
                    connected_components(
                        create_small_dataframe(
                            spark, [*edges, (5000, 5000)], EDGE_SCHEMA
                        )
                    ).collect()
                )
                == expected
            )


def test_each_directed_triangle_is_found_once(spark, short_runs):
    rng = random.Random(1)
    edges = {(rng.randrange(2), *rng.sample(range(14), 2)) for _ in range(150)}
    edges |= {edge for leaf in range(1, 150) for edge in ((0, 0, leaf), (0, leaf, 0))}
    actual = find_directed_triangles(
        create_small_dataframe(spark, list(edges), f"graph BIGINT, {EDGE_SCHEMA}")
    ).collect()

    def canonicalize_cycle(graph, a, b, c):
        return graph, *min((a, b, c), (b, c, a), (c, a, b))

    expected = {
        canonicalize_cycle(graph, a, b, c)
        for graph in range(2)
        for a, b, c in permutations(range(14), 3)
        if {(graph, a, b), (graph, b, c), (graph, c, a)} <= edges
    }
    assert sorted(
        canonicalize_cycle(row.graph, row.first, row.second, row.third)
        for row in actual
    ) == sorted(expected)


def test_personalized_pagerank_is_zero_without_seeds(spark):
    edges_df = create_small_dataframe(
        spark, [(1, 2, 1.0)], f"{EDGE_SCHEMA}, weight DOUBLE"
    )
    nodes_df = create_small_dataframe(
        spark, [(1, False), (2, False)], "node BIGINT, is_seed BOOLEAN"
    )
    assert [
        row.rank
        for row in personalized_pagerank(edges_df, nodes_df, 0.85, 10).collect()
    ] == [0, 0]


def test_detect_communities_separates_cliques_linked_by_a_hub(spark):
    cliques = [range(start, start + 5) for start in range(10, 410, 10)]
    edges = [(a, b, 3) for clique in cliques for a, b in permutations(clique, 2)]
    edges += [(1000, node, 1) for clique in cliques for node in clique]
    edges += [(left[0], right[1], 1) for left, right in zip(cliques, cliques[1:])]
    actual = detect_communities(
        create_small_dataframe(spark, edges, f"{EDGE_SCHEMA}, weight BIGINT"),
        resolution=0.005,
    ).collect()
    assert {row.node: row.community for row in actual if row.node != 1000} == {
        n: c[0] for c in cliques for n in c
    }


def test_community_assignments_are_locally_optimal(spark):
    rng = random.Random(2)
    weights = Counter()
    weighted_degrees = Counter()
    edges = [(*rng.sample(range(400), 2), rng.randint(1, 5)) for _ in range(1200)]
    for source, target, weight in edges:
        weights.update({(source, target): weight, (target, source): weight})
        weighted_degrees.update({source: weight, target: weight})
    actual = detect_communities(
        create_small_dataframe(spark, edges, f"{EDGE_SCHEMA}, weight BIGINT"),
        resolution=0.005,
    ).collect()
    community_by_node = {row.node: row.community for row in actual}
    affinities = defaultdict(Counter)
    sizes = Counter(community_by_node.values())
    for (node, neighbor), weight in weights.items():
        affinities[node][community_by_node[neighbor]] += (
            weight / (weighted_degrees[node] * weighted_degrees[neighbor]) ** 0.5
        )
    for node, current_label in community_by_node.items():
        gains = {
            label: affinities[node][label]
            - 0.005 * (sizes[label] - (label == current_label))
            for label in (current_label, *affinities[node])
        }
        assert gains[current_label] >= max(gains.values()) - 1e-6


def test_edge_join_on_large_graph_does_not_broadcast(spark):
    edges_df = materialize(
        spark.range(3000).selectExpr("id AS source", "id + 1 AS target"), "edges"
    )
    labels_df = materialize(
        spark.range(1000).selectExpr("id AS target", "id % 7 AS label"), "labels"
    )
    with overridden(spark, {ROWS_PER_RUN.key: 20}), find_hub_splits(
        edges_df, "target"
    ).joining(edges_df) as join_edges:
        joined_df = join_edges(labels_df)
        assert sorted(joined_df.collect()) == [
            (target, target - 1, target % 7) for target in range(1, 1000)
        ]
        assert (
            "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
