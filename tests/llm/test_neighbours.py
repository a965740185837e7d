from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import read_rows
from txwatch.llm.neighbours import (
    RandomProjectionForest,
    find_nearest_neighbours,
    route_to_cells,
)
from txwatch.llm.queries import nearest_vectors

NAN, INF = float("nan"), float("inf")


def compute_recall(neighbours, vectors):
    """Return recall@10 against brute-force search, asserting that scores are exact and ranks are in order."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(neighbours, key=lambda row: row.rank):
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 100))
    for query_id, rows in neighbours_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            sorted(distances[row.vec_id] for row in rows), abs=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(neighbours_by_query))


def test_recall_on_uniform_vectors_across_shards_and_blocks(spark):
    vectors = (
        np.random.default_rng(1)
        .standard_normal((6000, 64))
        .astype(np.float32)
        .astype(float)
    )
    df = table(spark, enumerate(vectors.tolist()), "embeddings")
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 100 = 0"), shard_rows=2500, block_queries=40
    ).collect()
    assert compute_recall(neighbours, vectors) >= 0.95


def test_clustered_vectors_need_few_leaves():
    rng = np.random.default_rng(2)
    points = np.repeat(
        rng.standard_normal((200, 32)), 20, axis=0
    ) + 0.02 * rng.standard_normal((4000, 32))
    assert (
        RandomProjectionForest(
            points, n_trees=8, leaf_rows=32, seed=0
        ).leaves_for_recall(10, 0.98)
        == 8
    )


def test_queries_on_clustered_vectors_probe_few_cells_and_maintain_recall(spark):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((150, 32)).repeat(
        40, axis=0
    ) + 0.1 * rng.standard_normal((6000, 32))
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    df = table(spark, enumerate(vectors.tolist()), "embeddings")
    queries_df = df.filter("vec_id % 100 = 0")

    candidates_df = df.selectExpr("vec_id AS id", "embedding", "false AS is_probe")
    probes_df = queries_df.selectExpr("vec_id AS id", "embedding", "true AS is_probe")
    assignments = (
        route_to_cells(candidates_df, probes_df, 10, 0.99, 100, 4000, 0)
        .select("id", "cell", "is_probe")
        .collect()
    )
    assert sorted(row.id for row in assignments if not row.is_probe) == list(
        range(6000)
    )
    assert (
        sum(row.is_probe for row in assignments) / 60
        <= len({row.cell for row in assignments}) / 5
    )
    assert (
        compute_recall(
            find_nearest_neighbours(
                df, queries_df, shard_rows=100, sample_rows=4000
            ).collect(),
            vectors,
        )
        >= 0.95
    )


def test_duplicate_ids_are_returned_once_at_minimum_distance(spark):
    rows = [(index % 3, [float(index), 1.0]) for index in range(1, 200)]
    df = table(spark, rows, "embeddings")
    query_df = table(spark, [(9, [100.25, 1.0])], "embeddings")
    neighbours = find_nearest_neighbours(df, query_df, shard_rows=20).collect()
    assert sorted(map(tuple, neighbours)) == [
        (9, 1, 1, 0.25),
        (9, 2, 2, 0.75),
        (9, 3, 0, 1.25),
    ]


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id(spark):
    random_vectors = np.random.default_rng(3).standard_normal((300, 8)).tolist()
    df = table(spark, enumerate([[1.0] * 8] * 600 + random_vectors), "embeddings")
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id IN (2, 500)"), k=3, shard_rows=200
    ).collect()
    assert [row.vec_id for row in sorted(neighbours)] == [0, 1, 3, 0, 1, 2]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [1.0, -INF]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1.0, 0.0]),
        (11, [4.0, 4.0]),
        (12, [1.0, 0.0, 0.0]),
    ]
    rows = with_conflicting_columns(
        table(spark, [*rows, (10, [1.0, 0.0]), (11, [4.0, 4.0])], "embeddings"),
        "score",
        "rank",
    )
    assert sorted(map(tuple, find_nearest_neighbours(rows, rows).collect())) == [
        (10, 1, 11, 5.0),
        (11, 1, 10, 5.0),
    ]


def test_handles_empty_queries_or_candidates(spark):
    df = table(spark, [(1, [1.0])], "embeddings")
    empty_df = table(spark, [], "embeddings")
    assert (
        find_nearest_neighbours(df, empty_df).count()
        == find_nearest_neighbours(empty_df, df).count()
        == 0
    )


def test_recall_on_stored_embeddings(spark, medium_dir):
    stored_rows = sorted(
        read_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    result_df = nearest_vectors(spark, medium_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result_df.collect(), np.array([row["embedding"] for row in stored_rows])
        )
        >= 0.9
    )
