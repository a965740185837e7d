import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from tests.llm.corpus import reference_components, table, with_conflicting_columns
from tests.support import read_rows
from txwatch.llm import embedding_dedup
from txwatch.llm.embedding_dedup import cluster_embeddings
from txwatch.llm.joins import map_tiles
from txwatch.llm.lattice import NEIGHBOUR_OFFSETS, nearest_lattice_point
from txwatch.llm.queries import duplicate_vectors

NAN, INF = float("nan"), float("inf")


def brute_force_clusters(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    cluster_ids = reference_components(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (row, int(adjacency[row].sum()), cluster_ids[row], cluster_ids[row] == row)
        for row in range(len(labels))
    ]


def collect_clusters(spark, vectors, labels, **options):
    df = table(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist()), "embeddings"
    )
    return sorted(map(tuple, cluster_embeddings(df, **options).collect()))


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-5, 5, (2000, 8))
    lattice_points = nearest_lattice_point(points)
    assert len(NEIGHBOUR_OFFSETS) == 240
    assert (lattice_points.sum(axis=1) % 2 == 0).all() and (
        lattice_points % 1 == lattice_points[:, :1] % 1
    ).all()
    assert ((points - lattice_points) @ NEIGHBOUR_OFFSETS.T <= 1 + 1e-12).all()


@pytest.mark.parametrize("tile_rows", [1024, 40])
def test_edges_are_counted_once_in_clusters_chains_and_duplicates(spark, tile_rows):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(64) + 0.13 * rng.standard_normal((300, 64))
    chain = rng.standard_normal(64) + 0.12 * rng.standard_normal((60, 64)).cumsum(
        axis=0
    )
    vectors = np.vstack(
        [
            cluster,
            cluster[:3].repeat(50, axis=0),
            3 * chain,
            rng.standard_normal((300, 64)),
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    labels = rng.choice(2, 810, p=[0.9, 0.1])
    assert collect_clusters(
        spark, vectors, labels, tile_rows=tile_rows, miss_rate=1e-9
    ) == brute_force_clusters(vectors, labels)


def test_cliques_with_border_points_neighbours_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(64)
    noise_scales = np.repeat([0.03, 0.1, 0.17], [400, 100, 100])[:, None]
    cluster = centre + noise_scales * rng.standard_normal((600, 64))
    nearby_cluster = (
        centre + 0.22 * rng.standard_normal(64) + 0.04 * rng.standard_normal((150, 64))
    )
    vectors = np.vstack(
        [
            cluster,
            nearby_cluster,
            cluster[:5].repeat(10, axis=0),
            rng.standard_normal((200, 64)),
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    labels = rng.choice(2, 1000, p=[0.8, 0.2])
    actual = collect_clusters(
        spark, vectors, labels, tile_rows=200, sample_rows=400, miss_rate=1e-9
    )
    assert actual == brute_force_clusters(vectors, labels)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    def map_tiles_spy(tiled_df, *args):
        n_pairs = count_if("is_probe") * count_if(~col("is_probe"))
        pair_counts.extend(
            row.pairs
            for row in tiled_df.groupBy("cell", "tile")
            .agg(n_pairs.alias("pairs"))
            .collect()
        )
        return map_tiles(tiled_df, *args)

    rng = np.random.default_rng(4)
    pair_counts = []
    n = 3000
    monkeypatch.setattr(embedding_dedup, "map_tiles", map_tiles_spy)
    near_duplicates = rng.standard_normal(64) + 0.02 * rng.standard_normal((n, 64))
    vectors = np.vstack([near_duplicates, rng.standard_normal((2 * n, 64))])
    actual = collect_clusters(spark, vectors, np.zeros(3 * n, int), sample_rows=200)
    assert actual == [
        (row, n - 1, 0, row == 0) if row < n else (row, 0, row, True)
        for row in range(3 * n)
    ]
    assert sum(pair_counts) < 50 * n


def test_default_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(2)
    bases = np.linalg.qr(rng.standard_normal((1000, 64, 2)))[0]
    cosines = np.where(np.arange(1000) < 700, 0.9801, 0.9799)[:, None]
    paired_vectors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    actual = collect_clusters(
        spark, np.vstack([bases[..., 0], paired_vectors]), np.zeros(2000, int)
    )
    assert sum(row[1] for row in actual[:700]) >= 0.99 * 700
    assert not any(row[1] for row in actual[700:1000])


def test_handles_edge_cases_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [INF, 1.0]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (None, 0, None, True)
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (31, [2.0, 4.0], 1),
        (31, [2.0, 4.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    actual = cluster_embeddings(
        with_conflicting_columns(
            table(spark, rows, "embeddings"), "kept", "digest", "group"
        )
    ).collect()
    expected = [*singletons, (30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, expected))


def test_handles_empty_input(spark):
    assert cluster_embeddings(table(spark, [], "embeddings")).count() == 0


def test_stored_embeddings_match_brute_force(spark, small_dir):
    stored_rows = sorted(
        read_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_clusters(
        *(
            np.array([row[name] for row in stored_rows])
            for name in ("embedding", "label")
        )
    )
    assert sorted(map(tuple, duplicate_vectors(spark, small_dir).collect())) == expected
