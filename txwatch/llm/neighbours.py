"""Approximate nearest neighbour search using random projection forests.

A single tree, built on a bounded sample, partitions the vector space into regions. Spark routes each vector to
its region and each query to the few nearest regions. Each region is split into fixed-size shards, and each shard
builds its own forest. A query traverses all trees of a forest with one priority queue, the candidates in the
visited leaves are ranked by exact distance, and Spark merges the top results across shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    lit,
    row_number,
    shiftleft,
    size,
    struct,
    when,
)

from txwatch.llm.boosting import bounded_sample
from txwatch.llm.joins import Tile, map_tiles, tile_cells
from txwatch.llm.vectors import is_valid_vector, to_padded_matrix

# Number of a shard's own vectors that are searched by brute force to calibrate how many leaves to visit.
CALIBRATION_QUERIES = 64

# A region with at most this many sampled vectors is not split further.
MIN_REGION_SAMPLE_SIZE = 32


class Split(NamedTuple):
    direction: np.ndarray
    median: float
    below: int
    above: int


class RandomProjectionForest:
    """A forest over distinct `points`. Each node splits at the median along the line through two random points."""

    def __init__(self, points: np.ndarray, n_trees: int, leaf_rows: int, seed: int):
        self._points = points
        self._leaf_rows = leaf_rows
        self._random = np.random.default_rng(seed)
        self._nodes: list[Split | np.ndarray] = []
        self._roots = [self._grow(np.arange(len(points))) for _ in range(n_trees)]

    def _grow(self, indices: np.ndarray) -> int:
        node = indices
        if len(indices) > self._leaf_rows:
            direction = np.subtract(
                *self._points[self._random.choice(indices, 2, replace=False)]
            )
            direction /= np.linalg.norm(direction) or 1
            projections = self._points[indices] @ direction
            mid = len(indices) // 2
            order = np.argpartition(projections, [mid - 1, mid])
            median = float(projections[order[mid - 1 : mid + 1]].mean())
            node = Split(
                direction,
                median,
                self._grow(indices[order[:mid]]),
                self._grow(indices[order[mid:]]),
            )
        self._nodes.append(node)
        return len(self._nodes) - 1

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all leaves, ordered by the sum of squared distances to the splits separating them from `query`."""
        queue = [(0.0, root) for root in self._roots]
        while queue:
            cost, node_id = heappop(queue)
            while isinstance(node := self._nodes[node_id], Split):
                margin = float(node.direction.dot(query)) - node.median
                node_id, far_child = (
                    (node.above, node.below) if margin > 0 else (node.below, node.above)
                )
                heappush(queue, (cost + margin * margin, far_child))
            yield node

    def distances(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        diffs = self._points[indices]
        diffs -= query
        return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))

    def leaves_for_recall(self, k: int, recall: float) -> int:
        """Estimate from calibration queries how many leaves a search must visit to reach `recall` at `k`."""
        indices = np.arange(len(self._points))
        leaf_counts = []
        for query in self._points[
            self._random.permutation(indices)[:CALIBRATION_QUERIES]
        ]:
            missing = set(
                np.argsort(self.distances(query, indices))[1 : k + 1].tolist()
            )
            for n_visited, leaf in enumerate(self.leaves(query), 1):
                found = missing.intersection(leaf.tolist())
                leaf_counts += [n_visited] * len(found)
                missing -= found
                if not missing:
                    break
        return max(
            len(self._roots),
            int(np.quantile(leaf_counts or [0], recall, method="higher")),
        )

    def nearest(
        self, query: np.ndarray, k: int, n_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the `k` nearest points in the first `n_leaves` leaves, including ties."""
        is_candidate = np.zeros(len(self._points), bool)
        is_candidate[np.concatenate(list(islice(self.leaves(query), n_leaves)))] = True
        indices = np.flatnonzero(is_candidate)
        distances = self.distances(query, indices)
        kth = min(k, len(indices)) - 1
        in_top_k = distances <= np.partition(distances, kth)[kth]
        return indices[in_top_k], distances[in_top_k]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    n_trees: int = 16,
    leaf_rows: int = 64,
    shard_rows: int = 16_384,
    block_queries: int = 8_192,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    `score` is the Euclidean distance. Both inputs need `vec_id` and `embedding` columns. Every vector is indexed;
    only the regions are fitted on a sample, of at most `sample_rows` rows. The numbers of regions probed and leaves
    visited are calibrated to reach `recall` against brute-force search, so clustered data is searched faster than
    uniform data without losing recall. Each task holds one shard and one block of queries.

    A query never matches its own id, and ties are broken by the smaller id, however many duplicates a vector has.
    Rows with a null id are skipped, as are vectors that are null, zero or contain non-finite values. Vectors of
    different dimensions are not compared. Duplicate ids count once, at their minimum distance. Other columns are
    ignored, and the result is empty if there are no queries or candidates.
    """

    def prepare_input(df: DataFrame, is_probe: bool) -> DataFrame:
        return df.filter(
            col("vec_id").isNotNull() & is_valid_vector("embedding")
        ).select(
            col("vec_id").cast("long").alias("id"),
            "embedding",
            lit(is_probe).alias("is_probe"),
        )

    stage_recall = recall**0.5
    routed = route_to_cells(
        prepare_input(vectors, False),
        prepare_input(queries, True),
        k,
        stage_recall,
        shard_rows,
        sample_rows,
        seed,
    )
    tiled = tile_cells(routed, shard_rows, block_queries)
    build_forest = partial(
        RandomProjectionForest, n_trees=n_trees, leaf_rows=leaf_rows, seed=seed
    )
    search = partial(_search_tiles, grow=build_forest, k=k, recall=stage_recall)
    candidates = map_tiles(
        tiled, search, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    candidates = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )

    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def route_to_cells(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    region_rows: int,
    sample_rows: int,
    seed: int,
) -> DataFrame:
    """Union both inputs, distinguished by `is_probe`, and emit each row once per `cell` it is routed to.

    A cell holds the vectors of one region that have the same dimension. Neighbours are further apart in the sample
    than in the full table, so the number of probes calibrated on the sample is conservative.
    """
    n_vectors = vectors.count()
    sample = bounded_sample(
        vectors.select("id", "embedding"),
        n_vectors,
        sample_rows,
        struct("id", "embedding"),
    )
    points = np.unique(to_padded_matrix(sample["embedding"]), axis=0)
    n_dims = points.shape[1]
    region_sample_size = len(points) * region_rows // max(n_vectors, 1)
    tree = RandomProjectionForest(
        points, 1, max(region_sample_size, MIN_REGION_SAMPLE_SIZE), seed
    )
    n_probes = tree.leaves_for_recall(k, recall)
    broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tree)

    @arrow_udf("array<long>")
    def find_regions(embeddings: pa.Array, probe_counts: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(embeddings)[:, :n_dims]
        matrix = np.pad(matrix, [(0, 0), (0, n_dims - matrix.shape[1])])
        nearest = (
            islice(broadcast_tree.value.leaves(vector), n)
            for vector, n in zip(matrix, probe_counts.to_pylist())
        )
        return pa.array(
            ([leaf[0] if len(leaf) else 0 for leaf in leaves] for leaves in nearest),
            pa.list_(pa.int64()),
        )

    region_ids = find_regions("embedding", when(col("is_probe"), n_probes).otherwise(1))
    routed = vectors.unionByName(queries).withColumn("cell", explode_outer(region_ids))
    return routed.withColumn("cell", shiftleft("cell", 32) + size("embedding"))


def _search_tiles(
    chunk: pa.Table,
    tiles: list[Tile],
    grow: Callable[..., RandomProjectionForest],
    k: int,
    recall: float,
) -> pa.Table:
    ids = chunk["id"].to_numpy().tolist()
    min_distances = {}
    for vector_rows, query_rows in tiles:
        points, point_indices = np.unique(
            to_padded_matrix(chunk["embedding"][vector_rows]),
            axis=0,
            return_inverse=True,
        )
        ids_by_point: list[dict[int, None]] = [{} for _ in points]
        for point, vec_id in zip(point_indices.tolist(), ids[vector_rows]):
            ids_by_point[point][vec_id] = None
        forest = grow(points)
        n_leaves = forest.leaves_for_recall(k, recall)
        for query_id, query in zip(
            ids[query_rows], to_padded_matrix(chunk["embedding"][query_rows])
        ):
            for point, distance in zip(*forest.nearest(query, k + 1, n_leaves)):
                for vec_id in islice(ids_by_point[point], k + 1):
                    if vec_id != query_id:
                        min_distances[query_id, vec_id] = min(
                            distance, min_distances.get((query_id, vec_id), distance)
                        )
    pairs = np.array(list(min_distances), np.int64).reshape(-1, 2)
    return pa.table(
        {
            "query_id": pairs[:, 0],
            "vec_id": pairs[:, 1],
            "score": np.fromiter(min_distances.values(), float),
        }
    )
