"""Detect near-duplicate embeddings with lattice-based locality-sensitive hashing (LSH).

Each distinct vector is stored in one E8 cell per hash table, and probes that cell and its nearest neighbours.
Only keys are shuffled to find the cells in which different vectors collide. Vectors are joined to those cells
only, and cosine similarity is verified tile by tile. Members of a near-duplicate clique are known to match, so
they are only compared with vectors outside the clique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from txwatch.llm.classes import union_sets, with_components
from txwatch.llm.cliques import NO_CLIQUE, Cliques
from txwatch.llm.joins import Tile, map_tiles, tile_cells
from txwatch.llm.lattice import LatticeHash
from txwatch.llm.vectors import is_valid_vector, to_padded_matrix
from txwatch.operators.lookup import join_lookup
from txwatch.workspace import materialize, materialize_with_metrics

HASHED_SCHEMA = "id BIGINT, n BIGINT, clique INT, cells ARRAY<BIGINT>"
HASH_BATCH_SIZE = 64

# The low bits of a cell key hold the hash table index. The next bit flags the sub-cell that a clique probes.
TABLE_MASK, CLIQUE_PART = 0x3FF, 0x400


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = "label",
    miss_rate: float = 0.001,
    n_probes: int = 2,
    tile_rows: int = 1024,
    sample_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's `vec_id`, match count `n_links`, `component_id` and `kept` flag.

    Two rows match if their `embedding`s have a cosine similarity of at least `min_cosine` and they have the
    same value in the `within` column, if given. The search misses about `miss_rate` of the pairs exactly at the
    threshold, fewer of the more similar pairs and no exact duplicates. A component is identified by its minimum
    id, which is the row kept. Tasks emit counts and a spanning forest rather than all matching pairs.

    Cliques are detected in a sample of at most `sample_rows` distinct vectors. A dense cluster holding at least a
    few thousandths of the vectors is processed in linear time; all others are compared in tiles of `tile_rows`.

    A row has no matches if its id or `within` value is null, or if its vector is null, zero or has a non-finite
    element. Vectors of different dimensions never match. Duplicate rows match each other and all appear in the
    result. Other columns are ignored, and empty input produces no rows.
    """
    vec_id = col("vec_id").cast("long")
    group = col(within) if within else lit(0)
    is_valid = vec_id.isNotNull() & group.isNotNull() & is_valid_vector("embedding")

    # Two hashes identify exact duplicates. Invalid rows match nothing, and are keyed by id to avoid skew.
    keys = ["digest", "check"]
    keyed = embeddings.select(
        vec_id.alias("vec_id"),
        when(is_valid, xxhash64(group, "embedding")).alias("digest"),
        when(is_valid, xxhash64("embedding", group)).otherwise(vec_id).alias("check"),
        xxhash64(group, size("embedding")).alias("group"),
        "embedding",
    )
    grouped = keyed.filter("digest IS NOT NULL").groupBy(*keys, "group")
    distinct_vectors = grouped.agg(
        F.min("vec_id").alias("id"),
        count("*").alias("n"),
        first("embedding").alias("embedding"),
    )
    distinct_vectors, metrics = materialize_with_metrics(
        distinct_vectors, "distinct-vectors", n_vectors=count("*")
    )

    lsh = LatticeHash.tuned(min_cosine, metrics["n_vectors"], miss_rate, n_probes, seed)
    cliques = Cliques.find(
        distinct_vectors, metrics["n_vectors"], min_cosine, sample_rows
    )
    edges = materialize(
        _find_links(distinct_vectors, lsh, cliques, min_cosine, tile_rows),
        "vector-links",
    )
    match_counts = edges.groupBy(col("source").alias("id")).agg(
        F.sum("n_links").alias("n_partners")
    )
    n_links = col("n") - 1 + coalesce("n_partners", lit(0))
    vectors_with_counts = distinct_vectors.join(match_counts, "id", "left").select(
        *keys, "id", n_links.alias("n_links")
    )

    clustered = with_components(
        keyed.select("vec_id", *keys), vectors_with_counts, edges, keys, "vec_id"
    )
    component = coalesce("component_id", "vec_id")
    return clustered.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def split_cells_by_clique(entries: DataFrame) -> DataFrame:
    """Split each cell in two to skip the pairs within its top-ranked `clique`; all other pairs still occur once.

    That clique's probes move to a separate sub-cell, to which only stored rows outside the clique are replicated.
    """
    clique, cell = col("clique"), col("cell")
    top_cliques = (
        entries.filter(clique != NO_CLIQUE)
        .groupBy(cell)
        .agg(F.min(clique).alias("leading"))
    )
    in_top_clique = clique == col("leading")
    clique_cell = cell.bitwiseOR(CLIQUE_PART)
    probe_cells = array(when(in_top_clique, clique_cell).otherwise(cell))
    stored_cells = when(~in_top_clique, array(cell, clique_cell)).otherwise(array(cell))
    joined = join_lookup(
        entries, materialize(top_cliques, "clique-cells"), ["cell"], "left"
    )
    return joined.withColumn(
        "cell", explode(when(col("is_probe"), probe_cells).otherwise(stored_cells))
    ).drop("leading")


def _find_links(
    distinct_vectors: DataFrame,
    lsh: LatticeHash,
    cliques: Cliques,
    min_cosine: float,
    tile_rows: int,
) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_padded_matrix(batch["embedding"])
            groups = batch["group"].to_numpy()
            blocks = np.split(
                vectors, range(HASH_BATCH_SIZE, len(vectors), HASH_BATCH_SIZE)
            )
            cells = np.concatenate(list(map(lsh.cells, blocks))) + groups[:, None, None]
            cells = (cells & ~(TABLE_MASK | CLIQUE_PART)) | np.arange(lsh.n_tables)[
                :, None
            ]
            offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells[0].size
            clique_ids = cliques.numbers(groups, vectors)
            cell_lists = pa.ListArray.from_arrays(offsets, cells.ravel())
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n": batch["n"],
                    "clique": clique_ids,
                    "cells": cell_lists,
                }
            )

    hashed = distinct_vectors.select("id", "n", "group", "embedding").mapInArrow(
        hash_vectors, HASHED_SCHEMA
    )
    hashed = materialize(hashed, "vector-cells")
    is_primary_cell = col("place") % (lsh.n_probes + 1) == 0
    probe_flags = when(is_primary_cell, lit([False, True])).otherwise(lit([True]))
    exploded_cells = hashed.select(
        "id", "clique", posexplode("cells").alias("place", "cell")
    )
    entries = exploded_cells.select(
        "id", "clique", "cell", explode(probe_flags).alias("is_probe")
    )
    entries = (split_cells_by_clique(entries) if cliques else entries).drop("clique")

    has_candidate_pair = F.min(when(col("is_probe"), col("id"))) < F.max(
        when(~col("is_probe"), col("id"))
    )
    payload = distinct_vectors.select("id", "embedding").join(hashed, "id")
    tiled = tile_cells(entries, tile_rows, tile_rows, has_candidate_pair).join(
        payload, "id"
    )
    verify = partial(
        _verify_candidate_pairs, n_tables=lsh.n_tables, min_cosine=min_cosine
    )
    verified = map_tiles(tiled, verify, "source BIGINT, target BIGINT, n_links BIGINT")
    return verified.union(_links_within_cliques(hashed)) if cliques else verified


def _links_within_cliques(hashed: DataFrame) -> DataFrame:
    """Link each member to its clique's minimum id and count its matches in the clique, excluding exact duplicates."""
    members = hashed.filter(col("clique") != NO_CLIQUE).drop("cells")
    clique_stats = members.groupBy("clique").agg(
        F.min("id").alias("target"), F.sum("n").alias("n_rows")
    )
    return join_lookup(members, clique_stats, ["clique"]).select(
        "id", "target", col("n_rows") - col("n")
    )


def _verify_candidate_pairs(
    chunk: pa.Table, tiles: list[Tile], n_tables: int, min_cosine: float
) -> pa.Table:
    """Return each matched row's match count and the minimum id connected to it within its tile.

    To avoid double counting, a pair counts only when the smaller id is on the probe side, and only in the
    first hash table that finds it. Pairs within a clique are skipped.
    """
    ids = chunk["id"].to_numpy()
    row_counts = chunk["n"].to_numpy()
    vectors = to_padded_matrix(chunk["embedding"])
    cells = pc.list_flatten(chunk["cells"]).to_numpy().reshape(len(ids), n_tables, -1)
    table_ids = chunk["cell"].to_numpy() & TABLE_MASK
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    clique_ids = chunk["clique"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    root_ids = ids.copy()
    for stored, probes in tiles:
        cosines = (
            vectors[stored]
            @ vectors[probes].T
            / np.sqrt(squared_norms[stored, None] * squared_norms[probes])
        )
        is_match = (cosines >= min_cosine) & (ids[stored, None] > ids[probes])
        is_match &= (clique_ids[stored, None] != clique_ids[probes]) | (
            clique_ids[probes] == NO_CLIQUE
        )
        for earlier_table in range(table_ids[stored.start]):
            if not is_match.any():
                break
            for probe_cells in cells[probes, earlier_table].T:
                is_match &= cells[stored, earlier_table, :1] != probe_cells
        if not is_match.any():
            continue
        n_links[stored], n_links[probes] = (
            is_match @ row_counts[probes],
            row_counts[stored] @ is_match,
        )

        tile, (stored_indices, probe_indices) = slice(
            stored.start, probes.stop
        ), np.nonzero(is_match)
        unique_ids, node_indices = np.unique(ids[tile], return_inverse=True)
        roots = np.arange(len(unique_ids))
        union_sets(
            roots,
            node_indices[stored_indices],
            node_indices[probe_indices + len(is_match)],
        )
        root_ids[tile] = unique_ids[roots[node_indices]]
    return pa.table({"source": ids, "target": root_ids, "n_links": n_links}).filter(
        n_links > 0
    )
