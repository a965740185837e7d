"""Near-duplicate text detection using SimHash fingerprints and multi-index hashing.

If two fingerprints are within Hamming distance `2r + 1`, one of their halves is within `r`. If they are
within `2r`, the first half is within `r` or the second within `r - 1` (Norouzi, Punjani and Fleet, 2012).
Each half therefore keys a hash table, which every fingerprint probes with a small Hamming ball around
its own half.

Each table is partitioned into cells by key prefix. Spark shuffles a fingerprint to the cells within its
ball, and each cell's task enumerates the rest of the ball. In dense clusters of near duplicates, a probe
skips matches that are already in its connected component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from txwatch.llm.classes import union_sets, with_components
from txwatch.llm.joins import Tile, map_tiles, tile_cells
from txwatch.llm.texts import sanitize_text
from txwatch.operators.graphs import connected_components
from txwatch.workspace import materialize, materialize_with_metrics

HASH_SEED = 42
SEGMENT_BITS = 32
MIN_CELL_BITS = 4
TILE_ROWS = 65_536

# Largest batch that cannot overflow the 16-bit vote counters.
SHINGLE_BATCH_SIZE = 65_535
MATCH_BATCH_SIZE = 1 << 18

# Above this many matches per stored key, it is cheaper to sort by component and skip the probe's own component.
DENSE_MATCH_THRESHOLD = 4

# Size of the key occupancy filter, which lets most probes skip the binary search.
OCCUPANCY_SLOTS = 1 << 22

# Returns the current component ids of a tile's build-side and probe-side rows.
ComponentLookup = Callable[[], list[np.ndarray]]


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, including repeats, after lowercasing ASCII letters.

    A bit is 1 if it is set in the XXH64 hash of more than half the shingles. Text with fewer than
    `shingle_words` words forms a single shingle. Null text or text with no words hashes to 0.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
            votes += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * votes > len(words) - width + 1), "little", signed=True
        )

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array((hash_text(data.as_py()) for data in texts), pa.int64())

    return simhash_udf(sanitize_text(text).cast("binary"))


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster documents by the SimHash of `text`, returning each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives. The component
    id is the smallest `doc_id` in the connected component.

    Null and empty texts have fingerprint 0 and are linked as usual. Long texts are not truncated, and
    duplicate rows are preserved. A row with a null id inherits the component of a row with the same
    fingerprint and a non-null id, or gets null if there is none. Other columns are ignored. Empty input
    returns no rows.
    """
    fingerprints = documents.select(
        col("doc_id").cast("long"), fingerprint("text", shingle_words)
    )
    return cluster_fingerprints(
        materialize(fingerprints.toDF("doc_id", "fingerprint"), "prints"), max_distance
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster a materialized table of `doc_id` and `fingerprint`, as in `cluster_by_simhash`.

    Fingerprints are deduplicated before the search, and cells with more than `tile_rows` rows are split
    across tasks. Tasks emit a spanning forest instead of all matching pairs.
    """
    distinct = (
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    distinct, metrics = materialize_with_metrics(
        distinct, "distinct-prints", n=count("*")
    )
    links = _find_links(distinct, metrics["n"], max_distance, tile_rows)
    clusters = with_components(fingerprints, distinct, links, ["fingerprint"], "doc_id")
    return clusters.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate cluster, preserving all columns.

    Clusters depend only on text, so dissimilar texts that share an id are all kept, and duplicate rows are
    kept once. A row with a null id is kept only if its cluster has no non-null ids. Ties are broken by the
    smallest text hash. Null and empty texts share one cluster. Empty input returns no rows.
    """
    doc_id = col("doc_id").cast("long")
    keys = {
        "lacks_id": doc_id.isNull(),
        "doc_id": coalesce(doc_id, lit(0)),
        "digest": xxhash64("text"),
    }
    rank = struct(*(key.alias(name) for name, key in keys.items())).alias("rank")
    fingerprints = documents.select(
        fingerprint("text", shingle_words).alias("fingerprint"), rank
    )
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    distinct, metrics = materialize_with_metrics(
        distinct, "distinct-prints", n=count("*")
    )
    links = _find_links(
        distinct.withColumn("id", col("fingerprint")),
        metrics["n"],
        max_distance,
        TILE_ROWS,
    )
    clusters = distinct.join(
        connected_components(links), col("fingerprint") == col("node"), "left"
    )
    canonical_keys = (
        clusters.groupBy(coalesce("component", "fingerprint"))
        .agg(F.min("rank").alias("rank"))
        .select("rank.*")
    )

    # Flatten the join keys so that the join and the window share a single shuffle of the texts.
    keyed_rows = documents.select(rank, struct("*").alias("row")).select(
        "rank.*", "row"
    )
    canonical_rows = keyed_rows.join(
        materialize(canonical_keys, "firsts"), list(keys), "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("row.text"))
    return (
        canonical_rows.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def _find_links(
    distinct: DataFrame, n_fingerprints: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Find enough links between the `id`s of distinct fingerprints to span every connected component."""
    cell_bits = min(
        max(MIN_CELL_BITS, (n_fingerprints // tile_rows).bit_length()), SEGMENT_BITS
    )
    assignments = [
        _index_and_probe_cells(segment, radius, cell_bits)
        for segment, radius in enumerate(_segment_radii(max_distance))
    ]
    entries = distinct.select("id", "fingerprint", inline(concat(*assignments)))
    search = partial(
        _find_spanning_links, cell_bits=cell_bits, max_distance=max_distance
    )
    return map_tiles(
        tile_cells(entries, tile_rows, 8 * tile_rows),
        search,
        "source BIGINT, target BIGINT",
    )


def _segment_radii(max_distance: int) -> list[int]:
    return [
        radius for radius in (max_distance // 2, (max_distance - 1) // 2) if radius >= 0
    ]


def _bit_flip_masks(n_bits: int, n_flipped: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits) for bits in combinations(range(n_bits), n_flipped)
    ]


def _index_and_probe_cells(segment: int, radius: int, cell_bits: int) -> Column:
    """Return the cell that indexes a fingerprint in a segment's hash table, and the cells it probes.

    Links are symmetric, so each pair of distinct cells is probed in only one direction, chosen by hash.
    """
    prefix = shiftrightunsigned("fingerprint", SEGMENT_BITS * (segment + 1) - cell_bits)
    index_cell = prefix.bitwiseAND((1 << cell_bits) - 1) + (segment << cell_bits)
    masks = [
        mask
        for n_flipped in range(radius + 1)
        for mask in _bit_flip_masks(cell_bits, n_flipped)
    ]
    neighbour_cells = transform(lit(masks), lambda mask: index_cell.bitwiseXOR(mask))
    probe_cells = F.filter(
        neighbour_cells,
        lambda cell: xxhash64(index_cell, cell) <= xxhash64(cell, index_cell),
    )

    def make_entry(cell: Column, is_probe: bool) -> Column:
        return struct(cell.alias("cell"), lit(is_probe).alias("is_probe"))

    return array_append(
        transform(probe_cells, lambda cell: make_entry(cell, True)),
        make_entry(index_cell, False),
    )


def _find_spanning_links(
    chunk: pa.Table, tiles: list[Tile], cell_bits: int, max_distance: int
) -> pa.Table:
    hashes = chunk["fingerprint"].to_numpy().view(np.uint64)
    cells = chunk["cell"].to_numpy()
    ids, nodes = np.unique(chunk["id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))

    def get_tile_components(tile: Tile) -> list[np.ndarray]:
        return [roots[nodes[side]].astype(np.uint64) for side in tile]

    for build_side, probe_side in tiles:
        segment = int(cells[build_side.start]) >> cell_bits
        radius = _segment_radii(max_distance)[segment]
        get_components = partial(get_tile_components, (build_side, probe_side))
        keys, probes = (
            (hashes[side] >> (SEGMENT_BITS * segment)).astype(np.uint32)
            for side in (build_side, probe_side)
        )
        for key_idx, probe_idx in _find_table_matches(
            keys, probes, SEGMENT_BITS - cell_bits, radius, get_components
        ):
            is_near = (
                np.bitwise_count(
                    hashes[build_side][key_idx] ^ hashes[probe_side][probe_idx]
                )
                <= max_distance
            )
            union_sets(
                roots,
                nodes[build_side][key_idx[is_near]],
                nodes[probe_side][probe_idx[is_near]],
            )
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.table({"source": ids[non_roots], "target": ids[roots[non_roots]]})


def _find_table_matches(
    keys: np.ndarray,
    probes: np.ndarray,
    suffix_bits: int,
    radius: int,
    get_components: ComponentLookup,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (key, probe) index pairs within Hamming distance `radius`.

    Keys must differ only in their lowest `suffix_bits` bits. Pairs that `get_components` already reports as
    connected may be skipped.
    """
    order = np.argsort(keys)
    sorted_keys = keys[order]
    occupied = np.zeros(OCCUPANCY_SLOTS, bool)
    occupied[sorted_keys % OCCUPANCY_SLOTS] = True
    prefix_diff = (probes ^ sorted_keys[0]) >> suffix_bits << suffix_bits
    for n_flipped in range(radius + 1):
        eligible_idx = np.flatnonzero(
            np.bitwise_count(prefix_diff) + n_flipped <= radius
        )
        centres = probes[eligible_idx] ^ prefix_diff[eligible_idx]
        for mask in _bit_flip_masks(suffix_bits, n_flipped):
            hits = np.flatnonzero(occupied[(centres ^ mask) & (OCCUPANCY_SLOTS - 1)])
            if not len(hits):
                continue
            lookup_keys = centres[hits] ^ mask
            probe_idx = eligible_idx[hits]
            starts, ends = _ranges(sorted_keys, lookup_keys)
            if (ends - starts).sum() <= DENSE_MATCH_THRESHOLD * len(keys):
                yield from _iter_match_batches(order, starts, ends, probe_idx)
            else:
                yield from _find_cross_component_matches(
                    keys, lookup_keys, starts, ends, probe_idx, get_components
                )


def _find_cross_component_matches(
    keys: np.ndarray,
    lookup_keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    probe_idx: np.ndarray,
    get_components: ComponentLookup,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each probe's matches outside its own component.

    The per-probe limit starts small and grows each round, since a few matches connect most of a dense cluster.
    """
    limit, max_remaining = 0, 1
    while limit < max_remaining:
        key_roots, probe_roots = get_components()
        order = np.argsort(composite_keys := keys.astype(np.uint64) << 32 | key_roots)
        own_starts, own_ends = _ranges(
            composite_keys[order],
            lookup_keys.astype(np.uint64) << 32 | probe_roots[probe_idx],
        )
        lows = np.append(starts, own_ends)
        highs = np.append(own_starts, ends)
        limit = 8 * limit + 2
        max_remaining = (highs - lows).max()
        yield from _iter_match_batches(
            order, lows, np.minimum(highs, lows + limit), np.tile(probe_idx, 2)
        )


def _iter_match_batches(
    order: np.ndarray, starts: np.ndarray, ends: np.ndarray, probe_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    cumulative_counts = np.cumsum(ends - starts)
    for batch_start in range(0, cumulative_counts[-1], MATCH_BATCH_SIZE):
        match_idx = np.arange(
            batch_start, min(batch_start + MATCH_BATCH_SIZE, cumulative_counts[-1])
        )
        range_idx = np.searchsorted(cumulative_counts, match_idx, side="right")
        yield order[
            ends[range_idx] - cumulative_counts[range_idx] + match_idx
        ], probe_idx[range_idx]


def _ranges(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(sorted_keys, lookup_keys), np.searchsorted(
        sorted_keys, lookup_keys, side="right"
    )
