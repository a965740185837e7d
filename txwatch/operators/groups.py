"""Apply a vectorized function to many small groups per call."""

from __future__ import annotations

import queue
import threading
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

KEY_HASH = "_key_hash"
CHUNK_ROWS = 16_384
BATCHES_AHEAD, MOST_BATCHES_AHEAD = 16, 64

Batch = TypeVar("Batch")


def colocate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` and sort each partition by key hash, as `map_groups` requires.

    Sorting on a single hash lets Spark use a radix sort; the full sort is done later within each chunk.
    """
    return (
        df.repartition(*keys)
        .withColumn(KEY_HASH, xxhash64(*keys))
        .sortWithinPartitions(KEY_HASH)
    )


def map_groups(
    colocated_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call `function` on chunks of complete groups, each sorted by the integer columns `order`.

    `function` receives the rows and their ascending group ids. Unlike `applyInArrow`, this makes one
    Python call per chunk instead of one per key, which reduces overhead when most groups are tiny.
    """
    keys, order = list(keys), list(order)

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_group(batches):
            yield from function(*sort_groups(chunk, keys, order)).select(
                schema.names
            ).to_batches(CHUNK_ROWS)

    return map_batches(colocated_df, process_chunks, schema)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Run `mapInArrow` for a function that buffers many batches, prefetching input and releasing memory afterwards."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(prefetch_batches(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    An executor keeps more Python workers than it has cores, and each would otherwise retain that memory between tasks.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sort_groups(
    table: pa.Table, keys: Sequence[str], order: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Sort by group, then by the integer columns `order`. Return the sorted table and its ascending group ids."""
    _, group_ids = factorize_rows(table.select(keys))
    sort_keys = (
        table[name].cast(pa.int64()).fill_null(0).to_numpy() for name in reversed(order)
    )
    sort_indices = np.lexsort([*sort_keys, group_ids])
    return table.take(sort_indices), group_ids[sort_indices]


def factorize_rows(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct rows of `table` and each input row's index into them."""
    row_codes = np.zeros(table.num_rows, np.int64)
    for column in table.columns:
        codes = (
            column.combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        _, first_indices, row_codes = np.unique(
            row_codes * table.num_rows + codes, return_index=True, return_inverse=True
        )
    return table.take(first_indices), row_codes


def with_arrays(table: pa.Table, arrays: dict[str, np.ndarray]) -> pa.Table:
    for name, values in arrays.items():
        table = table.append_column(name, pa.array(values))
    return table


def prefetch_batches(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield a task's input batches, prefetching them on a background thread.

    This overlaps I/O with computation. While output is stalled, the thread still reads one batch per
    second, up to a limit, because a TCP connection with full buffers in both directions can deadlock.
    """
    batch_queue = queue.Queue(MOST_BATCHES_AHEAD)
    batch_consumed = threading.Condition()
    sentinel = object()

    def fill_queue() -> None:
        try:
            for batch in batches:
                batch_queue.put(batch)
                with batch_consumed:
                    batch_consumed.wait_for(
                        lambda: batch_queue.qsize() <= BATCHES_AHEAD, timeout=1
                    )
            batch_queue.put(sentinel)
        except Exception as error:
            batch_queue.put(error)

    threading.Thread(target=fill_queue, daemon=True).start()
    while (batch := batch_queue.get()) is not sentinel:
        if isinstance(batch, Exception):
            raise batch
        with batch_consumed:
            batch_consumed.notify()
        yield batch


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        hashes = batch[KEY_HASH].to_numpy()
        last_group_start = int(hashes.searchsorted(hashes[-1]))
        if last_group_start and n_buffered_rows + last_group_start >= CHUNK_ROWS:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
            n_buffered_rows = 0
            batch = batch.slice(last_group_start)
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)
