"""Helpers for processing text with Arrow and NumPy in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

# Per-row overhead added when sizing a slice, so that slices of empty texts are also bounded.
ROW_BYTES = 64


def sanitize_text(column: str | Column) -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def iter_slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of `texts`, each holding at most `n_bytes` in addition to its first text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // n_bytes, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its `len(values) + 1` offsets."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of `items` in a zero-copy binary array, split at the given element `offsets`."""
    byte_offsets = pa.array(offsets * items.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(items)],
    )


def sum_counters(
    df: DataFrame, n_counters: int, update: Callable[[pa.RecordBatch, np.ndarray], None]
) -> np.ndarray:
    """Sum a fixed-size counter array over `df`, calling `update` to increment it in place for each batch.

    Each task emits each of its nonzero counters once, so neither the shuffle nor the result can be skewed.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_counters, np.int64)
        for batch in batches:
            update(batch, counters)
        nonzero_idx = np.flatnonzero(counters)
        yield pa.record_batch(
            {"counter": nonzero_idx.astype(np.int32), "total": counters[nonzero_idx]}
        )

    partial_counts = df.mapInArrow(count_partition, "counter INT, total BIGINT")
    summed = (
        partial_counts.groupBy("counter").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(n_counters, np.int64)
    totals[summed["counter"].to_numpy()] = summed["total"].to_numpy()
    return totals
