"""Pass rows to a stateful processor in bulk, as a few binary values that each hold a serialized Arrow batch.

Spark builds a processor's input row by row in Python, which takes longer than scoring those rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from txwatch.operators.groups import map_batches, sort_groups

PACKED_COLUMN = "parcel"

# Approximate chunk size for packing and unpacking rows.
CHUNK_BYTES = 8 << 20

# Cap Arrow batches by size in the query that reads packed rows; the default row limit would admit too many.
PACKING_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def pack_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return `key_cols` plus a binary column of Arrow batches holding the other columns, one or more per key."""
    key_cols, schema = list(key_cols), to_arrow_schema(
        df.drop(*key_cols).schema.toNullable()
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            chunk, group_ids = sort_groups(chunk, key_cols, [])
            starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
            (batch,) = chunk.select(schema.names).cast(schema).to_batches()
            payloads = (
                batch[start:stop].serialize().to_pybytes()
                for start, stop in pairwise([*starts, len(group_ids)])
            )
            packed = pa.array(payloads, pa.binary())
            yield from chunk.select(key_cols).take(starts).append_column(
                PACKED_COLUMN, packed
            ).to_batches()

    return map_batches(
        df, pack_batches, df.select(*key_cols).schema.add(PACKED_COLUMN, BinaryType())
    )


def unpack_rows(
    chunks: Iterator[pd.DataFrame], schema: pa.Schema
) -> Iterator[pa.Table]:
    """Deserialize a processor's packed input into Arrow tables. `schema` lists the packed columns in order."""
    buffers = (
        pa.py_buffer(payload) for chunk in chunks for payload in chunk[PACKED_COLUMN]
    )
    return _coalesce_batches(
        pa.ipc.read_record_batch(buffer, schema) for buffer in buffers
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    def flush() -> pa.Table:
        table = pa.Table.from_batches(pending_batches).combine_chunks()
        pending_batches.clear()
        return table

    pending_batches, n_bytes = [], 0
    for batch in filter(len, batches):
        pending_batches.append(batch)
        if (n_bytes := n_bytes + batch.get_total_buffer_size()) >= CHUNK_BYTES:
            n_bytes = 0
            yield flush()
    if pending_batches:
        yield flush()
