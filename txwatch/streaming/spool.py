"""File-backed spill buffer for numeric rows, needed because Spark cannot sort a stateful processor's input."""

from __future__ import annotations

import os
from typing import IO

import numpy as np
import pyarrow as pa

SLOT = "_slot"

# Number of slots sampled per `step_rows` rows to build the sparse in-memory index.
SAMPLES_PER_STEP = 512


class Spool:
    """Buffers unordered rows and reads them back by slot range. Multiple spools may share a `file`."""

    def __init__(self, file: IO[bytes], schema: pa.Schema, step_rows: int):
        self._file = file
        self._schema = schema
        self._step_rows = step_rows
        self._record = np.dtype(
            [
                (SLOT, np.int64),
                *((field.name, field.type.to_pandas_dtype()) for field in schema),
            ]
        )
        self._stride = max(step_rows // SAMPLES_PER_STEP, 1)
        self._pieces: list[tuple[int, int, np.ndarray]] = []

    def add(self, rows: pa.Table, slots: np.ndarray) -> None:
        sort_indices = np.argsort(slots, kind="stable")
        records = np.empty(len(slots), self._record)
        records[SLOT] = slots[sort_indices]
        for name in self._schema.names:
            records[name] = rows[name].to_numpy()[sort_indices]
        self._pieces.append(
            (
                self._file.seek(0, os.SEEK_END),
                len(records),
                records[SLOT][:: self._stride].copy(),
            )
        )
        self._file.write(records.tobytes())

    def cuts(self, low: int, high: int) -> np.ndarray:
        """Return the boundary slots that split [`low`, `high`) into chunks of about `step_rows` rows."""
        samples_in_range = (
            samples[slice(*samples.searchsorted([low, high]))]
            for _, _, samples in self._pieces
        )
        samples_per_step = self._step_rows // self._stride
        return np.sort(np.concatenate([np.empty(0, np.int64), *samples_in_range]))[
            samples_per_step::samples_per_step
        ]

    def between(self, low: int, high: int) -> pa.Table:
        """Return the rows with slots in [`low`, `high`), sorted by slot."""
        buffer = bytearray()
        for offset, n_rows, samples in self._pieces:
            first, last = samples.searchsorted([low, high]).tolist()
            start = max(first - 1, 0) * self._stride
            stop = min(last * self._stride, n_rows)
            self._file.seek(offset + start * self._record.itemsize)
            buffer += self._file.read((stop - start) * self._record.itemsize)
        records = np.frombuffer(buffer, self._record)
        indices = np.flatnonzero((records[SLOT] >= low) & (records[SLOT] < high))
        indices = indices[np.argsort(records[SLOT][indices], kind="stable")]
        return pa.table(
            [records[name][indices] for name in self._schema.names], schema=self._schema
        )
