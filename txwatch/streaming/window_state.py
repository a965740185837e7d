"""Stateful processor for streaming window aggregates, built on Spark's `transformWithState`.

Rows are grouped into shards to vectorize computation across keys, but state is stored per key in a paged
map. When a key's history grows long, ranges of it move to time buckets in a map state, and only their
totals remain in the per-key state. A batch reads and writes state only for the keys it contains, and only
the buckets that contain a window boundary or an input row.

A shard's rows are processed in chunks, and a hot key's summary in time slices. Each chunk or slice loads and
saves its own part of the history and emits its results, so working memory does not grow with the batch size.
Large summaries spill to a temporary file and are read back one time slice at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain, pairwise
from tempfile import SpooledTemporaryFile
from typing import IO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    MapState,
    TimerValues,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from txwatch.functions.clock import HOUR
from txwatch.operators.groups import factorize_rows, release_memory, with_arrays
from txwatch.operators.runs import RUN
from txwatch.operators.window_arrays import (
    MIN_TIME,
    MAX_TIME,
    Entries,
    from_slot,
    is_covered,
    to_slot,
)
from txwatch.operators.window_tasks import (
    EDGE,
    ENTRY,
    ROLE,
    ROW,
    RUN_END,
    TIME,
    WindowLayout,
    split_by,
)
from txwatch.streaming.paged_map import PagedMap
from txwatch.streaming.parcels import unpack_rows
from txwatch.streaming.spool import Spool

SEED_BATCH = -1

# Role of an input row whose time column holds the retention period, in seconds, for its last key column's value.
RETENTION = -1

KEY_STATE, BUCKET_STATE = "keys", "buckets"
BUCKET_STARTS = "bucket_starts"
BUCKET_ENDS = "bucket_ends"

# Minimum entries per bucket. Size also grows with the key's bucket count, so both stay near sqrt(total entries).
MIN_BUCKET_ENTRIES = 64

# Approximate maximum input rows per chunk or time slice, and maximum buckets per time slice.
STEP_ROWS, SLAB_BUCKETS = 32_768, 64

# A shard's seed and summary rows spill to disk above this size.
SPOOL_THRESHOLD_BYTES = 1 << 20

CLEANUP_INTERVAL_MS = HOUR * 1000

StateSnapshot = dict[tuple, tuple[list, ...]]
TableChunks = dict[int, list[pa.Table]]


def plain_name(name: str) -> str:
    """Prefix a column name, since Spark passes rows as named tuples, whose fields cannot start with an underscore."""
    return f"column_{name}"


class KeyHistories:
    """Loads the history `entries` of `keys` from state and writes changes back. Group ids are indices into `keys`.

    `should_load` selects the buckets to load by their first and last slots. Every other bucket is represented
    by a single aggregated entry.
    """

    def __init__(
        self,
        empty: Entries,
        key_state: PagedMap,
        bucket_state: MapState,
        keys: Sequence[tuple],
        should_load: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ):
        self._empty = empty
        self._key_state = key_state
        self._bucket_state = bucket_state
        self._keys = keys
        state_values = map(key_state.getValue, keys) if key_state.exists() else ()
        key_records = [
            (group, tuple(value)) for group, value in enumerate(state_values) if value
        ]
        starts, ends = (
            _extract_slots(key_records, column_index) for column_index in (-2, -1)
        )
        load_mask = should_load(starts, ends)
        bucket_ids = zip(*(part.tolist() for part in from_slot(starts[load_mask])))
        buckets = [
            (group, tuple(bucket_state.getValue((*keys[group], start))))
            for group, start in bucket_ids
        ]

        entries = self._as_entries(key_records)
        self.entries = (
            entries.take(~np.isin(entries.slot, starts[load_mask]))
            .extend(self._as_entries(buckets))
            .per_second()
        )
        self._unread_starts = starts[~load_mask]
        self._unread_ends = ends[~load_mask]
        self._read_keys = {keys[group]: value for group, value in key_records}
        self._read_buckets = {
            (*keys[group], value[0][0]): value for group, value in buckets
        }

    def _as_entries(self, records: list[tuple[int, tuple]]) -> Entries:
        columns = enumerate(self._empty.values, start=1)
        values = [
            np.fromiter(
                chain.from_iterable(value[i] for _, value in records), col.dtype
            )
            for i, col in columns
        ]
        return replace(self._empty, slot=_extract_slots(records, 0), values=values)

    def save(self, entries: Entries) -> None:
        """Save the updated `entries`, which must be sorted by slot. Only changed values are written."""
        is_retained = np.isin(self._unread_starts, entries.slot)
        for group, start in zip(
            *(part.tolist() for part in from_slot(self._unread_starts[~is_retained]))
        ):
            self._bucket_state.removeKey((*self._keys[group], start))
        starts, ends = self._unread_starts[is_retained], self._unread_ends[is_retained]

        new_slices = list(
            _iter_new_bucket_slices(entries, np.isin(entries.slot, starts))
        )
        buckets = {}
        is_first = np.ones(len(entries.slot), bool)
        for bucket_slice in new_slices:
            bucket = entries.take(bucket_slice)
            columns = tuple(column.tolist() for column in (bucket.time, *bucket.values))
            buckets[(*self._keys[bucket.group[0]], columns[0][0])] = columns
            is_first[bucket_slice.start + 1 : bucket_slice.stop] = False
        starts = np.sort(
            np.append(
                starts,
                entries.slot[[bucket_slice.start for bucket_slice in new_slices]],
            )
        )
        ends = np.sort(
            np.append(
                ends,
                entries.slot[[bucket_slice.stop - 1 for bucket_slice in new_slices]],
            )
        )

        compacted = entries.condense(np.cumsum(is_first))
        columns = [
            self._by_key(compacted.group, column)
            for column in (compacted.time, *compacted.values)
        ]
        columns += (self._by_key(*from_slot(slots)) for slots in (starts, ends))
        state_by_key = {
            key: value for key, value in zip(self._keys, zip(*columns)) if value[0]
        }
        _write_changes(self._bucket_state, self._read_buckets, buckets)
        _write_changes(self._key_state, self._read_keys, state_by_key)

    def _by_key(self, groups: np.ndarray, values: np.ndarray) -> list[list]:
        value_list = values.tolist()
        bounds = groups.searchsorted(np.arange(len(self._keys) + 1)).tolist()
        return [value_list[start:stop] for start, stop in pairwise(bounds)]


def _extract_slots(records: list[tuple[int, tuple]], column_index: int) -> np.ndarray:
    groups = np.repeat(
        [group for group, _ in records],
        [len(value[column_index]) for _, value in records],
    )
    return to_slot(
        groups,
        np.fromiter(
            chain.from_iterable(value[column_index] for _, value in records), np.int64
        ),
    )


def _iter_new_bucket_slices(entries: Entries, is_bucket: np.ndarray) -> Iterator[slice]:
    """Split each long range of a key's unbucketed entries into new buckets, never splitting within a second."""
    group, slot = entries.group, entries.slot
    continues_range = np.append(
        False, (group[1:] == group[:-1]) & ~is_bucket[1:] & ~is_bucket[:-1]
    )
    bounds = np.append(np.flatnonzero(~continues_range), len(slot))
    n_buckets = np.bincount(group, is_bucket)
    for range_index in np.flatnonzero(np.diff(bounds) >= MIN_BUCKET_ENTRIES):
        start, stop = bounds[range_index : range_index + 2]
        bucket_size = max(
            MIN_BUCKET_ENTRIES, n_buckets[group[start]], (stop - start) ** 0.5
        )
        splits = np.linspace(
            start, stop, max(int((stop - start) / bucket_size), 1), endpoint=False
        ).astype(int)
        yield from (
            slice(*endpoints)
            for endpoints in pairwise(
                [*np.unique(slot.searchsorted(slot[splits])), stop]
            )
        )


def _write_changes(
    state: MapState | PagedMap, before: StateSnapshot, after: StateSnapshot
) -> None:
    for key in before.keys() - after.keys():
        state.removeKey(key)
    for key, value in after.items():
        if before.get(key) != value:
            state.updateValue(key, value)


class WindowProcessor(StatefulProcessor):
    """Emits window totals for each queued row, and the run's history for each run summary.

    Once a shard has received `RETENTION` rows, an hourly event-time timer evicts entries older than the
    watermark minus the most recently received retention period.
    """

    def __init__(
        self,
        layout: WindowLayout,
        order: Sequence[str],
        input_schema: StructType,
        output_schema: StructType,
        parcels: bool = False,
    ):
        self._layout = layout
        self._order = order
        self._fields = input_schema.toNullable()
        self._parcels = parcels
        self._queued = to_arrow_schema(self._fields)
        self._answers = to_arrow_schema(output_schema)

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields, layout = self._fields, self._layout
        key_fields = [fields[name] for name in layout.keys]
        entry_fields = [
            StructField(name, ArrayType(fields[name].dataType))
            for name in (TIME, *layout.values)
        ]
        boundary_fields = [
            StructField(name, ArrayType(LongType()))
            for name in (BUCKET_STARTS, BUCKET_ENDS)
        ]
        self._handle = handle
        self._key_state = PagedMap(
            handle,
            KEY_STATE,
            StructType(key_fields),
            StructType(entry_fields + boundary_fields),
        )
        bucket_key_schema = StructType(
            [*key_fields, StructField("bucket_start", LongType())]
        )
        self._bucket_state = handle.getMapState(
            BUCKET_STATE, bucket_key_schema, StructType(entry_fields)
        )
        retention_fields = [
            StructField(field.name, ArrayType(field.dataType))
            for field in (key_fields[-1], fields[TIME])
        ]
        self._retention = handle.getValueState(
            "retention", StructType(retention_fields)
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        chunks = (
            unpack_rows(rows, self._queued)
            if self._parcels
            else map(self._as_arrow, rows)
        )
        with SpooledTemporaryFile(SPOOL_THRESHOLD_BYTES) as spill_file:
            keys, to_score, spools, run_ends, retention_rows = self._sort_out(
                chunks, spill_file
            )
            if retention_rows.num_rows:
                self._retain(retention_rows, timerValues.getCurrentWatermarkInMs())
            self._key_state.open(len(keys) - retention_rows.num_rows)
            if SEED_BATCH in spools:
                self._seed(keys, spools[SEED_BATCH])
            for batch in sorted({*to_score, *run_ends}):
                if batch in to_score:
                    yield from map(
                        self._as_pandas,
                        self._score(keys, pa.concat_tables(to_score.pop(batch))),
                    )
                if batch in run_ends:
                    for key_run_ends in split_by(
                        pa.concat_tables(run_ends[batch]).sort_by("_group"), "_group"
                    ):
                        yield from map(
                            self._as_pandas,
                            self._pass_summary(
                                keys, batch, spools[batch], key_run_ends
                            ),
                        )
        self._key_state.flush()

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() // 1000
        retention = dict(zip(*self._retention.get()))
        self._key_state.open()
        oldest = (
            (state_key, value[0][0]) for state_key, value in self._key_state.iterator()
        )
        stale = {
            state_key: cutoff
            for state_key, time in oldest
            if time < (cutoff := watermark - retention[state_key[-1]])
        }
        cutoffs = to_slot(np.arange(len(stale)), np.fromiter(stale.values(), np.int64))
        self._key_state.open(len(stale))
        histories = self._read(
            stale, lambda starts, ends: _contains_any_slot(starts, ends, cutoffs)
        )
        entries = histories.entries
        histories.save(entries.take(entries.slot >= cutoffs[entries.group]))
        self._key_state.flush()
        return iter(())

    def close(self) -> None:
        release_memory()

    def _retain(self, rows: pa.Table, watermark_ms: int) -> None:
        self._retention.update(
            (rows[self._layout.keys[-1]].to_pylist(), rows[TIME].to_pylist())
        )
        if not list(self._handle.listTimers()):
            self._handle.registerTimer(
                (watermark_ms // CLEANUP_INTERVAL_MS + 1) * CLEANUP_INTERVAL_MS
            )

    def _read(
        self,
        keys: Iterable[tuple],
        should_load: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> KeyHistories:
        empty = self._layout.entries(self._queued.empty_table(), 0)
        return KeyHistories(
            empty, self._key_state, self._bucket_state, list(keys), should_load
        )

    def _sort_out(
        self, chunks: Iterator[pa.Table], spill_file: IO[bytes]
    ) -> tuple[list[tuple], TableChunks, dict[int, Spool], TableChunks, pa.Table]:
        """Split the input into keys (indexed by `_group`), rows to score, spools, run ends and retention rows.

        Rows to score, spools and run ends are keyed by batch. The spools hold the remaining seed and summary
        rows. These can be numerous, so only their numeric columns are kept, in `spill_file`.
        """
        layout = self._layout
        key_to_id = {}
        retention_chunks = [self._queued.empty_table()]
        spool_schema = pa.schema(
            [
                pa.field("_group", pa.int32()),
                *map(self._queued.field, (ROLE, TIME, *layout.values)),
            ]
        )
        to_score = defaultdict(list)
        run_ends = defaultdict(list)
        spools = defaultdict(partial(Spool, spill_file, spool_schema, STEP_ROWS))
        for chunk in chunks:
            role = chunk[ROLE].to_numpy()
            if (is_retention := role == RETENTION).any():
                retention_chunks.append(chunk.filter(is_retention))
            keys, group = factorize_rows(chunk.select(layout.keys))
            group_ids = np.int32(
                [
                    key_to_id.setdefault(key, len(key_to_id))
                    for key in zip(*keys.to_pydict().values())
                ]
            )
            indexed_chunk = with_arrays(chunk, {"_group": group_ids[group]})
            for batch, rows in _split_by_batch(indexed_chunk, role == ROW):
                to_score[batch].append(rows)
            for batch, rows in _split_by_batch(indexed_chunk, role >= RUN_END):
                run_ends[batch].append(rows.select(spool_schema.names))
            for batch, rows in _split_by_batch(
                indexed_chunk, (role == ENTRY) | (role == EDGE)
            ):
                spools[batch].add(
                    rows, to_slot(rows["_group"].to_numpy(), rows[TIME].to_numpy())
                )
        return (
            list(key_to_id),
            to_score,
            spools,
            run_ends,
            pa.concat_tables(retention_chunks),
        )

    def _seed(self, keys: Sequence[tuple], spool: Spool) -> None:
        bounds = to_slot(np.array([0, len(keys)]), MIN_TIME)
        for low, high in pairwise(np.union1d(bounds, spool.cuts(*bounds))):
            for chunk_keys, chunk, group in _iter_sorted_chunks(
                keys, spool.between(low, high), [TIME]
            ):
                entries = self._layout.entries(chunk, group)
                histories = self._read(
                    chunk_keys, partial(_contains_any_slot, slots=entries.slot)
                )
                histories.save(histories.entries.extend(entries).per_second())

    def _score(self, keys: Sequence[tuple], rows: pa.Table) -> Iterator[pa.Table]:
        layout = self._layout
        for chunk_keys, chunk, group in _iter_sorted_chunks(keys, rows, self._order):
            should_load = partial(
                _is_needed,
                layout.marked_slots(chunk, group),
                layout.listed_spans(chunk, group),
            )
            histories = self._read(chunk_keys, should_load)
            scored, history = layout.score_after(histories.entries, chunk, group)
            histories.save(history)
            yield scored

    def _pass_summary(
        self, keys: Sequence[tuple], batch: int, spool: Spool, run_ends: pa.Table
    ) -> Iterator[pa.Table]:
        """Process one key's summary in time slices. Seconds are independent, so the slices share only `run_ends`."""
        layout = self._layout
        group = run_ends["_group"][0].as_py()
        key = keys[group]
        listed = layout.listed_spans(run_ends, 0)
        id_columns = {**dict(zip(layout.keys, key)), RUN: 0, "batch": batch}
        base_slot = to_slot(group, 0)
        entry_times = self._read(
            [key], lambda starts, _: np.zeros(len(starts), bool)
        ).entries.time
        splits = spool.cuts(base_slot + MIN_TIME, base_slot + MAX_TIME + 1) - base_slot
        for low, high in pairwise(
            np.unique(
                [
                    MIN_TIME,
                    *splits,
                    *entry_times[SLAB_BUCKETS::SLAB_BUCKETS],
                    MAX_TIME + 1,
                ]
            )
        ):
            rows, bounds = spool.between(base_slot + low, base_slot + high), to_slot(
                0, np.array([low, high])
            )
            marked = np.append(to_slot(0, rows[TIME].to_numpy()), bounds)
            spans = [ends.clip(*bounds) for ends in listed]
            histories = self._read([key], partial(_is_needed, marked, spans))
            entries = histories.entries
            slice_rows = pa.concat_tables([rows, run_ends])
            in_slice = (entries.time >= low) & (entries.time < high)
            context, updated = layout.pass_run(
                entries.take(in_slice), self._with_constants(slice_rows, id_columns), 0
            )
            histories.save(entries.take(~in_slice).extend(updated).per_second())
            yield self._with_constants(context, {ROLE: ENTRY})
        yield self._with_constants(
            run_ends.filter(run_ends[ROLE].to_numpy() == RUN_END), id_columns
        )

    def _with_constants(self, rows: pa.Table, constants: dict[str, object]) -> pa.Table:
        for name, value in constants.items():
            rows = rows.append_column(
                name,
                pa.repeat(
                    pa.scalar(value, self._queued.field(name).type), rows.num_rows
                ),
            )
        return rows

    def _as_arrow(self, chunk: pd.DataFrame) -> pa.Table:
        columns = [
            pa.array(chunk[plain_name(field.name)], field.type)
            for field in self._queued
        ]
        return pa.table(columns, schema=self._queued)

    def _as_pandas(self, rows: pa.Table) -> pd.DataFrame:
        def get_column(field: pa.Field) -> pa.Array:
            return (
                rows[field.name]
                if field.name in rows.column_names
                else pa.nulls(rows.num_rows, field.type)
            )

        return pa.table(
            {field.name: get_column(field) for field in self._answers}
        ).to_pandas(types_mapper=pd.ArrowDtype)


def _split_by_batch(rows: pa.Table, mask: np.ndarray) -> Iterator[tuple[int, pa.Table]]:
    batch_ids = rows["batch"].to_numpy()
    return (
        (batch, rows.filter(mask & (batch_ids == batch)))
        for batch in np.unique(batch_ids[mask]).tolist()
    )


def _iter_sorted_chunks(
    keys: Sequence[tuple], rows: pa.Table, order: Sequence[str]
) -> Iterator[tuple[list[tuple], pa.Table, np.ndarray]]:
    """Yield chunks of `rows` sorted by key and `order`, with each chunk's keys and each row's index into them.

    Only the row indices are sorted, which avoids a full copy of the table.
    """
    sort_indices = pc.sort_indices(
        rows, [(name, "ascending") for name in ("_group", *order)]
    )
    for start in range(0, rows.num_rows, STEP_ROWS):
        chunk = rows.take(sort_indices.slice(start, STEP_ROWS))
        group_ids, group = np.unique(chunk["_group"].to_numpy(), return_inverse=True)
        yield [keys[group_id] for group_id in group_ids], chunk, group


def _is_needed(
    marked: np.ndarray,
    listed: Sequence[np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    return is_covered(starts, *listed) | _contains_any_slot(starts, ends, marked)


def _contains_any_slot(
    starts: np.ndarray, ends: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    slots = np.sort(slots, axis=None)
    return slots.searchsorted(starts) < slots.searchsorted(ends, "right")
