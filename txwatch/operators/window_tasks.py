"""Executor-side operations on a window's internal columns: score rows, summarize runs and propagate history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txwatch.operators.groups import with_arrays
from txwatch.operators.runs import RUN
from txwatch.operators.window_arrays import (
    MIN_TIME,
    Entries,
    ListedEntries,
    TopEntries,
    range_totals_with_eviction,
    is_covered,
    to_slot,
    window_members,
)

TIME, CUTOFF, ROLE = "_time", "_cutoff", "_role"

# Columns for the index of the function applied to a row's first window (-1 for none) and its result.
FUNCTION = "_function"
FUNCTION_VALUE = "function_value"

# Internal row types: a history-only entry, a row to score, a window boundary in a run, an end-of-run
# marker whose time is the run's maximum cutoff, and the start and stop of a span read by its functions.
ENTRY, ROW, EDGE, RUN_END, LIST_START, LIST_STOP = range(6)

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class WindowLayout:
    """A window's internal column names. Unlike the Column expressions, this can be serialized to executors."""

    keys: list[str]
    firsts: list[str]
    lasts: list[str]
    values: list[str]
    kinds: list[str]
    totals: list[list[str]]
    erasing: bool
    include_current: bool
    top: int | None
    functions: list[Callable[[np.ndarray], float]]
    function_input: int | None

    @property
    def bounds(self) -> list[str]:
        return [*self.firsts, *self.lasts, *([CUTOFF] if self.erasing else [])]

    @property
    def edges_per_row(self) -> int:
        """Number of distinct window boundaries per row. Each may add a history entry to the row's run."""
        return len({*self.firsts, *self.lasts})

    def entries(self, table: pa.Table, group_id: np.ndarray | int) -> Entries:
        fields = (
            to_slot(group_id, table[TIME].to_numpy()),
            [table[name].to_numpy() for name in self.values],
            self.kinds,
        )
        return (
            TopEntries(*fields, self.top)
            if self.top
            else (ListedEntries if self.functions else Entries)(*fields)
        )

    def columns(self, entries: Entries) -> Arrays:
        return {TIME: entries.time, **dict(zip(self.values, entries.values))}

    def _bound_slots(self, table: pa.Table, group_id: np.ndarray) -> np.ndarray:
        return to_slot(
            group_id, np.stack([table[name].to_numpy() for name in self.bounds])
        )

    def marked_slots(self, table: pa.Table, group_id: np.ndarray) -> np.ndarray:
        """Return the slots of every row's window bounds and event time."""
        return np.append(
            self._bound_slots(table, group_id),
            to_slot(group_id, table[TIME].to_numpy()),
        )

    def listed_spans(
        self, table: pa.Table, group_id: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of the disjoint spans read by the functions of these rows or run summaries."""
        role = (
            table[ROLE].to_numpy()
            if ROLE in table.column_names
            else np.full(table.num_rows, ROW)
        )
        slot = to_slot(group_id, table[TIME].to_numpy())
        starts = slot[role == LIST_START]
        stops = slot[role == LIST_STOP]
        if FUNCTION in table.column_names:
            has_function = (role == ROW) & (table[FUNCTION].to_numpy() >= 0)
            first, last, _ = self._split(
                self._bound_slots(table, group_id)[:, has_function]
            )
            starts = np.append(starts, first[0])
            stops = np.append(stops, last[0] + 1)
        starts, stops = np.sort(starts), np.sort(stops)
        overlaps = np.flatnonzero(starts[1:] <= stops[:-1])
        return np.delete(starts, overlaps + 1), np.delete(stops, overlaps)

    def _split(self, bounds: np.ndarray) -> list[np.ndarray]:
        return np.split(bounds, [len(self.firsts), 2 * len(self.firsts)])

    def _cutoffs(
        self, entries: Entries, bounds: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Return each entry's eviction cutoff. Only entries at `query_idx` have `bounds`; the rest evict nothing."""
        cutoff = to_slot(entries.group, MIN_TIME)
        if self.erasing:
            cutoff[query_idx] = bounds[-1]
        return cutoff

    def _totals(
        self,
        entries: Entries,
        bounds: np.ndarray,
        table: pa.Table,
        query_idx: np.ndarray,
    ) -> Arrays:
        """Compute totals within `bounds` for the rows of `table`, which are located at `query_idx` in `entries`."""
        (first, last, _), cutoff = self._split(bounds), self._cutoffs(
            entries, bounds, query_idx
        )
        if self.erasing:
            totals = range_totals_with_eviction(entries, first, last, cutoff, query_idx)
        else:
            totals = entries.totals(first, last, query_idx + self.include_current)
        totals_by_name = {
            name: total
            for names, span_totals in zip(self.totals, totals)
            for name, total in zip(names, span_totals)
        }
        if self.functions:
            function_idx = table[FUNCTION].to_numpy()
            values = entries.values[self.function_input]
            function_rows = np.flatnonzero(function_idx >= 0)
            results = np.zeros(table.num_rows)
            span = np.zeros((2, len(values)), np.int64)
            span[:, query_idx] = first[0], last[0]
            for row_idx, entry_idx in zip(
                function_rows,
                window_members(entries.slot, *span, cutoff, query_idx[function_rows]),
            ):
                results[row_idx] = self.functions[function_idx[row_idx]](
                    values[entry_idx]
                )
            totals_by_name[FUNCTION_VALUE] = results
        return totals_by_name

    def score(self, table: pa.Table, group_id: np.ndarray) -> pa.Table:
        """Add window totals to rows sorted by group and arrival order. History-only rows are dropped from the output."""
        entries = self.entries(table, group_id)
        query_idx = np.arange(table.num_rows)
        if ROLE in table.column_names:
            query_idx = np.flatnonzero(table[ROLE].to_numpy() == ROW)
            table = table.take(query_idx)
        return with_arrays(
            table,
            self._totals(
                entries, self._bound_slots(table, group_id[query_idx]), table, query_idx
            ),
        )

    def score_after(
        self, history: Entries, table: pa.Table, group_id: np.ndarray
    ) -> tuple[pa.Table, Entries]:
        """Add window totals to arrival-ordered rows that follow `history`, and return them with the updated history."""
        entries = history.extend(self.entries(table, group_id))
        bounds = self._bound_slots(table, group_id)
        by_group = np.argsort(entries.group, kind="stable")
        entries = entries.take(by_group)
        query_idx = np.argsort(by_group)[len(history.slot) :]
        retained = (
            entries.surviving(self._cutoffs(entries, bounds, query_idx))
            if self.erasing
            else entries
        )
        return (
            with_arrays(table, self._totals(entries, bounds, table, query_idx)),
            retained.per_second(),
        )

    def summarize(self, table: pa.Table, run_id: np.ndarray) -> pa.Table:
        """Reduce each run to an `ENTRY` per retained second, its distinct `EDGE`s and a `RUN_END`."""
        entries = self.entries(table, run_id)
        run_starts = np.flatnonzero(np.diff(run_id, prepend=-1))
        first, last, cutoff = self._split(self._bound_slots(table, run_id))
        cutoff = cutoff[0] if self.erasing else to_slot(run_id, MIN_TIME)
        edges = np.unique(
            np.concatenate([first[first <= last], last[first <= last] + 1, cutoff])
        )
        slots_by_role = [
            edges,
            np.maximum.reduceat(cutoff, run_starts),
            *self.listed_spans(table, run_id),
        ]
        marker_slots = np.concatenate(slots_by_role)
        placeholders = [
            np.zeros(len(marker_slots), values.dtype) for values in entries.values
        ]
        retained = entries.surviving(cutoff).per_second()
        summary = retained.extend(Entries(marker_slots, placeholders, self.kinds))
        roles = np.int32([ENTRY, EDGE, RUN_END, LIST_START, LIST_STOP])
        role = np.repeat(roles, [len(retained.slot), *map(len, slots_by_role)])
        run_keys = table.select([*self.keys, RUN]).take(run_starts[summary.group])
        return with_arrays(run_keys, {ROLE: role, **self.columns(summary)})

    def pass_run(
        self, history: Entries, summary: pa.Table, group_id: int
    ) -> tuple[pa.Table, Entries]:
        """Advance time-sorted history through one run of the key identified by `group_id`.

        Returns the compacted history that the run needs, and the history after the run. Seconds are only
        merged when none of the run's window boundaries separates them, so its results are unaffected.
        """
        summary_entries = self.entries(summary, group_id)
        role = summary[ROLE].to_numpy()
        in_group = history.group == group_id
        group_history = history.take(in_group)
        segment_id = np.sort(summary_entries.slot[role == EDGE]).searchsorted(
            group_history.slot, "right"
        )
        context = group_history.condense(
            segment_id
            + np.cumsum(
                is_covered(group_history.slot, *self.listed_spans(summary, group_id))
            )
        )
        run_keys = summary.select([*self.keys, RUN]).take(
            np.zeros(len(context.slot), np.int64)
        )
        retained = history.take(
            ~in_group | (history.slot >= summary_entries.slot[role == RUN_END])
        )
        return (
            with_arrays(run_keys, self.columns(context)),
            retained.extend(summary_entries.take(role == ENTRY)).per_second(),
        )

    def carry(self, summaries: pa.Table, bucket_id: np.ndarray) -> pa.Table:
        """Apply `pass_run` to each run in order. `summaries` must be sorted by per-key time bucket, then by run."""
        contexts = []
        for bucket_summaries in split_by(
            with_arrays(summaries, {"_group": bucket_id}), "_group"
        ):
            history = self.entries(bucket_summaries.slice(0, 0), 0)
            for summary in split_by(bucket_summaries, RUN):
                context, history = self.pass_run(history, summary, 0)
                contexts.append(context)
        return pa.concat_tables(contexts).combine_chunks()


def split_by(table: pa.Table, *names: str) -> list[pa.Table]:
    """Split a sorted table into contiguous slices with equal values in the integer columns `names`."""
    is_boundary = np.any([np.diff(table[name].to_numpy()) for name in names], axis=0)
    offsets = [0, *(np.flatnonzero(is_boundary) + 1), table.num_rows]
    return [
        table.slice(start, end - start)
        for start, end in zip(offsets, offsets[1:])
        if end > start
    ]
