"""NumPy kernels for trailing windows: range aggregates over one sorted chunk of a partition.

A window is bounded by both event time and arrival order, which a SQL frame cannot express.
Here it is decomposed into O(log n) aligned blocks of the time-sorted rows, each holding running
totals in arrival order. The computation is vectorized over all rows of a chunk and never subtracts
totals, so a very large amount cannot affect the precision of windows that do not contain it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

TIME_BITS = 36
TIME_MASK = (1 << TIME_BITS) - 1
MIN_TIME = -(1 << (TIME_BITS - 1))
MAX_TIME = -MIN_TIME - 1

AGG_UFUNCS = {"sum": np.add, "max": np.maximum, "min": np.minimum}

# Batch size for range queries, which limits the size of temporary arrays.
RANGES_PER_CHUNK = 1 << 16


def to_slot(group_id: np.ndarray | int, time: np.ndarray) -> np.ndarray:
    """Pack a group ID and a time in seconds into one sortable integer, so many keys can share an array."""
    return (
        (np.asarray(group_id, np.int64) << TIME_BITS)
        + np.clip(time, MIN_TIME, MAX_TIME)
        - MIN_TIME
    )


def from_slot(slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return slot >> TIME_BITS, (slot & TIME_MASK) + MIN_TIME


def is_covered(slot: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return whether each slot is in any [start, stop) span. `starts` and `stops` must each be sorted."""
    return starts.searchsorted(slot, "right") > stops.searchsorted(slot, "right")


def _identity_value(kind: str, dtype: np.dtype) -> np.generic:
    low, high = (
        (-np.inf, np.inf)
        if dtype.kind == "f"
        else (np.iinfo(dtype).min, np.iinfo(dtype).max)
    )
    return dtype.type({"sum": 0, "max": low, "min": high}[kind])


@dataclass(frozen=True)
class Entries:
    """Columnar history rows: one slot per row and one array of values per measure."""

    slot: np.ndarray
    values: Sequence[np.ndarray]
    kinds: Sequence[str]

    @property
    def group(self) -> np.ndarray:
        return self.slot >> TIME_BITS

    @property
    def time(self) -> np.ndarray:
        return (self.slot & TIME_MASK) + MIN_TIME

    def take(self, indexer: np.ndarray) -> Entries:
        return replace(
            self,
            slot=self.slot[indexer],
            values=[values[indexer] for values in self.values],
        )

    def extend(self, other: Entries) -> Entries:
        values = [np.concatenate(pair) for pair in zip(self.values, other.values)]
        return replace(
            self, slot=np.concatenate([self.slot, other.slot]), values=values
        )

    def condense(self, labels: np.ndarray) -> Entries:
        """Aggregate consecutive entries with the same non-negative label, keeping the first one's slot."""
        starts = np.flatnonzero(np.diff(labels, prepend=-1))
        values = [
            AGG_UFUNCS[kind].reduceat(values, starts)
            for kind, values in zip(self.kinds, self.values)
        ]
        return Entries(self.slot[starts], values, self.kinds)

    def per_second(self) -> Entries:
        sorted_entries = self.take(np.argsort(self.slot, kind="stable"))
        return sorted_entries.condense(sorted_entries.slot)

    def surviving(self, cutoff: np.ndarray) -> Entries:
        """Return the entries not evicted by their own cutoff or by a later one for the same key."""
        group_offset = 2 * (self.group << TIME_BITS)
        horizon = (
            np.maximum.accumulate((cutoff - group_offset)[::-1])[::-1] + group_offset
        )
        return self.take(self.slot >= horizon)

    def totals(
        self, first: np.ndarray, last: np.ndarray, seen: np.ndarray
    ) -> list[np.ndarray]:
        return range_totals(self, first, last, seen)


@dataclass(frozen=True)
class ListedEntries(Entries):
    """History that is not pre-aggregated per second, for functions that need the individual entries."""

    def per_second(self) -> Entries:
        return self.take(np.argsort(self.slot, kind="stable"))


@dataclass(frozen=True)
class TopEntries(Entries):
    """History for top-N windows, which need only the `top` entries ranked lexicographically by the measures."""

    top: int

    def _best_first(self) -> np.ndarray:
        ranks = [np.unique(values, return_inverse=True)[1] for values in self.values]
        return np.lexsort(
            [-rank if kind == "max" else rank for kind, rank in zip(self.kinds, ranks)][
                ::-1
            ]
        )

    def condense(self, labels: np.ndarray) -> Entries:
        """Keep the top N entries per label. `labels` must be sorted ascending."""
        by_rank = self._best_first()
        by_label = by_rank[np.argsort(labels[by_rank], kind="stable")]
        return self.take(
            np.sort(
                by_label[
                    np.arange(len(labels)) - labels.searchsorted(labels) < self.top
                ]
            )
        )

    def totals(
        self, first: np.ndarray, last: np.ndarray, seen: np.ndarray
    ) -> list[np.ndarray]:
        """Return each range's top N entries in rank order, splitting the range around each selected entry."""
        sentinel = len(self.slot)
        by_rank = self._best_first()
        by_time = np.argsort(self.slot, kind="stable")
        rank_entries = Entries(
            slot=np.argsort(by_time), values=[np.argsort(by_rank)], kinds=["min"]
        )
        sorted_slots = self.slot[by_time]
        pending_ranges = [
            (
                sorted_slots.searchsorted(first, "left"),
                sorted_slots.searchsorted(last, "right") - 1,
            )
        ]
        candidates = np.empty((3, 0, *first.shape), np.int64)
        top_indices = []
        for _ in range(self.top):
            low, high = np.stack(pending_ranges, axis=1)
            (best_rank,) = range_totals(rank_entries, low, high, seen)
            candidates = np.concatenate(
                [candidates, [best_rank.clip(max=sentinel), low, high]], axis=1
            )
            best_idx = candidates[:1].argmin(axis=1, keepdims=True)
            best_rank, low, high = np.take_along_axis(candidates, best_idx, axis=1)[
                :, 0
            ]
            np.put_along_axis(candidates[:1], best_idx, sentinel, axis=1)

            top_indices.append(np.append(by_rank, sentinel)[best_rank])
            pivot = rank_entries.slot.take(top_indices[-1], mode="clip")
            high = np.where(best_rank == sentinel, -1, high)
            pending_ranges = [(low, np.minimum(pivot - 1, high)), (pivot + 1, high)]
        return [values[np.vstack(top_indices)] for values in _padded(self)]


def _padded(entries: Entries) -> list[np.ndarray]:
    """Return each value array with its identity value appended as a sentinel for a missing entry."""
    return [
        np.append(values, _identity_value(kind, values.dtype))
        for kind, values in zip(entries.kinds, entries.values)
    ]


def range_totals(
    entries: Entries, first: np.ndarray, last: np.ndarray, seen: np.ndarray | int
) -> list[np.ndarray]:
    """Aggregate each inclusive slot range, considering only the first `seen` entries in arrival order."""
    size = len(entries.slot)
    arrival_idx = np.argsort(entries.slot, kind="stable")
    sorted_slots = entries.slot[arrival_idx]
    low = sorted_slots.searchsorted(first.ravel(), "left")
    high = sorted_slots.searchsorted(last.ravel(), "right")
    seen = np.broadcast_to(seen, first.shape).ravel()
    padded = _padded(entries)
    totals = [np.full(first.size, values[-1]) for values in padded]

    block_size = 1
    while (is_active := low < high).any():
        arrival_idx = np.append(
            arrival_idx, np.full(-arrival_idx.size % block_size, size)
        ).reshape(-1, block_size)
        arrival_idx.sort(axis=1, kind="stable")
        search_keys = (
            arrival_idx + np.arange(len(arrival_idx))[:, None] * (size + 1)
        ).ravel()
        prefix_totals = [
            AGG_UFUNCS[kind].accumulate(values[arrival_idx], axis=1)
            for kind, values in zip(entries.kinds, padded)
        ]
        for start in range(0, first.size, RANGES_PER_CHUNK):
            chunk = slice(start, start + RANGES_PER_CHUNK)
            for bound, offset in ((low, 0), (high, 1)):
                range_idx = start + np.flatnonzero(bound[chunk] & is_active[chunk])
                block = bound[range_idx] - offset
                end = search_keys.searchsorted(block * (size + 1) + seen[range_idx])
                nonempty_idx = np.flatnonzero(end > block * block_size)
                range_idx = range_idx[nonempty_idx]
                end = end[nonempty_idx] - 1
                for kind, total, prefix in zip(entries.kinds, totals, prefix_totals):
                    total[range_idx] = AGG_UFUNCS[kind](
                        total[range_idx], prefix.take(end)
                    )
        low += 1
        low >>= 1
        high >>= 1
        block_size *= 2
    return [total.reshape(first.shape) for total in totals]


def range_totals_with_eviction(
    entries: Entries,
    first: np.ndarray,
    last: np.ndarray,
    cutoff: np.ndarray,
    query_idx: np.ndarray | slice = slice(None),
) -> list[np.ndarray]:
    """Compute window totals for the entries at `query_idx`, where every entry evicts earlier ones below its `cutoff`.

    The watermark is the maximum cutoff so far. An entry that arrives at or above it is retained until
    the watermark passes it, which only shortens windows. An entry that arrives below it is late: it is
    retained until the next cutoff above its slot, and is added to the windows of the rows in between.
    """
    watermark = np.maximum.accumulate(cutoff)
    is_on_time = entries.slot >= watermark
    totals = range_totals(
        entries.take(is_on_time),
        np.maximum(first, watermark[query_idx]),
        last,
        np.cumsum(is_on_time)[query_idx],
    )
    row_to_window = np.full(len(cutoff), -1)
    row_to_window[query_idx] = np.arange(first.shape[-1])
    for level, blocks, entry_idx in _lifetime_blocks(
        entries.slot, cutoff, np.flatnonzero(~is_on_time)
    ):
        row_idx = (
            (np.unique(blocks) << level)[:, None] + np.arange(1 << level)
        ).ravel()
        row_idx = row_idx[row_to_window[row_idx] >= 0]
        late_entries, window_idx = entries.take(entry_idx), row_to_window[row_idx]
        late_entries = replace(late_entries, slot=to_slot(blocks, late_entries.time))
        bounds = [
            (row_idx >> level << TIME_BITS) + (bound[:, window_idx] & TIME_MASK)
            for bound in (first, last)
        ]
        for kind, total, late_total in zip(
            entries.kinds, totals, range_totals(late_entries, *bounds, len(entry_idx))
        ):
            total[:, window_idx] = AGG_UFUNCS[kind](total[:, window_idx], late_total)
    return totals


def window_members(
    slot: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    cutoff: np.ndarray,
    query_idx: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each entry in `query_idx`, yield the indices of the entries in its window, ordered by event time."""
    evicted_at = np.arange(len(slot))
    for level, _, entry_idx in (
        _lifetime_blocks(slot, cutoff, evicted_at.copy()) if len(query_idx) else ()
    ):
        evicted_at[entry_idx] += 1 << level
    by_time = np.argsort(slot, kind="stable")
    sorted_slots = slot[by_time]
    evicted_at = evicted_at[by_time]
    for row_idx, low, high in zip(
        query_idx,
        sorted_slots.searchsorted(first[query_idx]),
        sorted_slots.searchsorted(last[query_idx], "right"),
    ):
        candidates = by_time[low:high]
        yield candidates[(candidates <= row_idx) & (row_idx < evicted_at[low:high])]


def _lifetime_blocks(
    slot: np.ndarray, cutoff: np.ndarray, entry_idx: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Decompose the rows between each given entry's arrival and eviction into aligned blocks of 2 ** level rows."""
    depth = len(cutoff).bit_length()
    max_cutoffs = [
        np.append(cutoff, np.full((1 << depth) - len(cutoff), np.iinfo(np.int64).max))
    ]
    for _ in range(depth - 1):
        max_cutoffs.append(np.maximum(max_cutoffs[-1][::2], max_cutoffs[-1][1::2]))

    cursor, slot = entry_idx.copy(), slot[entry_idx]
    for step, level in enumerate([*range(depth), *reversed(range(depth))]):
        block = cursor >> level
        is_retained = (block << level == cursor) & (max_cutoffs[level][block] <= slot)
        if step < depth:
            is_retained &= block % 2 == 1
        if is_retained.any():
            yield level, block[is_retained], entry_idx[is_retained]
            cursor[is_retained] += 1 << level


def nth_entries(
    slot: np.ndarray,
    by_rank: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    seen: np.ndarray,
    nth: np.ndarray,
) -> np.ndarray:
    """Return the index of each window's `nth` entry in `by_rank` order, which must sort by key first.

    Binary search determines the entry's position in that order one bit at a time, by counting how
    many of the window's entries fall in the lower half of the remaining range.
    """
    group_id = slot >> TIME_BITS
    group_start = group_id.searchsorted(group_id)
    rank = np.argsort(by_rank) - group_start
    position = group_id.searchsorted(first >> TIME_BITS)
    group_size = group_id.searchsorted(first >> TIME_BITS, "right") - position
    nth = nth.copy()
    for bit in reversed(range(int(group_size.max(initial=1) - 1).bit_length())):
        in_lower_half = (rank >> bit) % 2 == 0
        lower_slots = (
            (group_start + (rank >> bit << bit) << TIME_BITS) + (slot & TIME_MASK)
        )[in_lower_half]
        query_idx = np.flatnonzero(group_size > 1 << bit)
        bounds = [
            (position[query_idx] << TIME_BITS) + (bound[query_idx] & TIME_MASK)
            for bound in (first, last)
        ]
        lower_entries = Entries(
            lower_slots, [np.ones(len(lower_slots), np.int64)], ["sum"]
        )
        (lower_count,) = range_totals(
            lower_entries,
            *bounds,
            np.append(0, np.cumsum(in_lower_half))[seen[query_idx]],
        )
        in_upper_half = nth[query_idx] > lower_count
        nth[query_idx[in_upper_half]] -= lower_count[in_upper_half]
        position[query_idx[in_upper_half]] += 1 << bit
    return by_rank[position]
