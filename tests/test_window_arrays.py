import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import (
    Payment,
    own_cutoff,
    own_span,
    compute_totals,
    compute_windows,
)
from txwatch.operators.window_arrays import (
    Entries,
    TopEntries,
    range_totals_with_eviction,
    nth_entries,
    range_totals,
    to_slot,
)

thorough_settings = settings(max_examples=300, deadline=None, database=None)


@st.composite
def chunks(draw):
    row_strategy = st.tuples(
        st.integers(0, 2), st.integers(-20, 20), st.integers(-5, 9), st.integers(0, 25)
    )
    rows = sorted(
        draw(st.lists(row_strategy, min_size=1, max_size=70)), key=lambda row: row[0]
    )
    return [
        Payment(seq, key, time, float(amount), duration, 0)
        for seq, (key, time, amount, duration) in enumerate(rows)
    ]


def to_window_arrays(payments):
    _, key, time, amount, duration, _ = map(np.array, zip(*payments))
    entries = Entries(
        to_slot(key, time),
        [np.ones(len(key), np.int64), amount, amount],
        ["sum", "sum", "max"],
    )
    return entries, to_slot(key, time - duration), to_slot(key, time)


@thorough_settings
@given(chunks())
def test_range_totals_exclude_later_arrivals(payments):
    entries, starts, ends = to_window_arrays(payments)
    totals = range_totals(entries, starts, ends, np.arange(len(payments)) + 1)
    assert list(zip(*totals)) == [
        compute_totals(window)
        for window in compute_windows(payments, own_span).values()
    ]


@thorough_settings
@given(chunks())
def test_evicted_entries_are_excluded_from_later_windows(payments):
    entries, cutoffs, ends = to_window_arrays(payments)
    totals = range_totals_with_eviction(
        entries, np.stack([cutoffs, ends - 3]), np.stack([ends, ends]), cutoffs
    )
    for span_index, span in enumerate(
        [own_span, lambda row: (row.created_at - 3, row.created_at)]
    ):
        expected = [
            compute_totals(window)
            for window in compute_windows(payments, span, own_cutoff).values()
        ]
        assert list(zip(*(total[span_index] for total in totals))) == expected


@thorough_settings
@given(chunks())
def test_retained_entries_match_final_history_per_key(payments):
    entries, cutoffs, _ = to_window_arrays(payments)
    history_by_seq = compute_windows(payments, lambda row: (-99, 99), own_cutoff)
    last_seq_by_key = {row.key: row.seq for row in payments}
    retained = entries.surviving(cutoffs)
    expected = [
        (row.key, row.created_at)
        for seq in last_seq_by_key.values()
        for row in history_by_seq[seq]
    ]
    assert list(zip(retained.group, retained.time)) == expected


@thorough_settings
@given(chunks(), st.integers(0, 100))
def test_nth_entries_match_a_sorted_window(payments, rank_offset):
    entries, starts, ends = to_window_arrays(payments)
    windows = [
        sorted(rows, key=lambda row: (row.amount, row.seq))
        for rows in compute_windows(payments, own_span).values()
    ]
    ranks = np.array([rank_offset % len(window) + 1 for window in windows])
    sort_order = np.lexsort([entries.values[1], entries.group])
    actual = nth_entries(
        entries.slot, sort_order, starts, ends, np.arange(len(payments)) + 1, ranks
    )
    assert list(actual) == [
        window[rank - 1].seq for window, rank in zip(windows, ranks)
    ]


@thorough_settings
@given(chunks(), st.integers(1, 4))
def test_top_entries_match_a_sorted_window(payments, top_k):
    entries, starts, ends = to_window_arrays(payments)
    arrival_order = np.arange(len(payments))
    top_entries = TopEntries(
        entries.slot, [entries.values[1], arrival_order], ["max", "min"], top_k
    )
    _, actual = top_entries.totals(starts[None], ends[None], arrival_order + 1)
    windows = [
        sorted(rows, key=lambda row: (-row.amount, row.seq))
        for rows in compute_windows(payments, own_span).values()
    ]
    expected = [[row.seq for row in rows[:top_k]] for rows in windows]
    assert [list(seqs[seqs < len(payments)]) for seqs in actual.T] == expected


def test_large_amount_causes_no_precision_loss_in_later_windows():
    payments = [
        Payment(0, 0, 0, 3e38, 5, 0),
        Payment(1, 0, 10, 0.25, 5, 0),
        Payment(2, 0, 11, 0.5, 5, 0),
    ]
    entries, starts, ends = to_window_arrays(payments)
    assert list(range_totals(entries, starts, ends, np.arange(3) + 1)[1]) == [
        3e38,
        0.25,
        0.75,
    ]
