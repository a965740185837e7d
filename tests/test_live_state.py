"""Tests that streaming window state is correct under any bucketing and cheap to update at any size."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import (
    PAYMENT_SCHEMA,
    Payment,
    generate_edge_case_payments,
    own_cutoff,
    own_span,
    compute_totals,
    compute_windows,
)
from txwatch.functions.measures import amount_measures
from txwatch.operators.window_arrays import Entries, to_slot
from txwatch.operators.windows import WindowFunctions, WindowSpec, trailing_span
from txwatch.settings import ROWS_PER_RUN, overridden
from txwatch.streaming.jobs import LiveJob, StreamOptions
from txwatch.streaming.live_windows import LiveWindows
from txwatch.streaming.window_state import BUCKET_STATE, KeyHistories
from txwatch.workspace import create_small_dataframe


class CountingMapState(dict):
    """Fake MapState that counts the array elements read and written."""

    def __init__(self, io_counts: Counter):
        self.traffic, self.removeKey = io_counts, self.pop

    def exists(self):
        return bool(self)

    def getValue(self, key):
        self.traffic["read"] += sum(map(len, self.get(key, ())))
        return self.get(key)

    def updateValue(self, key, value):
        self.traffic["written"] += sum(map(len, value))
        self[key] = value


def make_live_windows(spark, checkpoint_dir, spec) -> LiveWindows:
    return LiveWindows(
        create_small_dataframe(spark, [], PAYMENT_SCHEMA),
        spec,
        StreamOptions(str(checkpoint_dir), shards=2, partitions=1),
    )


@pytest.mark.parametrize("erasing", [False, True], ids=["keeping", "erasing"])
@pytest.mark.parametrize("listing", [False, True], ids=["totals", "functions"])
def test_bucketed_state_matches_brute_force_windows(spark, tmp_path, erasing, listing):
    """The hot key is split into runs in the second batch and scored without splitting in the others."""
    payments = generate_edge_case_payments(6000)
    actual = {}
    span = trailing_span(col("duration"))
    functions = (
        WindowFunctions("max", when(col("tag") == 1, 0), [np.median])
        if listing
        else None
    )
    eviction_cutoff = span[0] - 200 if erasing else None
    spec = WindowSpec(
        ["key"],
        {"own": span},
        amount_measures(),
        erase_before=eviction_cutoff,
        functions=functions,
    )
    windows = make_live_windows(spark, tmp_path, spec)
    with LiveJob(
        windows.start(
            lambda batch_df, _: actual.update(
                (row.seq, row) for row in batch_df.collect()
            )
        )
    ) as job:
        for batch_id, (start, end) in enumerate(
            [(0, 1000), (1000, 4500), (4500, 5800), (5800, 5803), (5803, 6000)]
        ):
            with overridden(spark, {ROWS_PER_RUN.key: 700}):
                windows.submit(
                    create_small_dataframe(spark, payments[start:end], PAYMENT_SCHEMA),
                    batch_id,
                    end - start,
                )
        job.catch_up()

    expected = compute_windows(
        payments,
        own_span,
        (lambda payment: own_cutoff(payment) - 200) if erasing else None,
    )
    assert {seq: row[6:9] for seq, row in actual.items()} == {
        seq: compute_totals(window) for seq, window in expected.items()
    }
    for row in actual.values() if functions else ():
        assert row.tag != 1 or row.function_value == np.median(
            [payment.amount for payment in expected[row.seq]]
        )
    assert (
        spark.read.format("statestore")
        .option("stateVarName", BUCKET_STATE)
        .load(f"{tmp_path}/windows")
        .count()
        > 3
    )
    assert [path.name for path in (tmp_path / "run_summaries").iterdir()] == ["batch=1"]


def test_state_writes_are_independent_of_idle_card_count(spark, tmp_path):
    def measure_state_writes(n_idle: int) -> tuple[int, int]:
        checkpoint_dir = tmp_path / str(n_idle)
        windows = make_live_windows(
            spark,
            checkpoint_dir,
            WindowSpec(["key"], {"own": trailing_span(60)}, amount_measures()),
        )
        idle_payments = [
            Payment(seq, f"idle {seq // 5}", seq, 1.0, 60, None)
            for seq in range(5 * n_idle)
        ]
        windows.seed(create_small_dataframe(spark, idle_payments, PAYMENT_SCHEMA))
        with LiveJob(query := windows.start(lambda batch_df, _: None)) as job:
            windows.submit(
                create_small_dataframe(
                    spark, [Payment(10**6, "idle 0", 7, 1.0, 60, None)], PAYMENT_SCHEMA
                ),
                0,
                1,
            )
            job.catch_up()
            *_, last_progress = (
                progress for progress in query.recentProgress if progress.numInputRows
            )
        return (
            last_progress.stateOperators[0].numRowsUpdated,
            (checkpoint_dir / "windows/state/0/0/2.changelog").stat().st_size,
        )

    (n_entries, n_bytes), large_state_writes = measure_state_writes(
        20
    ), measure_state_writes(2000)
    assert n_entries == 1 and large_state_writes == (n_entries, n_bytes)


def test_hot_key_update_reads_and_writes_small_fraction_of_state():
    io_counts = Counter()
    states = CountingMapState(io_counts), CountingMapState(io_counts)

    def append_payments(times: np.ndarray) -> Entries:
        new_entries = Entries(to_slot(0, times), [np.ones(len(times))], ["sum"])
        histories = KeyHistories(
            new_entries.take(slice(0)),
            *states,
            [("busy",)],
            lambda starts, ends: ends >= new_entries.slot[0],
        )
        histories.save(histories.entries.extend(new_entries).per_second())
        return histories.entries

    for day in range(12):
        append_payments(np.arange(86_400) + day * 86_400)
    io_counts.clear()
    assert append_payments(np.array([12 * 86_400 - 5])).values[0].sum() == 12 * 86_400
    assert max(io_counts.values()) < 12 * 86_400 / 50
