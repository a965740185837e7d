"""Test that a streaming window shard processes data in bounded chunks without changing the results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import (
    PAYMENT_SCHEMA,
    generate_edge_case_payments,
    own_cutoff,
    own_span,
    compute_totals,
    compute_windows,
)
from tests.processors import (
    LocalShard,
    measure_peak_memory_mb,
    generate_uniform_payments,
)
from txwatch.functions.measures import amount_measures
from txwatch.operators.window_tasks import ENTRY, ROLE
from txwatch.operators.windows import WindowFunctions, WindowSpec, trailing_span
from txwatch.streaming import window_state
from txwatch.workspace import create_small_dataframe


@pytest.fixture
def short_steps(monkeypatch):
    monkeypatch.setattr(window_state, "STEP_ROWS", 70, raising=False)
    monkeypatch.setattr(window_state, "SLAB_BUCKETS", 3, raising=False)


def make_window_spec(evict: bool = True, **kwargs) -> WindowSpec:
    span = trailing_span(col("duration"))
    return WindowSpec(
        ["key"],
        {"own": span},
        amount_measures(),
        erase_before=span[0] if evict else None,
        **kwargs,
    )


def totals_by_seq(scored_batches: list[pa.Table]) -> dict[int, tuple]:
    return {
        row["seq"]: (row["own_count"], row["own_sum"], row["own_max"])
        for batch in scored_batches
        for row in batch.to_pylist()
    }


def score_with_summaries(
    spark, spec: WindowSpec, payments: list
) -> tuple[list[pa.Table], int]:
    """Score one hot key in batches. Return the scored batches and the maximum state entries per output chunk."""
    shard = LocalShard(spark, spec)
    scored_batches = []
    max_entries = 0
    rows = shard.rows(create_small_dataframe(spark, payments, PAYMENT_SCHEMA))
    for start in range(0, len(payments), 450):
        batch = rows.slice(start, 450)
        entry_chunks = [
            chunk.filter(chunk[ROLE].to_numpy() == ENTRY)
            for chunk in shard.answers(shard.summary(batch))
        ]
        history = spec.layout.entries(pa.concat_tables(entry_chunks), 0)
        max_entries = max(max_entries, *map(len, entry_chunks))
        scored_batches.append(
            spec.layout.score_after(history, batch, np.zeros(batch.num_rows, np.int64))[
                0
            ]
        )
    return scored_batches, max_entries


def test_memory_is_bounded_for_large_hot_key_summary(spark):
    shard = LocalShard(spark, make_window_spec())
    summary = shard.summary(shard.rows(generate_uniform_payments(spark, 0, 600_000)))
    assert measure_peak_memory_mb(lambda: shard.n_answers(summary)) < 15


@pytest.mark.parametrize("erasing", [False, True], ids=["keeping", "erasing"])
def test_hot_key_history_is_preserved_when_saved_in_chunks(spark, short_steps, erasing):
    payments = [
        payment
        for payment in generate_edge_case_payments(9000)
        if payment.key == "pooled"
    ]
    scored_batches, max_entries = score_with_summaries(
        spark, make_window_spec(erasing), payments
    )
    expected = compute_windows(payments, own_span, own_cutoff if erasing else None)
    assert totals_by_seq(scored_batches) == {
        seq: compute_totals(window) for seq, window in expected.items()
    }
    assert max_entries <= 71


def test_memory_is_bounded_with_many_windows_per_payment(spark):
    spans = {
        f"last{seconds}": trailing_span(seconds) for seconds in range(100, 1000, 100)
    }
    shard = LocalShard(
        spark,
        WindowSpec(["key"], spans, amount_measures(), erase_before=spans["last900"][0]),
    )
    rows = shard.rows(generate_uniform_payments(spark, 0, 130_000, n_keys=50))
    assert measure_peak_memory_mb(lambda: shard.n_answers(rows)) < 70


@pytest.mark.parametrize("erasing", [False, True], ids=["keeping", "erasing"])
def test_custom_function_inputs_are_emitted_in_bounded_chunks(
    spark, short_steps, erasing
):
    payments = [
        payment
        for payment in generate_edge_case_payments(12_000)
        if payment.key == "pooled"
    ]
    spec = make_window_spec(
        erasing, functions=WindowFunctions("max", when(col("tag") == 1, 0), [np.median])
    )
    scored_batches, max_entries = score_with_summaries(spark, spec, payments)
    expected = compute_windows(payments, own_span, own_cutoff if erasing else None)
    actual = {
        row["seq"]: row["function_value"]
        for row in pa.concat_tables(scored_batches).to_pylist()
        if row["tag"] == 1
    }
    tagged_seqs = (payment.seq for payment in payments if payment.tag == 1)
    assert actual == {
        seq: np.median([payment.amount for payment in expected[seq]])
        for seq in tagged_seqs
    }
    assert max_entries < 500


def test_chunking_preserves_event_time_order(spark, short_steps):
    payments = generate_edge_case_payments(1500)
    shard = LocalShard(spark, make_window_spec(order=["created_at", "seq"]))
    scored_batches = list(
        shard.answers(
            shard.rows(create_small_dataframe(spark, payments, PAYMENT_SCHEMA))
        )
    )
    sorted_payments = sorted(payments, key=lambda payment: payment.created_at)
    expected = compute_windows(
        [payment._replace(seq=i) for i, payment in enumerate(sorted_payments)],
        own_span,
        own_cutoff,
    )
    assert totals_by_seq(scored_batches) == {
        sorted_payments[i].seq: compute_totals(window) for i, window in expected.items()
    }
    assert max(map(len, scored_batches)) == 70


def test_new_job_emits_output_before_backlog_is_fully_scored(spark):
    shard = LocalShard(spark, make_window_spec())
    output_chunks = shard.answers(
        shard.rows(
            generate_uniform_payments(spark, 0, 100_000, n_keys=10, duration=1000)
        )
    )
    first_chunk_size = next(output_chunks).num_rows
    n_written = shard.handle.calls["written"]
    assert first_chunk_size + sum(map(len, output_chunks)) == 100_000
    assert first_chunk_size < 50_000 and n_written < shard.handle.calls["written"]


def test_memory_is_bounded_for_key_just_below_split_threshold(spark):
    shard = LocalShard(spark, make_window_spec())
    counts = []
    rows = shard.rows(generate_uniform_payments(spark, 0, 200_000))
    assert (
        measure_peak_memory_mb(
            lambda: counts.extend(
                chunk["own_count"].to_numpy() for chunk in shard.answers(rows)
            )
        )
        < 20
    )
    assert (np.concatenate(counts) == np.arange(1, 200_001).clip(max=61)).all()
