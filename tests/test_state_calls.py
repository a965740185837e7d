"""Tests that batches with many keys make few state store calls and that state is consistent across batch sizes."""

import random
from functools import partial

import pandas as pd
from pyspark.sql.types import StructType

from tests.brute_force import PAYMENT_SCHEMA
from tests.processors import FakeProcessorHandle, LocalShard, generate_uniform_payments
from txwatch.functions.measures import amount_measures
from txwatch.operators.windows import WindowSpec, trailing_span
from txwatch.streaming.cooldown import CooldownProcessor
from txwatch.streaming.jobs import LiveJob, StreamOptions
from txwatch.streaming.live_windows import LiveWindows
from txwatch.streaming.paged_map import PagedMap
from txwatch.workspace import create_small_dataframe


def long_window_spec() -> WindowSpec:
    return WindowSpec(["key"], {"own": trailing_span(10**6)}, amount_measures())


def test_windows_make_few_state_calls_for_many_keys(spark):
    shard = LocalShard(spark, long_window_spec())
    for batch_id in range(3):
        (result,) = shard.answers(
            shard.rows(
                generate_uniform_payments(
                    spark, 3000 * batch_id, 3000 * (batch_id + 1), n_keys=3000
                )
            )
        )
        assert result["own_count"].to_pylist() == [batch_id + 1] * 3000
    assert shard.handle.calls.total() < 100


def test_paged_map_matches_dict_semantics(spark):
    schemas = map(
        StructType.fromDDL,
        ("id BIGINT, name STRING", "numbers ARRAY<BIGINT>, amount DOUBLE"),
    )
    state = PagedMap(FakeProcessorHandle(), "held", *schemas)
    expected = {}
    rng = random.Random(0)
    keys = [(2**60 + i, name) for i in range(200) for name in (None, "", "翠玉")]
    for n_keys in (3, 500, 1, 20, 5, 300, 600, 10, 2):
        state.open(n_keys)
        for key in rng.choices(keys, k=n_keys):
            if rng.random() < 0.3:
                state.removeKey(key)
                expected.pop(key, None)
            else:
                expected[key] = rng.sample(
                    range(2**62), rng.randrange(3)
                ), rng.choice([0.1, float("-inf")])
                state.updateValue(key, expected[key])
            assert state.getValue(key) == expected.get(key)
        state.flush()
        state.open()
        assert dict(state.iterator()) == expected
        assert list(map(state.getValue, keys)) == list(map(expected.get, keys))


def test_cooldown_makes_few_state_calls_for_many_keys(spark):
    processor = CooldownProcessor(3600)
    handle = FakeProcessorHandle()
    outputs = []
    processor.init(handle)
    make_alerts = partial(
        pd.DataFrame({"user_id": range(3000), "card_type": "GREEN"}).assign, n_alerts=2
    )
    for batch_id, second in enumerate([0, 3599, 3600]):
        alerts_pdf = make_alerts(
            batch=batch_id,
            created_at=second,
            seq=range(3000 * batch_id, 3000 * (batch_id + 1)),
        )
        outputs += processor.handleInputRows(
            (0,), iter([alerts_pdf[1000:], alerts_pdf[:1000]]), None
        )
    assert pd.concat(outputs).value_counts(
        ["created_at", "n_suppressed"]
    ).to_dict() == {(0, 0): 3000, (3600, 3): 3000}
    assert handle.calls.total() < 100


def test_restart_recovers_state_from_large_and_small_batches(spark, tmp_path):
    counts = {}
    rows_updated = []
    options = StreamOptions(str(tmp_path), shards=2, partitions=1)
    for batch_id, time_range in enumerate([(0, 1000), (1000, 1003)]):
        windows = LiveWindows(
            create_small_dataframe(spark, [], PAYMENT_SCHEMA),
            long_window_spec(),
            options,
        )
        query = windows.start(
            lambda batch_df, _: counts.update(
                batch_df.select("seq", "own_count").collect()
            )
        )
        with LiveJob(query) as job:
            windows.submit(
                generate_uniform_payments(spark, *time_range, n_keys=500),
                batch_id,
                1000,
            )
            job.catch_up()
            rows_updated += (
                progress.stateOperators[0].numRowsUpdated
                for progress in query.recentProgress
                if progress.numInputRows
            )
    assert counts == {seq: seq // 500 + 1 for seq in range(1003)}
    state_rows = windows.read_state().select("created_at", "key", "count").collect()
    assert sorted(state_rows) == [
        (second, str(second % 500), 1) for second in range(1003)
    ]
    assert rows_updated == [32, 3]
