"""Tests that the memory used by each Python window task stays bounded as the input grows."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tests.brute_force import PAYMENT_SCHEMA
from tests.processors import LocalShard, generate_uniform_payments
from txwatch.functions.measures import amount_measures
from txwatch.operators.groups import colocate_groups, map_groups
from txwatch.operators.runs import RUN
from txwatch.operators.window_tasks import TIME, WindowLayout
from txwatch.operators.windows import (
    WindowFunctions,
    WindowSpec,
    propagate_history,
    summarize_runs,
    trailing_span,
)
from txwatch.settings import ROWS_PER_RUN, overridden
from txwatch.streaming.jobs import LiveJob, StreamOptions
from txwatch.streaming.live_windows import LiveWindows
from txwatch.streaming.parcels import pack_rows, unpack_rows
from txwatch.workspace import create_small_dataframe

# An Arrow memory pool must outlive every buffer allocated from it.
TRACKED_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def minute_window_spec(**kwargs) -> WindowSpec:
    return WindowSpec(["key"], {"own": trailing_span(60)}, amount_measures(), **kwargs)


def make_live_windows(spark, checkpoint_dir, spec: WindowSpec, **kwargs) -> LiveWindows:
    options = StreamOptions(str(checkpoint_dir), shards=2, partitions=1, **kwargs)
    return LiveWindows(create_small_dataframe(spark, [], PAYMENT_SCHEMA), spec, options)


def test_state_is_read_one_page_at_a_time(spark, tmp_path, capsys):
    windows = make_live_windows(spark, tmp_path, minute_window_spec())
    with LiveJob(windows.start(lambda batch_df, _: None)) as job:
        windows.submit(generate_uniform_payments(spark, 0, 600, n_keys=300), 0, 600)
        job.catch_up()
    state_df = windows.read_state().select("created_at", "key", "count")
    state_df.explain()
    assert "FlatMapGroupsInArrow [shard" in capsys.readouterr().out
    assert sorted(state_df.collect()) == [
        (second, str(second % 300), 1) for second in range(600)
    ]


def test_many_windows_reduce_hot_key_run_size(spark, tmp_path):
    durations, actual = range(500, 5000, 500), []
    spec = WindowSpec(
        ["key"],
        {f"last{seconds}": trailing_span(seconds) for seconds in durations},
        amount_measures(),
    )
    windows = make_live_windows(spark, tmp_path, spec)
    count_columns = [f"{span}_count" for span in spec.spans]
    with LiveJob(
        windows.start(
            lambda batch_df, _: actual.extend(
                batch_df.select("seq", *count_columns).collect()
            )
        )
    ) as job:
        with overridden(spark, {ROWS_PER_RUN.key: 5000}):
            windows.submit(
                generate_uniform_payments(spark, 0, 60_000).where("seq < 15000"),
                0,
                15_000,
            )
        job.catch_up()
    runs = spark.read.parquet(f"{tmp_path}/busy_rows").groupBy(RUN).count().collect()
    assert max(run["count"] for run in runs) < 2500
    assert sorted(actual) == [
        (seq, *(min(seq, seconds) + 1 for seconds in durations))
        for seq in range(15_000)
    ]


def test_hot_key_amount_lists_are_not_buffered_in_memory(spark):
    shard = LocalShard(
        spark, minute_window_spec(functions=WindowFunctions("sum", lit(0), [np.median]))
    )
    summary = shard.summary(shard.rows(generate_uniform_payments(spark, 0, 300_000)))
    shuffled = summary.take(np.random.default_rng(0).permutation(summary.num_rows))
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = [
        pa.total_allocated_bytes() - baseline_bytes for _ in shard.answers(shuffled)
    ]
    assert max(allocated_bytes) < summary.nbytes / 4
    next_results = shard.answers(
        shard.rows(generate_uniform_payments(spark, 300_000, 300_001))
    )
    assert [result["own_count"].to_pylist() for result in next_results] == [[61]]


def test_idle_worker_releases_memory_from_previous_task(spark):
    def get_rss_mb(pid: int) -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            // 1024
        )

    def allocate_240_mb(*_) -> pa.Table:
        worker = pa.table({"pid": [os.getpid()], "before": [get_rss_mb(os.getpid())]})
        assert (
            pa.chunked_array([pa.repeat(1.0, 100_000) for _ in range(300)]).nbytes
            == 240e6
        )
        return worker

    single_group_df = colocate_groups(spark.range(1), ["id"])
    schema = StructType.fromDDL("pid BIGINT, before BIGINT")
    (worker,) = map_groups(
        single_group_df, ["id"], [], allocate_240_mb, schema
    ).collect()
    assert get_rss_mb(worker.pid) - worker.before < 80


def test_summary_chunk_size_is_bounded_regardless_of_compression(spark):
    class ChunkSizeLayout(WindowLayout):
        def carry(self, summaries: pa.Table, chunk_ids: np.ndarray) -> pa.Table:
            return (
                summaries[:1]
                .drop_columns(TIME)
                .append_column(TIME, pa.array([np.bincount(chunk_ids).max()]))
            )

    spec = minute_window_spec()
    runs_df = generate_uniform_payments(spark, 0, 300_000).withColumn(
        RUN, expr("int(seq / 50000)")
    )
    chunk_sizes_df = propagate_history(
        summarize_runs(runs_df, spec), ChunkSizeLayout(**vars(spec.layout))
    )
    assert max(row[TIME] for row in chunk_sizes_df.collect()) < 3 * ROWS_PER_RUN.default


def test_pack_rows_batches_by_shard_and_round_trips(spark):
    columns = (
        "id % 3 AS shard",
        "id",
        f"IF(id % 5 = 0, NULL, id + {2**60}) AS large",
        "repeat('翠', id % 4) AS text",
    )
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(*columns)
    packed_pdf = pack_rows(df, ["shard"]).toPandas()
    input_table = df.toArrow()
    assert sorted(packed_pdf["shard"]) == [0, 0, 1, 1, 2, 2]
    for shard, shard_pdf in packed_pdf.groupby("shard"):
        expected = input_table.filter(
            input_table["shard"].to_numpy() == shard
        ).drop_columns("shard")
        assert (
            pa.concat_tables(unpack_rows(iter([shard_pdf]), expected.schema)).sort_by(
                "id"
            )
            == expected
        )


def test_job_resumes_after_enabling_row_packing(spark, tmp_path):
    counts = {}
    for batch_id, use_packing in enumerate([False, True]):
        windows = make_live_windows(
            spark, tmp_path, minute_window_spec(), parcels=use_packing
        )
        with LiveJob(
            windows.start(
                lambda batch_df, _: counts.update(
                    batch_df.select("seq", "own_count").collect()
                )
            )
        ) as job:
            windows.submit(
                generate_uniform_payments(
                    spark, 100 * batch_id, 100 * batch_id + 100, n_keys=10
                ),
                batch_id,
                100,
            )
            job.catch_up()
    assert counts == {seq: min(seq // 10, 6) + 1 for seq in range(200)}


def test_unsplit_key_rows_are_not_duplicated_in_memory(spark):
    shard = LocalShard(spark, minute_window_spec())
    default_pool = pa.default_memory_pool()
    rows = shard.rows(generate_uniform_payments(spark, 0, 400_000))
    pa.set_memory_pool(TRACKED_MEMORY_POOL)
    try:
        assert shard.n_answers(rows) == 400_000
    finally:
        pa.set_memory_pool(default_pool)
    assert TRACKED_MEMORY_POOL.max_memory() < 1.6 * rows.nbytes
