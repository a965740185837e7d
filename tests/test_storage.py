from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txwatch.sources.outputs import BatchLog, KeyedTable, write_routed
from txwatch.workspace import (
    Folder,
    run_concurrently,
    drop_materialized,
    materialize,
    get_shared_root,
    short_lived_tables,
    create_small_dataframe,
    write_table,
)

COUNTS_SCHEMA = "key STRING, n BIGINT"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3), "x").inputFiles()
    )


def test_drop_materialized_deletes_only_materialized_tables(spark, tmp_path):
    tables = materialize(spark.range(3), "x"), write_table(
        spark.range(3), str(tmp_path / "named")
    )
    files = [Folder(spark, table.inputFiles()[0]) for table in tables]
    for table in tables:
        drop_materialized(table)
    assert [file.exists() for file in files] == [False, True]


def test_short_lived_tables_from_any_thread_are_dropped_on_exit(spark):
    outer_df = materialize(spark.range(3), "x")
    with short_lived_tables():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3), "x"))
        file = Folder(spark, scoped_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists() and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    def fail():
        raise OSError("interrupted")

    log = BatchLog(spark, str(tmp_path), COUNTS_SCHEMA)
    df = create_small_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)
    with pytest.raises(OSError, match="interrupted"):
        log.append(df, 3, before_publishing=fail)
    assert log.read().collect() == [] and not list(tmp_path.iterdir())

    log.append(df, 3)
    log.append(df, 3)
    assert log.read().collect() == log.read_previous(9).collect() == [("a", 1)]
    assert log.read_previous(3).collect() == []


def test_batch_log_prunes_only_batches_written_by_same_instance(spark, tmp_path):
    df = create_small_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)
    BatchLog(spark, str(tmp_path), COUNTS_SCHEMA, keep_last=2).append(df, 0)
    restarted_log = BatchLog(spark, str(tmp_path), COUNTS_SCHEMA, keep_last=2)
    for batch_id in range(5):
        restarted_log.append(df, batch_id)
    assert restarted_log.batches() == [0, 3, 4]


def test_upserts_are_idempotent_and_write_plain_parquet(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    for batch_id in (0, 1, 1, 2, 4, 0):
        table.upsert(
            create_small_dataframe(
                spark, [("all", 1), ("all", 1), (f"key {batch_id}", 1)], COUNTS_SCHEMA
            ),
            batch_id,
        )
    assert table.versions.batches() == [1, 2, 4]
    expected = [("all", 8), ("key 0", 1), ("key 1", 1), ("key 2", 1), ("key 4", 1)]
    assert (
        sorted(table.read().collect())
        == sorted(spark.read.parquet(f"{tmp_path}/batch=4").collect())
        == expected
    )


def test_empty_routed_table_is_readable(spark, tmp_path):
    df = create_small_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)
    tables = write_routed(
        df, str(tmp_path / "routed"), col("key"), {"a": ["n"], "b": ["key", "n"]}
    )
    assert [table.collect() for table in tables] == [[(1,)], []]
