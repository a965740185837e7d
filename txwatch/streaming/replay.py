"""Replay stored tables through a streaming job in arrival order, to backtest it or rebuild its state.

Tables are read as regular file streams, which Spark processes oldest file first. A directory whose files are
already in arrival order is read in place. Any other table is first staged once, range-partitioned by that order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, least, lit

from txwatch.operators.slices import approx_percent_rank
from txwatch.plans.inputs import Inputs
from txwatch.sources.outputs import BatchLog
from txwatch.sources.tables import stream_files, table_path
from txwatch.streaming.jobs import LiveJob, StreamOptions
from txwatch.workspace import Folder, run_concurrently, materialize, stored_bytes

# A batch uses one task and file per core or shuffle partition, unless each would get fewer bytes than this.
MIN_TASK_BYTES = 256 << 10

# All of a shard's rows in a batch are held in memory at once, so larger batches get more shards.
STORED_BYTES_PER_SHARD = 2 << 20
SHARDS_PER_TASK = 4

FILE_RANGES_SCHEMA = "file_path STRING, modified TIMESTAMP, low BIGINT, high BIGINT"


@dataclass(frozen=True)
class ReplaySchedule:
    """Schedule that replays each table in about `batches` micro-batches, regardless of its size.

    The job is stopped and restarted after each of the first `stop_after` micro-batches.
    """

    batches: int = 3
    stop_after: int = 0


NO_RESTART = ReplaySchedule()
WITH_RESTART = ReplaySchedule(stop_after=1)


def replay(
    inputs: Inputs,
    work_dir: str,
    schedule: ReplaySchedule,
    table_names: Sequence[str],
    start_job: Callable[..., LiveJob],
    filters: Mapping[str, Column] | None = None,
) -> StreamOptions:
    """Run `start_job(*streams, options=...)` to the end of the named tables, applying any per-table `filters`.

    Another replay in the same `work_dir` resumes where the previous one stopped and processes the rows
    added since. Returns the options needed to resume the job.
    """
    spark = inputs.spark
    n_bytes = stored_bytes(inputs.table(table_names[0]))
    n_tasks = _n_tasks(inputs, n_bytes)
    n_shards = max(
        n_tasks * SHARDS_PER_TASK, n_bytes // schedule.batches // STORED_BYTES_PER_SHARD
    )
    paths = f"{work_dir}/checkpoint", f"{work_dir}/quarantine"
    options = StreamOptions(
        *paths, shards=n_shards, partitions=n_tasks, parcels=True
    ).eager()

    feeds = [
        _StoredFeed(inputs, name, (filters or {}).get(name, lit(True)), work_dir)
        for name in table_names
    ]
    streams = run_concurrently(
        spark, *(partial(feed.stream, schedule.batches) for feed in feeds)
    )
    for _ in range(schedule.stop_after):
        with start_job(*streams, options=options.one_batch()) as job:
            job.settle_first_batch()
    with start_job(*streams, options=options) as job:
        job.finish()
    for feed in feeds:
        feed.mark_read()
    return options


def _n_tasks(inputs: Inputs, n_bytes: int) -> int:
    spark = inputs.spark
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(1, min(parallelism, n_bytes // MIN_TASK_BYTES))


class _StoredFeed:
    """Streams the rows of a table that match `predicate`, ordered by its first column."""

    def __init__(self, inputs: Inputs, name: str, predicate: Column, work_dir: str):
        self._inputs = inputs
        self._table = inputs.table(name)
        self._wanted = predicate
        self._stored = Folder(inputs.spark, table_path(inputs.data_dir, name))
        feed_dir = Folder(inputs.spark, f"{work_dir}/replay/{name}")
        self._copies = feed_dir / "ordered"
        self._began_in_place = feed_dir / "in_place"
        self._read_in_place = BatchLog(
            inputs.spark, f"{feed_dir.path}/read", FILE_RANGES_SCHEMA
        )
        self._files: DataFrame | None = None

    def stream(self, n_batches: int) -> DataFrame:
        spark = self._inputs.spark
        source_df = self._table
        predicate = self._wanted
        last_run = self._read_in_place.batches()[-1:]
        if self._stored.is_folder() and not self._copies.exists():
            files_df = materialize(_get_file_ranges(source_df), "files")
            n_files, is_ordered = _check_file_order(files_df)
            is_rewritten = (
                last_run
                and not self._read_in_place.read(last_run).exceptAll(files_df).isEmpty()
            )
            if (is_ordered or self._began_in_place.exists()) and not is_rewritten:
                self._files = files_df
                self._began_in_place.create()
                # Files that are no longer in order since the first run are only safe to read in a single batch.
                files_per_batch = math.ceil(n_files / n_batches) if is_ordered else None
                return stream_files(
                    spark, self._stored.path, source_df.schema, files_per_batch
                ).filter(predicate)

        if (
            last_run
            and (
                high_water_mark := self._read_in_place.read(last_run)
                .agg(F.max("high"))
                .first()[0]
            )
            is not None
        ):
            predicate &= col(source_df.columns[0]) > high_water_mark
        files_per_batch = _n_tasks(self._inputs, stored_bytes(source_df) // n_batches)
        _copy_new_rows(
            source_df.filter(predicate),
            self._copies.create(),
            n_batches,
            files_per_batch,
        )
        return stream_files(spark, self._copies.path, source_df.schema, files_per_batch)

    def mark_read(self) -> None:
        """Record the files read in place, so only later rows count as new if those files are ever rewritten."""
        if self._files is not None:
            self._read_in_place.append(self._files, len(self._read_in_place.batches()))


def _get_file_ranges(df: DataFrame) -> DataFrame:
    order_col = df.columns[0]
    modified = col("_metadata.file_modification_time").alias("modified")
    bounds = F.min(order_col).alias("low"), F.max(order_col).alias("high")
    return df.groupBy("_metadata.file_path", modified).agg(*bounds)


def _check_file_order(files_df: DataFrame) -> tuple[int, bool]:
    """Return the file count and whether modification times strictly increase with row order."""
    window = Window.orderBy("modified")
    is_out_of_order = (lag("high").over(window) > col("low")) | (
        lag("modified").over(window) == col("modified")
    )
    return tuple(
        files_df.select(is_out_of_order.alias("is_out"))
        .agg(count("*"), count_if("is_out") == 0)
        .first()
    )


def _copy_new_rows(
    df: DataFrame, staging_dir: Folder, n_batches: int, files_per_batch: int
) -> None:
    """Append rows missing from `staging_dir` as a directory of range-partitioned files with increasing mtimes."""
    spark = df.sparkSession
    order_col = df.columns[0]
    n_files = n_batches * files_per_batch
    if existing_dirs := [name for name in staging_dir.names() if name.isdigit()]:
        staged_df = spark.read.schema(df.schema).parquet(
            staging_dir.path, recursiveFileLookup=True
        )
        df = df.join(staged_df, order_col, "left_anti")
    if (percent_rank := approx_percent_rank(df, col(order_col), n_batches)) is None:
        return
    partition_id = least(percent_rank * n_files, lit(n_files - 1)).cast("int")
    with staging_dir.draft() as temp_dir:
        df.repartitionById(n_files, partition_id).write.parquet(temp_dir.path)
        part_files = (name for name in temp_dir.names() if name.startswith("part-"))
        temp_dir.stamp_in_order(
            sorted(part_files, key=lambda name: int(name.split("-")[1]))
        )
        temp_dir.publish_as(staging_dir / str(len(existing_dirs)))
