"""Plain Parquet output tables that tolerate retries and interrupted writes.

Like Spark checkpoints, they rely on atomic directory renames, as provided by HDFS and similar file systems.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from txwatch.workspace import Folder

# Batches retained by an intermediate log: the latest, one still being read, and one for a retry.
RETAINED_BATCHES = 3


def write_routed(
    df: DataFrame, path: str, table_col: Column, tables: Mapping[str, Sequence[str]]
) -> list[DataFrame]:
    """Write several tables in one pass, routing each row to the table named by `table_col`.

    `tables` maps each table name to its columns. The DataFrames are returned in the same order.
    """
    df.withColumn("table", table_col).write.mode("overwrite").partitionBy(
        "table"
    ).parquet(path)
    spark = df.sparkSession
    return [
        spark.read.schema(df.select(*columns).schema).parquet(
            Folder(spark, f"{path}/table={name}").create().path
        )
        for name, columns in tables.items()
    ]


class BatchLog:
    """An append-only table with one directory per batch ID. Appends are idempotent.

    Each batch is written to a staging directory that readers skip, then committed by an atomic rename.
    Intermediate logs set `keep_last` to retain only that many of the batches written by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keep_last: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path).create()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keep_last = keep_last
        self._written: deque[Folder] = deque()

    def __contains__(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def batches(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch="))
            for name in self.folder.names()
            if name.startswith("batch=")
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        before_publishing: Callable[[], None] | None = None,
    ) -> None:
        """Write the log's columns from `df` as batch `batch_id`, unless that batch already exists."""
        if batch_id not in self:
            with self.folder.draft() as staging_dir:
                self._write(df.select(*self.schema.names), staging_dir.path)
                if before_publishing:
                    before_publishing()
                staging_dir.publish_as(batch_dir := self._batch(batch_id))
            if self._keep_last:
                self._written.append(batch_dir)
                if len(self._written) > self._keep_last:
                    self._written.popleft().remove()

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self._read(
            [self.folder.path]
            if batch_ids is None
            else [self._batch(n).path for n in batch_ids]
        )

    def read_previous(self, batch_id: int) -> DataFrame:
        """Read the latest batch before `batch_id`, or return an empty DataFrame if there is none."""
        return self.read(
            next(
                ([prev_id] for prev_id in reversed(range(batch_id)) if prev_id in self),
                [],
            )
        )

    def stream(self) -> DataFrame:
        """Read the log as a stream of complete batches, with the batch ID in the `batch` column."""
        stream_schema = StructType(list(self.schema)).add("batch", "long")
        # Retention may delete an old, already consumed batch while the directory is being listed.
        reader = self.spark.readStream.options(
            basePath=self.folder.path, ignoreMissingFiles=bool(self._keep_last)
        )
        return reader.schema(stream_schema).parquet(self.folder.path)


class KeyedTable:
    """A table with one row per key that supports upserts.

    Each upsert writes a full snapshot to the plain Parquet directory `batch=<id>`, so any reader can treat
    the highest ID as the current version. The two previous versions are retained for in-flight reads.
    `merge` combines rows that share a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.versions = BatchLog(spark, path, schema, keep_last=RETAINED_BATCHES)
        self._merge = merge

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge `df` into the table. Retries are idempotent when `batch_id` is given."""
        latest_version = max(self.versions.batches(), default=-1)
        if batch_id is None or batch_id > latest_version:
            merged_df = self._merge(
                self.read().unionByName(df.select(*self.versions.schema.names))
            )
            self.versions.append(
                merged_df, latest_version + 1 if batch_id is None else batch_id
            )

    def read(self) -> DataFrame:
        return self.versions.read(self.versions.batches()[-1:])


def latest_by(order_col: Column | str, *columns: str) -> Column:
    """Aggregate `columns` into a `latest` struct, taking them all from the row with the highest `order_col`."""
    return max_by(struct(*columns), order_col).alias("latest")
