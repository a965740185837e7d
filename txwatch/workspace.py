"""Folders on shared storage for job outputs and intermediate tables.

Intermediate results are written as Parquet under `spark.checkpoint.dir`. This truncates their lineage,
tolerates executor loss and gives the optimizer accurate size statistics for downstream queries.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MATERIALIZED: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_TEMP_FOLDERS: ContextVar[list[Folder]] = ContextVar("short_lived")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="txwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path under the shared root."""
    return output_dir.rstrip("/") if output_dir else new_folder_path(spark, "output")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl_schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl_schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, so repeated or iterative use does not recompute them.

    Each table gets its own folder, which is deleted by `drop_materialized` or when the application exits.
    """
    folder = Folder(rows.sparkSession, new_folder_path(rows.sparkSession, label))
    rows.write.parquet(folder.path)
    if (temp_folders := _TEMP_FOLDERS.get(None)) is None:
        folder.remove_at_exit()
    else:
        temp_folders.append(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _MATERIALIZED[materialized_df] = folder
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the folder of a `materialize` result, which must no longer be in use. No-op for other DataFrames."""
    if folder := _MATERIALIZED.pop(df, None):
        folder.remove()


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables materialized in the `with` block on exit, so long-running jobs do not accumulate them."""
    token = _TEMP_FOLDERS.set(folders := [])
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with the aggregate `metrics` observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


@contextmanager
def cached(rows: DataFrame, **metrics: Column) -> Iterator[dict]:
    """Eagerly cache `rows` for the duration of a `with` block, yielding `n_rows` and the observed `metrics`."""
    observation = Observation()
    rows.persist()
    try:
        metric_cols = (
            metric.alias(name)
            for name, metric in {"n_rows": count("*"), **metrics}.items()
        )
        rows.observe(observation, *metric_cols).write.format("noop").mode(
            "append"
        ).save()
        yield observation.get
    finally:
        rows.unpersist()


def stored_bytes(rows: DataFrame) -> int:
    """Return the size of the source files of `rows` without running a job. Non-file sources report a huge size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._handle).isDirectory()

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def create(self) -> Folder:
        self._files.mkdirs(self._handle)
        return self

    def names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        ]

    def stamp_in_order(self, names: Iterable[str]) -> None:
        """Set ascending modification times on these files so a streaming source reads them in the given order."""
        for mtime_ms, name in enumerate(names, start=time.time_ns() // 1_000_000):
            self._files.setTimes(self._handle.suffix(f"/{name}"), mtime_ms, -1)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a staging subfolder named so that readers ignore it. It is deleted if the `with` block fails."""
        staging_folder = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_folder
        except Exception:
            staging_folder.remove()
            raise

    def publish_as(self, target: Folder) -> None:
        """Publish a fully written folder with a single rename. An existing target is never overwritten."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"Could not publish {self.path} as {target.path}")

    def remove(self) -> None:
        """Delete this folder recursively. Use only on a folder the caller has just created."""
        self._files.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._handle)
