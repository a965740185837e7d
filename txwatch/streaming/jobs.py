"""Start and stop streaming jobs, each made up of a short chain of streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txwatch.sources.sinks import Sink
from txwatch.workspace import Folder, cached, short_lived_tables

MICRO_BATCH_SETTINGS = {
    # A batch is only cached for a few seconds, so compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.streaming.pollingDelay": "50ms",
    # Listing a few hundred batch directories on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem, the default checkpoint file manager spawns a process for every rename.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    The job triggers a micro-batch every `interval` and checkpoints under `checkpoint`. Cards are hashed into
    `shards` groups across `partitions` tasks; neither can change after the first start. A task holds one
    shard's new rows in memory at a time, so allow one shard per 100,000 rows of the largest expected backlog.
    Rejected input is written to `quarantine`, and `settings` holds Spark config overrides for this job only.
    With `parcels`, rows are packed into Arrow batches before being shuffled to their shard. This speeds up
    large micro-batches, adds overhead to small ones, and can be toggled between restarts.
    """

    checkpoint: str
    quarantine: str | None = None
    interval: str = "2 seconds"
    shards: int = 1024
    partitions: int | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    parcels: bool = False

    def eager(self) -> StreamOptions:
        """Return options with a zero trigger interval, so a downstream query adds no trigger delay."""
        return replace(self, interval="0 seconds")

    def one_batch(self) -> StreamOptions:
        """Return options for a query that processes one micro-batch and then idles until stopped."""
        return replace(self, interval="100000 days")

    def fixed_shards(self, spark: SparkSession) -> int:
        """Return the shard count stored in the checkpoint, persisting it on the first start."""
        shards_dir = Folder(spark, f"{self.checkpoint}/shards")
        if not shards_dir.names():
            (shards_dir / str(self.shards)).create()
        return int(shards_dir.names()[0])


def checkpointed_writer(
    stream_df: DataFrame, options: StreamOptions, name: str
) -> DataStreamWriter:
    """Return a writer checkpointed at `<checkpoint>/<name>`, using a cloned session to isolate its Spark config."""
    spark = stream_df.sparkSession
    jvm_session = spark._jsparkSession.cloneSession()
    fs_conf = (
        LOCAL_CHECKPOINT_SETTINGS
        if Folder(spark, options.checkpoint).is_local()
        else {}
    )
    task_conf = (
        {"spark.sql.shuffle.partitions": options.partitions}
        if options.partitions
        else {}
    )
    for key, value in {
        **MICRO_BATCH_SETTINGS,
        **ROCKSDB_SETTINGS,
        **fs_conf,
        **task_conf,
        **options.settings,
    }.items():
        jvm_session.conf().set(key, str(value))
    rebound_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        jvm_session, stream_df._jdf.logicalPlan()
    )
    writer = DataFrame(
        rebound_jdf, SparkSession(spark.sparkContext, jvm_session)
    ).writeStream
    return writer.option("checkpointLocation", f"{options.checkpoint}/{name}")


def start_query(
    stream_df: DataFrame,
    sink: Sink,
    options: StreamOptions,
    name: str,
    output_mode: str = "append",
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            sink(batch_df, batch_id)

    writer = checkpointed_writer(stream_df, options, name)
    return (
        writer.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(processingTime=options.interval)
        .start()
    )


def start_stateful_query(
    stream_df: DataFrame,
    sink: Sink,
    options: StreamOptions,
    name: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that caches each batch, so state is updated exactly once however the sink reads it."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sink(batch_df, batch_id)

    return start_query(stream_df, write_batch, options, name, output_mode)


def start_query_chain(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start queries in reverse order so downstream ones are ready first. Stop them all if any fails to start."""
    queries = []
    try:
        for start_fn in reversed(start_fns):
            queries.insert(0, start_fn())
    except BaseException:
        LiveJob(*queries).stop()
        raise
    return queries


def wait_for(query: StreamingQuery) -> None:
    """Block until `query` has processed all available input. Raise if it was stopped, as input may remain."""
    query.processAllAvailable()
    if not query.isActive:
        raise RuntimeError(
            f"Streaming query {query.id} was stopped while another depended on it."
        )


def wait_for_first_batch(query: StreamingQuery) -> None:
    """Block until `query` has completed one micro-batch or found no input."""
    while not query.status["message"].startswith("Waiting"):
        if query.awaitTermination(0.02):
            raise RuntimeError(
                f"Streaming query {query.id} was stopped before its first batch."
            )


class LiveJob:
    """Running queries, ordered from upstream to downstream. As a context manager, stops them on exit."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def __enter__(self) -> LiveJob:
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all currently available input has reached the sinks."""
        for query in self.queries:
            wait_for(query)

    def settle_first_batch(self) -> None:
        """Block until the first micro-batch of the first query has reached the sinks."""
        wait_for_first_batch(self.queries[0])
        LiveJob(*self.queries[1:]).catch_up()

    def finish(self) -> None:
        """Drain the job at the end of the input, leaving no output pending."""
        self.catch_up()

    def await_termination(self) -> None:
        """Block until any query terminates, and raise its exception if it failed."""
        while not any(query.awaitTermination(1) for query in self.queries):
            pass

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
