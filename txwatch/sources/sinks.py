"""Alert sinks. A sink is any callable that takes a micro-batch and its batch ID."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, regexp_replace

from txwatch.schemas import ALERT_SCHEMA
from txwatch.sources.codecs import Codec
from txwatch.sources.outputs import BatchLog
from txwatch.workspace import run_concurrently

Sink = Callable[[DataFrame, int], None]


def fan_out(*sinks: Sink) -> Sink:
    """Write each batch to multiple sinks. If one fails, the batch is retried for all of them."""

    def write_batch(df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            df.sparkSession, *(lambda sink=sink: sink(df, batch_id) for sink in sinks)
        )

    return write_batch


class AlertMessageSink(BatchLog):
    """Writes five-field alert messages to a directory as JSON Lines or Avro files."""

    def __init__(self, spark: SparkSession, path: str, codec: Codec):
        super().__init__(spark, path, ALERT_SCHEMA)
        self.codec = codec

    def _write(self, df: DataFrame, path: str) -> None:
        self.codec.write_files(df, ALERT_SCHEMA, "Alert", path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.codec.read_files(self.spark, ALERT_SCHEMA, "Alert", paths)


class AlertTextSink(BatchLog):
    """Writes alerts as human-readable text lines, from any number of tasks in parallel."""

    LINE = "%s user=%s card_type=%s window_type=%s %s"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ALERT_SCHEMA)

    def _write(self, df: DataFrame, path: str) -> None:
        line = format_string(
            self.LINE, "alerted_at", "user_id", "card_type", "window_type", "message"
        )
        df.select(regexp_replace(line, r"\p{Cntrl}", "?")).write.text(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.text(paths, recursiveFileLookup=True)


def preview_alerts(alerts: DataFrame, batch_id: int) -> None:
    """Show the first alerts of each batch on the console."""
    alerts.select(*ALERT_SCHEMA.names).show(truncate=False)
