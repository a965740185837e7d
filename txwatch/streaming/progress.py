"""Track a stream's global event-time progress with per-row precision.

Spark's watermark advances only between micro-batches, so which rows it treats as late depends on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit

from txwatch.functions.measures import max_of
from txwatch.operators.running import running_totals
from txwatch.sources.outputs import RETAINED_BATCHES, BatchLog
from txwatch.streaming.intake import Arrivals
from txwatch.streaming.jobs import StreamOptions


class HighWaterMark:
    """Tracks the maximum `event_time` seen so far, persisting one value per batch alongside the checkpoint."""

    def __init__(self, spark: SparkSession, options: StreamOptions, event_time: Column):
        self._spark, self._clock = spark, event_time
        self._saved = BatchLog(
            spark, f"{options.checkpoint}/progress", "progress BIGINT", RETAINED_BATCHES
        )

    def advance(self, arrivals: Arrivals) -> tuple[int | None, int]:
        """Update the high-water mark and return its values before this batch (None if unset) and after it."""
        previous_df = self._saved.read_previous(arrivals.batch_id)
        times_df = arrivals.rows.select(self._clock.alias("clock")).unionByName(
            previous_df, allowMissingColumns=True
        )
        previous_max, current_max = times_df.agg(
            F.max("progress"), F.max(coalesce("clock", "progress"))
        ).first()
        current_df = self._spark.range(1, numPartitions=1).select(
            lit(current_max).cast("long").alias("progress")
        )
        self._saved.append(current_df, arrivals.batch_id)
        return previous_max, current_max

    def mark(self, arrivals: Arrivals, previous_max: int | None) -> DataFrame:
        """Add a `progress` column with the high-water mark before each row, null for the stream's first row."""
        progress_df = running_totals(
            arrivals.rows, [], ["seq"], before={"progress": max_of(self._clock)}
        )
        return progress_df.withColumn(
            "progress", greatest("progress", lit(previous_max))
        )

    def reached(self) -> int:
        """Return the high-water mark after the latest batch. Requires at least one saved batch."""
        return self._saved.read(self._saved.batches()[-1:]).first().progress
