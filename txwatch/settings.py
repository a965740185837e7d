"""Performance tuning settings. They are read from the Spark session and never affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A skewed key with several times this many rows is split into chunks of this size for separate tasks.
# Streaming jobs count the history entries that a chunk's windows require, so their chunks have fewer rows.
ROWS_PER_RUN = Setting("spark.txwatch.rowsPerRun", 100_000)

# Maximum measured size, in bytes, at which a lookup table is broadcast.
BROADCAST_BYTES = Setting("spark.txwatch.broadcastBytes", 32 << 20)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
