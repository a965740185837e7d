"""Default Spark session configuration. The jobs also run on any caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed partitions in joins on an account or payment id, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode only: temporary directories on clusters can exceed the Unix socket path length limit.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session; `master` is left to `spark-submit` unless given."""
    builder = SparkSession.builder.appName("txwatch").config(map=DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
