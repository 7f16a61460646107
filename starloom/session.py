"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every Column costs more than building the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load overflows the default codegen cache of 100 classes, forcing recompilation and JIT warm-up on the next.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job has only one session, and an isolated class loader causes remote class lookups during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used.

    These settings do not affect the library's results, so any other session also works.
    """
    builder = SparkSession.builder.appName("starloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
