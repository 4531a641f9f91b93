"""Spark session setup. The tuning settings affect performance only, not job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

TUNING_CONFIG = {
    # Avoid sorting all lines when a load writes valid and rejected lines to separate partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A build or micro-batch has more small stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``TUNING_CONFIG`` and any overrides in ``settings``."""
    builder = SparkSession.builder.appName(f"flightmart {name}").config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
