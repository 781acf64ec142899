"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Base broadcast decisions on estimated in-memory size rather than on-disk size.
    "spark.sql.sources.fileCompressionFactor": "10",
    # A full ingest has far more distinct stages than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, applying ``overrides`` on top of the default settings."""
    conf = {**DEFAULT_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("joblens").config(map=conf).getOrCreate()
