"""Spark session setup for the CLI. The jobs themselves can run in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Event ids are long and share a prefix, so they sort slowly. Prefer a shuffled hash join when
    # partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A streaming query reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``spark-submit`` supplies the master if unset."""
    builder = SparkSession.builder.appName("hourbook").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
