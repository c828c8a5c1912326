"""Spark session setup and default settings tuned for the jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = 4 << 20
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES)}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One chain or job often holds a third of the rows, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A payload or reply can reach a megabyte, so the default of 4096 rows per scan batch uses too much memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A micro-batch uses more generated classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "blockweir", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource configuration come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply any `settings` not already set on the session and return the applied keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply any `settings` not already set on the session and unset them on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
