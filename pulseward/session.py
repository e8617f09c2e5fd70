"""SparkSession factory and default configuration for the jobs."""

from pyspark.sql import SparkSession

# The jobs add no jars, so all streaming queries can share one class loader and its codegen cache.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Microsecond timestamps give Parquet files the min/max statistics needed to push down time filters.
# Skewed join partitions are split even when that requires an extra shuffle.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_or_create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` provides it.

    Any other session gives the same results; these settings only affect performance and display.
    """
    builder = SparkSession.builder.appName("pulseward").config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
