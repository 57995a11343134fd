"""SparkSession setup for the CLI and the tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Results do not depend on any of these settings.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Fail the job if a sum overflows.
    "spark.sql.ansi.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Report tables are about 10x larger in memory than on disk; scale broadcast estimates to match.
    "spark.sql.sources.fileCompressionFactor": "10",
    # A reporting run compiles hundreds of generated classes, many of them shared across tables.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each edition writes its own commit marker, so per-table _SUCCESS files are unnecessary.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "tiltbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master comes from ``spark-submit`` or from ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
    # Stateful streams have per-partition overhead in every micro-batch; 200 is too many locally.
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to jobs and streams started in the block; restore old values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
