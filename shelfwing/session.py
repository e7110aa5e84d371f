"""Create a Spark session configured for these jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfwing.workspace import cleanup_scratch

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tokens contain only ASCII letters, and loading ICU's case tables takes seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column operation slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@contextmanager
def spark_session(
    name: str, settings: Mapping[str, str] | None = None
) -> Iterator[SparkSession]:
    """Yield a Spark session. On exit, delete this run's scratch directory and stop the session.

    The library works with any session; results do not depend on ``SPARK_SETTINGS``.
    """
    spark = (
        SparkSession.builder.appName(name)
        .config(map=SPARK_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    try:
        yield spark
    finally:
        cleanup_scratch(spark)
        spark.stop()
