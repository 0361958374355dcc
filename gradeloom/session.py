"""Create a Spark session with defaults tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from gradeloom.sources.scratch import is_single_process

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``.

    The jobs run in any session with adaptive query execution enabled, which is Spark's default.
    """
    builder = SparkSession.builder.appName("gradeloom")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The jobs share most of their generated code, but it exceeds the default cache size.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Recording the Python call site of every column doubles the number of JVM calls.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = builder.config(map=defaults | dict(settings or {})).getOrCreate()
    if is_single_process(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    return spark
