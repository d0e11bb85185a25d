"""Spark session and configuration helpers. The library also works with any existing session."""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession


def start_session(app_name: str = "ladderlens") -> SparkSession:
    """Get or create the CLI session. Settings such as master and memory come from spark-submit."""
    # Recording a Python call site for every column expression would triple the planning time.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return builder.appName(app_name).getOrCreate()


@contextlib.contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextlib.contextmanager
def required_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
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


def parallelism(spark: SparkSession) -> int:
    """Return the task count to use when the workload cannot be estimated from the input size.

    Prefers the configured shuffle partition count, because the core count is too low while a
    cluster is still allocating executors.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def batched_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config that caps file listing parallelism to avoid one task per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }
