"""Spark session setup with settings tuned for the jobs, which also run on any other session."""

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}

# Unix sockets halve the runtime of short Python tasks. Cluster paths may be too long for a socket.
_LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": str(os.name == "posix")}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    defaults = SETTINGS | (
        _LOCAL_SETTINGS if (master or "").startswith("local") else {}
    )
    builder = SparkSession.builder.appName("postloom").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply the settings that are not already set on the session."""
    defaults = {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }
    return changed_settings(spark, defaults)
