"""Helpers that prevent redundant evaluation and low parallelism for expensive expressions."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.sources.files import Location

_MIN_BYTES_PER_TASK = 128 * 1024
_WELL_SPLIT_BYTES_PER_CORE = 4 * 1024 * 1024
_MAX_FILES_TO_MEASURE = 4


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters reuse the value instead of recomputing it.

    The optimizer inlines projected expressions into filters during predicate pushdown. It cannot
    do this with the output of a generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across cores before expensive per-row work.

    Spark splits scans by size, so a few megabytes of compressed text end up in a single task.
    Larger inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    # Keep the list in the JVM: copying a large table's file names to Python would take minutes.
    files = [] if df.isStreaming else df._jdf.inputFiles()
    if len(files) > _MAX_FILES_TO_MEASURE:
        return df
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    total_bytes = sum(Location(spark, unquote(file)).size() for file in files)
    n_partitions = min(n_cores, total_bytes // _MIN_BYTES_PER_TASK)
    if n_partitions <= len(files) or total_bytes > n_cores * _WELL_SPLIT_BYTES_PER_CORE:
        return df
    return df.repartition(n_partitions)
