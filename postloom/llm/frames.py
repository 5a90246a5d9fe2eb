"""How the operators read their input, run their Arrow steps and hand back their results."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators.execution import with_column_no_pushdown
from postloom.session import use_default_settings
from postloom.sources.scratch import materialize_and_clean_up, materialize

_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
DOCUMENT_KEY_DDL = f"document {_KEY_TYPE}"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1024 * 1024
_INPUT_BYTES_PER_FILE = 128 * 1024 * 1024
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(column: str = "text") -> Column:
    """The column's text, empty in place of null, with U+FFFD for bytes that are not UTF-8."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> Column:
    """The column ``document``, by which results find their rows even if ids are null or repeat."""
    # With the very type that stored keys have, a join needs no cast and can reuse a partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(_KEY_TYPE).alias("document")


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until ``rows`` has no such column."""
    while name in map(str.lower, rows.columns):
        name += "_"
    return name


@dataclass(frozen=True)
class Annotated:
    """The caller's rows and an operator's result for each, in a column that clashes with none."""

    rows: DataFrame
    name: str

    @classmethod
    def compute(cls, rows: DataFrame, result: Column) -> "Annotated":
        """Evaluate ``result`` once per row."""
        name = make_unique_column_name(rows, "_result")
        return cls(with_column_no_pushdown(rows, name, result), name)

    @classmethod
    def join(
        cls, rows: DataFrame, results: DataFrame, distinct: bool = False
    ) -> "Annotated":
        """Give each row the other columns of its ``document`` in ``results``, or else null.

        With ``distinct``, only one of the rows that agree in ``doc_id`` and ``text`` stays.
        """
        key = make_unique_column_name(rows, "_document")
        name = make_unique_column_name(rows, "_result")
        keyed = rows.withColumn(key, document_key())
        fields = F.struct(*results.drop("document").columns)
        packed = results.select(F.col("document").alias(key), fields.alias(name))
        joined = (keyed.dropDuplicates([key]) if distinct else keyed).join(
            packed, key, "left"
        )
        return cls(joined.drop(key), name)

    def then(self, step: Callable[[Column], Column]) -> "Annotated":
        """Replace the result by ``step(result)``."""
        return Annotated(
            with_column_no_pushdown(self.rows, self.name, step(F.col(self.name))),
            self.name,
        )

    def as_columns(self) -> DataFrame:
        """The rows with one more column for each field of the result."""
        fields = self.rows.schema[self.name].dataType.names
        return self.rows.drop(*fields).select("*", f"{self.name}.*").drop(self.name)

    def rows_where(self, condition: Callable[[Column], Column]) -> DataFrame:
        """The rows, as they came, whose result meets the condition."""
        return self.rows.filter(condition(F.col(self.name))).drop(self.name)


def make_struct(**fields: Column) -> Column:
    """A struct of the named columns."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def repartition_small_result(rows: DataFrame) -> DataFrame:
    """Deal a small result out to one partition per core, or per 128 MiB of its input.

    A session's shuffle partitions suit the texts. For tables of counts, links or spans they would
    mean a great many tiny files. ``coalesce`` would not do: it keeps the sort buffers of all the
    partitions that it merges.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    }
    spark = rows.sparkSession
    wanted = max(
        spark.sparkContext.defaultParallelism, sum(sizes) // _INPUT_BYTES_PER_FILE
    )
    is_fewer = 2 * wanted <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(wanted) if is_fewer else rows


def materialize_small(rows: DataFrame) -> DataFrame:
    """``materialize`` for a table that is much smaller than its input."""
    return materialize(repartition_small_result(rows))


def run_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a computation of several stored steps, and keep nothing on disk but its result.

    Each step's shuffle files go as soon as its table is written, so the need for disk is that of
    the largest step and not the sum of all.
    """
    with use_default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_clean_up(
            spark, lambda: repartition_small_result(compute())
        )


def apply_arrow_udf(
    function: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    **options: Any,
) -> Column:
    """The column that ``function(*arrays, **options)`` computes from Arrow batches of columns."""

    def call(*arrays: pa.Array) -> pa.Array:
        return function(*arrays, **options)

    call.__name__ = function.__name__
    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(call, result_type)(*columns)


def map_batches(
    rows: DataFrame,
    function: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    **options: Any,
) -> DataFrame:
    """The rows that ``function(batch, **options)`` yields for the Arrow batches of ``rows``."""

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch, **options)

    call.__name__ = function.__name__
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(call, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[..., pa.RecordBatch],
    schema: str,
    **options: Any,
) -> DataFrame:
    """Apply ``function(batch, **options)`` to batches that hold whole groups, sorted by ``key``.

    Unlike ``applyInArrow`` this hands over thousands of small groups in one call. The caller must
    see to it that no group is large.
    """

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_group: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*last_group, batch])
            keys = batch[key].to_numpy()
            n_whole = np.searchsorted(keys, keys[-1])
            last_group = [batch.slice(n_whole)]
            if n_whole:
                yield function(batch.slice(0, n_whole), **options)
        for batch in last_group:
            yield function(batch, **options)

    call.__name__ = function.__name__
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(call, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Keep Arrow batches to 1 MiB unless the session has a limit of its own.

    The steps hold up to eighty bytes of arrays per byte of text. Spark reads the setting when a
    plan runs, which is up to the caller, so it has to stay.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
