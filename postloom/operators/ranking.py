"""Per-key ranking and running aggregates that stay parallel under data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.sources.scratch import materialize

Order = Sequence[Column | str]

_ROWS_FOR_ONE_TASK = 50_000


def top_per_key(
    df: DataFrame, key: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark limits each task to ``n`` rows per key before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(df: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, key, order, 1, "_rank").drop("_rank")


def top_per_key_large_n(
    df: DataFrame, key: Sequence[str], order: Order, n: int, output: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 0, when ``top_per_key`` would not scale.

    ``df`` should be materialized. Large inputs are range-partitioned. The range boundaries are
    sampled and could change on recomputation, so the partitioned data is materialized too.
    """
    if df.count() <= _ROWS_FOR_ONE_TASK:
        return top_per_key(df, key, order, n, output).withColumn(
            output, F.col(output) - 1
        )
    partitioned = df.repartitionByRange(*key, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    blocked_order = BlockedOrder(key, F.col("_range"), order)
    return blocked_order.number(materialize(partitioned), output, below=n).drop(
        "_range"
    )


class BlockedOrder:
    """A per-key ordering split into consecutive blocks that are processed in parallel.

    A regular window processes all rows of a key in one task. Here each window covers one block,
    and the aggregate of preceding blocks is joined in from a table with one row per block.
    ``block`` must be non-decreasing along ``order``, and neither it nor the key may be null.
    """

    def __init__(self, key: Sequence[str], block: Column, order: Order):
        self._block = block
        self._block_key = [*key, "_block"]
        self._within_block = Window.partitionBy(*self._block_key).orderBy(*order)
        self._earlier_blocks = (
            Window.partitionBy(*key)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def number(self, df: DataFrame, output: str, below: int | None = None) -> DataFrame:
        """Number each key's rows from 0.

        ``below`` limits the rows per key. Blocks past the limit are pruned before sorting.
        """
        with_offsets = self._carry(df, F.lit(1), F.sum).fillna({"_carried": 0})
        if below is not None:
            with_offsets = with_offsets.filter(F.col("_carried") < below)
        row_index = F.col("_carried") + F.row_number().over(self._within_block) - 1
        numbered = with_offsets.select(*df.columns, row_index.alias(output))
        return numbered if below is None else numbered.filter(F.col(output) < below)

    def max_before(self, df: DataFrame, value: Column, output: str) -> DataFrame:
        """Add the maximum non-null ``value`` over the key's preceding rows."""
        return self._before(df, value, output, F.max, F.greatest)

    def min_before(self, df: DataFrame, value: Column, output: str) -> DataFrame:
        """Add the minimum non-null ``value`` over the key's preceding rows."""
        return self._before(df, value, output, F.min, F.least)

    def _before(
        self,
        df: DataFrame,
        value: Column,
        output: str,
        aggregate: Callable,
        combine: Callable,
    ) -> DataFrame:
        preceding_window = self._within_block.rowsBetween(Window.unboundedPreceding, -1)
        result = combine(F.col("_carried"), aggregate(value).over(preceding_window))
        return self._carry(df, value, aggregate).select(
            *df.columns, result.alias(output)
        )

    def _carry(self, df: DataFrame, value: Column, aggregate: Callable) -> DataFrame:
        with_blocks = df.withColumn("_block", self._block)
        block_totals = with_blocks.groupBy(*self._block_key).agg(
            aggregate(value).alias("_total")
        )
        prefix_agg = aggregate("_total").over(self._earlier_blocks).alias("_carried")
        return with_blocks.join(
            block_totals.select(*self._block_key, prefix_agg), self._block_key
        )
