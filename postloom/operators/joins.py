"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions.times import SECONDS_PER_HOUR
from postloom.operators.ranking import BlockedOrder
from postloom.sources.scratch import materialize

MAX_BROADCAST_ROWS = 2_000_000

_MAX_HOT_KEYS = 100_000
_HOT_KEY_MIN_ROWS = 1_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a derived ``lookup`` table that has one row per key.

    Spark cannot predict the size of an aggregation's result or split skewed partitions in a join
    that directly follows it. Materializing the lookup lets Spark broadcast it if it is under the
    session's threshold, and apply skew join optimization otherwise.
    """
    return df.join(materialize(lookup), list(join_keys), how)


def join_skewed_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a materialized ``lookup`` table that has one row per key.

    ``frequency_col`` is the lookup column holding each key's row count in ``df``. The 100,000 most
    frequent keys with over 1,000 rows use a broadcast join, so their rows are never shuffled. Each
    shuffled key thus has at most 1,000 rows or 1/100,000 of all rows, whichever is larger.
    """
    hot_lookup = F.broadcast(
        lookup.filter(F.col(frequency_col) > _HOT_KEY_MIN_ROWS)
        .orderBy(F.desc(frequency_col), *join_keys)
        .limit(_MAX_HOT_KEYS)
    )
    non_skewed = df.join(hot_lookup, list(join_keys), "left_anti")
    return df.join(hot_lookup, list(join_keys)).unionByName(
        non_skewed.join(lookup, list(join_keys), how)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def forward_asof_join(queries: DataFrame, events: DataFrame) -> DataFrame:
    """Match each distinct ``(key, time)`` in ``queries`` to the key's first event at or after it.

    ``events`` has columns ``(key, time, event)``; ties on time go to the smallest ``event``.
    Returns ``(key, time, event_time, event)``. Both inputs are unioned and scanned in descending
    time order, which avoids a per-key cross product of queries and events.
    """
    event_struct = F.struct(F.col("time").alias("event_time"), "event")
    timeline = materialize(
        events.select(
            "key", "time", event_struct.alias("here"), F.lit(False).alias("asked")
        )
        .unionByName(
            queries.select("key", "time", F.lit(True).alias("asked")),
            allowMissingColumns=True,
        )
        .filter("key IS NOT NULL AND time IS NOT NULL")
        .groupBy("key", "time")
        .agg(F.min("here").alias("here"), F.max("asked").alias("asked"))
    )
    reverse_hour_bucket = -F.floor(F.unix_seconds("time") / SECONDS_PER_HOUR)
    reverse_order = BlockedOrder(["key"], reverse_hour_bucket, [F.desc("time")])
    return (
        reverse_order.min_before(timeline, F.col("here"), "later")
        .withColumn("next", F.least("here", "later"))
        .filter("asked AND next IS NOT NULL")
        .select("key", "time", "next.*")
    )
