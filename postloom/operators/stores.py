"""Store maintenance: surrogate keys, deduplication, upserts and row counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.sources.schemas import POST_CONTENT, column_names

# Columns an author can edit after posting.
EDITABLE_COLUMNS = ("descriptions", "source_url")


def with_surrogate_keys(
    df: DataFrame, key_col: str, max_existing_key: Column | int
) -> DataFrame:
    """Assign unique surrogate keys greater than ``max_existing_key``.

    Each partition uses its own ID range, which avoids a shuffle but leaves gaps. The keys are
    non-deterministic until written, so write the result immediately.
    """
    return df.withColumn(
        key_col, F.monotonically_increasing_id() + max_existing_key + 1
    )


def exclude_existing_keys(
    df: DataFrame,
    existing: DataFrame,
    key_col: str,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Anti join ``df`` against the keys of ``existing``, which are deduplicated before any shuffle.

    ``candidates`` is a materialized table containing at least the keys of ``df``. If it is small,
    as in a micro-batch, Spark broadcasts it, and ``existing`` is scanned but not shuffled.
    """
    existing_keys = existing.select(key_col).distinct()
    if candidates is not None:
        existing_keys = existing_keys.join(
            candidates.select(key_col).distinct(), key_col, "left_semi"
        )
    return df.join(existing_keys, key_col, "left_anti")


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``id`` per non-null ``post_id`` and add ``n_copies``."""
    value_cols = [name for name in posts.columns if name != "post_id"]
    return (
        posts.filter("post_id IS NOT NULL")
        .groupBy("post_id")
        .agg(
            F.min_by(F.struct(*value_cols), "id").alias("first"),
            F.count("*").alias("n_copies"),
        )
        .select("post_id", "first.*", "n_copies")
    )


def merge_posts(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``target``, both with one row per ``post_id``.

    Only the editable columns of existing posts are updated. ``action`` indicates whether a row
    was ``inserted``, ``updated`` or ``kept``.
    """
    value_cols = [name for name in column_names(POST_CONTENT) if name != "post_id"]
    old, new = F.col("old"), F.col("new")
    joined = target.select("post_id", F.struct(*value_cols).alias("old")).join(
        changes.select("post_id", F.struct(*value_cols).alias("new")), "post_id", "full"
    )
    old_editable, new_editable = (
        F.struct(*(row[name] for name in EDITABLE_COLUMNS)) for row in (old, new)
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNotNull() & (old_editable != new_editable), "updated")
        .otherwise("kept")
    )
    latest = F.coalesce(new, old)
    earliest = F.coalesce(old, new)
    merged_cols = [
        (latest if name in EDITABLE_COLUMNS else earliest)[name].alias(name)
        for name in value_cols
    ]
    return joined.select("post_id", *merged_cols, action.alias("action"))


def summarize_stores(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, missing-text and distinct-text counts and row share per store and category."""
    # Shuffling a 32-byte digest is much cheaper than shuffling the text.
    digest = F.unhex(F.sha2(F.nullif("descriptions", F.lit("")), 256)).alias("text")
    digest_dfs = [
        df.select(F.lit(name).alias("store"), "category", digest)
        for name, df in stores.items()
    ]
    return (
        reduce(lambda acc, df: acc.union(df), digest_dfs)
        .groupBy("store", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("text").isNull()).alias("n_without_text"),
            F.count_distinct("text").alias("n_texts"),
        )
        .withColumn("store_rows", F.sum("n_rows").over(Window.partitionBy("store")))
        .withColumn("share", F.col("n_rows") / F.col("store_rows"))
    )
