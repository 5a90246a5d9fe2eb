"""Streaming aggregations over incoming posts and submissions.

No watermarks are used, because late data must always be counted. Each micro-batch adds its own
counts to a totals table; Spark keeps state only for deduplication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postloom.functions.times import to_utc_date, truncate_to_utc_hour
from postloom.operators.cleaning import TextCleaner
from postloom.operators.profiles import get_categorised_posts, get_top_category
from postloom.operators.ranking import top_per_key
from postloom.sources.files import Location
from postloom.sources.scratch import materialize
from postloom.sources.tables import UpsertTable, TotalsTable
from postloom.streaming.sinks import foreach_batch, foreach_update_batch

_N_USER_PARTITIONS = 256


def flag_new_keys(
    stream: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate the stream by ``key_cols``, with ``is_new`` true only in a key's first micro-batch.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task, whereas partial
    aggregation combines them before the shuffle. A micro-batch keeps its timestamp when retried.
    """
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(is_new, *extra_aggs)
    )


def get_hourly_counts_table(folder: Location) -> TotalsTable:
    schema = "category string, hour_start timestamp, n_posts bigint"
    return TotalsTable(folder, schema, {"n_posts": F.sum})


def count_posts_hourly(
    posts: DataFrame, counts: TotalsTable, checkpoint: Location
) -> DataStreamWriter:
    """Count the distinct posts per category and UTC hour of creation."""

    def update_counts(batch_df: DataFrame, label: str) -> None:
        grouped_new_posts = batch_df.filter("is_new").groupBy("category", "hour_start")
        counts.add(grouped_new_posts.agg(F.count("*").alias("n_posts")), label)

    keys = posts.select(
        "category",
        truncate_to_utc_hour(F.col("created_utc")).alias("hour_start"),
        "post_id",
    )
    return foreach_update_batch(
        flag_new_keys(keys.dropna(), keys.columns), checkpoint, update_counts
    )


def get_daily_terms_table(folder: Location) -> TotalsTable:
    schema = "category string, day date, term string, n_uses bigint"
    return TotalsTable(folder, schema, {"n_uses": F.sum})


def count_terms_daily(
    posts: DataFrame, cleaner: TextCleaner, counts: TotalsTable, checkpoint: Location
) -> DataStreamWriter:
    """Count each term's occurrences per category and UTC day of creation."""

    def update_counts(batch_df: DataFrame, label: str) -> None:
        terms = cleaner.clean(batch_df).select(
            "category", "day", F.explode("terms").alias("term")
        )
        counts.add(
            terms.groupBy(*terms.columns).agg(F.count("*").alias("n_uses")), label
        )

    dated_posts = posts.select(
        "category", to_utc_date(F.col("created_utc")).alias("day"), "descriptions"
    )
    return foreach_batch(
        dated_posts.dropna(subset=["category", "day"]), checkpoint, update_counts
    )


def top_terms_per_day(counts: TotalsTable, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent terms per category and day from the current counts."""
    order_by = [F.desc("n_uses"), "term"]
    ranked_df = top_per_key(counts.current(), ["category", "day"], order_by, n, "rank")
    return ranked_df.select("category", "day", "rank", "term", "n_uses")


class UserCategories:
    """Maintain each user's top category in ``profiles`` from a stream of submissions."""

    def __init__(self, folder: Location, posts: DataFrame):
        """``posts`` is a static DataFrame used to look up each submission's category."""
        self._categories = materialize(get_categorised_posts(posts))
        self._tallies = TotalsTable(
            folder / "tallies",
            "user_name string, category string, n bigint, last_fetched_at timestamp",
            {"n": F.sum, "last_fetched_at": F.max},
            partition_by=F.pmod(F.hash("user_name"), F.lit(_N_USER_PARTITIONS)),
        )
        self.profiles = UpsertTable(
            folder / "profiles",
            "user_name string, n_posts bigint, category string, n_top bigint, "
            "last_fetched_at timestamp",
            ["user_name"],
        )

    def follow(self, user_posts: DataFrame, checkpoint: Location) -> DataStreamWriter:
        """Return a stream writer that updates ``profiles`` from ``user_posts``.

        Each (user, post) pair is counted once, but duplicates can still advance ``last_fetched_at``.
        """
        key_cols = ["user_name", "post_id"]
        last_fetched_at = F.max("fetched_at").alias("last_fetched_at")
        flagged_df = flag_new_keys(
            user_posts.dropna(subset=key_cols), key_cols, last_fetched_at
        )
        return foreach_update_batch(flagged_df, checkpoint, self._update)

    def _update(self, batch_df: DataFrame, label: str) -> None:
        last_fetched_at = F.max("last_fetched_at").alias("last_fetched_at")
        deltas = (
            batch_df.join(self._categories, "post_id")
            .groupBy("user_name", "category")
            .agg(F.count_if("is_new").alias("n"), last_fetched_at)
        )
        changed_users = self._tallies.read([self._tallies.add(deltas, label)]).select(
            "user_name"
        )
        category_counts = self._tallies.current(only=changed_users)
        self.profiles.upsert(
            get_top_category(category_counts, ["user_name"], last_fetched_at), label
        )
