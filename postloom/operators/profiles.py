"""User interest profiles. Post counts are pre-aggregated before shuffling by user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import join_lookup
from postloom.operators.stores import deduplicate_posts


def get_latest_submissions(user_posts: DataFrame) -> DataFrame:
    """Return the most recently fetched submission per user and post, with ``n_fetches``.

    Ties go to the greatest title, then the latest creation time, so the result is deterministic.
    """
    latest = F.max(F.struct("fetched_at", "descriptions", "created_utc")).alias(
        "latest"
    )
    return (
        user_posts.dropna(subset=["user_name", "post_id"])
        .groupBy("user_name", "post_id")
        .agg(latest, F.count_distinct("fetched_at").alias("n_fetches"))
        .select(
            "user_name",
            "post_id",
            "latest.descriptions",
            "latest.created_utc",
            "latest.fetched_at",
            "n_fetches",
        )
    )


def get_categorised_posts(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate posts, then return ``(post_id, category, *extra_cols)`` for categorised ones."""
    deduplicated = deduplicate_posts(
        posts.select("id", "post_id", "category", *extra_cols)
    )
    return deduplicated.filter("category IS NOT NULL").select(
        "post_id", "category", *extra_cols
    )


def match_submissions_to_posts(
    user_posts: DataFrame, posts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner join distinct user-post pairs to the result of ``get_categorised_posts``."""
    pairs = user_posts.select("user_name", "post_id").dropna().distinct()
    return join_lookup(pairs, get_categorised_posts(posts, *extra_cols), ["post_id"])


def get_top_category(
    counts: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's most frequent category from ``(*group_cols, category, n)``.

    Ties go to the smallest category. The result has ``n_posts``, ``category``, its count
    ``n_top``, and ``extra_aggs``.
    """
    return counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_posts"),
        F.expr("min_by(category, (-n, category)) AS category"),
        F.max("n").alias("n_top"),
        *extra_aggs,
    )


def get_dominant_categories(submissions: DataFrame) -> DataFrame:
    """Return each user's top category, with ``is_tied`` set if another is equally frequent."""
    counts = submissions.groupBy("user_name", "category").agg(F.count("*").alias("n"))
    is_tied = F.expr(
        "min_by(category, (-n, category)) != max_by(category, (n, category))"
    )
    return get_top_category(counts, ["user_name"], is_tied.alias("is_tied"))


def get_top_interests(posts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's top category and its top topic from ``(*group_cols, category, topic)``.

    Ties go to the smallest value. The result has ``n_posts``, ``category``, ``n_category``,
    ``topic``, ``n_topic`` and ``posts_per_topic``, a map of topic counts for the top category.
    """
    counts = posts.groupBy(*group_cols, "category", "topic").agg(
        F.count("*").alias("n")
    )
    return get_top_interests_from_counts(counts, group_cols)


def get_top_interests_from_counts(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like ``get_top_interests``, but for pre-aggregated ``(*group_cols, category, topic, n)``."""
    topic_stats = F.expr("""named_struct(
            'topic', min_by(topic, (-n, topic)),
            'n_topic', max(n),
            'posts_per_topic',
            map_from_entries(collect_list((topic, n)) FILTER (WHERE topic IS NOT NULL))
        ) AS topics""")
    by_category = counts.repartition(*group_cols).groupBy(*group_cols, "category")
    category_stats = by_category.agg(F.sum("n").alias("n"), topic_stats)
    top_category_topics = F.expr("min_by(topics, (-n, category)) AS topics")
    return get_top_category(category_stats, group_cols, top_category_topics).select(
        *group_cols,
        "n_posts",
        "category",
        F.col("n_top").alias("n_category"),
        "topics.*",
    )
