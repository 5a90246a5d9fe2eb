"""Topic model reports. ``topic_words`` holds the models' ``(category, topic, topic_words)``.

It has only one row per topic, so it is small enough to broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.times import to_utc_date


def count_daily_topic_posts(
    post_topics: DataFrame, topic_words: DataFrame
) -> DataFrame:
    """Count posts per topic for each UTC day on which its category has posts, including zeros."""
    daily_counts = (
        post_topics.filter("created_utc IS NOT NULL")
        .groupBy("category", to_utc_date(F.col("created_utc")).alias("day"), "topic")
        .agg(F.count("*").alias("n"))
        .groupBy("category", "day")
        .agg(
            F.expr("map_from_entries(collect_list((topic, n))) AS counts"),
            F.sum("n").alias("n_day"),
        )
    )
    n_posts = "coalesce(try_element_at(counts, topic), 0)"
    return daily_counts.join(F.broadcast(topic_words), "category").selectExpr(
        "category",
        "day",
        "topic",
        "topic_words",
        f"{n_posts} AS n_posts",
        "n_day",
        f"{n_posts} / n_day AS share",
    )


def count_topic_users_and_posts(
    users: DataFrame, post_topics: DataFrame, topic_words: DataFrame, min_posts: int
) -> DataFrame:
    """Count the interested ``users`` and the posts available to recommend for each topic."""
    join_keys = ["category", "topic"]
    post_counts = post_topics.groupBy(*join_keys).agg(F.count("*").alias("n_posts"))
    user_counts = users.groupBy(*join_keys).agg(F.count("*").alias("n_users"))
    return (
        topic_words.join(post_counts, join_keys, "left")
        .join(user_counts, join_keys, "left")
        .fillna(0)
        .select(
            *join_keys,
            "topic_words",
            "n_posts",
            F.sum("n_posts")
            .over(Window.partitionBy("category"))
            .alias("n_category_posts"),
            "n_users",
            (F.col("n_posts") >= min_posts).alias("can_fill"),
        )
    )
