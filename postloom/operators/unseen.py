"""Find the latest posts in each user's top category that the user has not submitted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.profiles import get_categorised_posts, get_dominant_categories
from postloom.operators.ranking import top_per_key_large_n, top_per_key
from postloom.sources.scratch import materialize


def get_latest_unseen_posts(
    user_posts: DataFrame, posts: DataFrame, n: int
) -> DataFrame:
    """Return up to ``n`` unseen posts per user, ranked in ``slot`` by recency, then ``post_id``.

    Posts are ranked once per category and never cross joined with users. A user's first unseen
    posts are either in the top ``n`` or within ``n`` ranks after one of the user's own posts, so
    only those ranks are considered.
    """
    categorised = materialize(
        get_categorised_posts(posts, "descriptions", "created_utc")
    )
    pairs = user_posts.select("user_name", "post_id").dropna().distinct()
    submissions = materialize(
        pairs.join(categorised.select("post_id", "category"), "post_id")
    )
    users = materialize(
        get_dominant_categories(submissions).select("user_name", "category", "n_top")
    )

    # For a user with n_top posts in the category, the first n_top + n ranks include n unseen ones.
    rank_limit = (users.agg(F.max("n_top")).head()[0] or 0) + n
    dated_posts = categorised.filter("created_utc IS NOT NULL")
    order = [F.desc("created_utc"), "post_id"]
    ranked = materialize(
        top_per_key_large_n(dated_posts, ["category"], order, rank_limit, "place")
    )
    seen_ranks = (
        submissions.join(ranked.select("post_id", "place"), "post_id")
        .join(users, ["user_name", "category"])
        .filter(F.col("place") < F.col("n_top") + n)
        .selectExpr("user_name", "category", "place AS taken")
    )
    unseen_ranks = (
        seen_ranks.unionByName(
            users.selectExpr("user_name", "category", "-1L AS taken")
        )
        .withColumn("place", F.explode(F.sequence("taken", F.col("taken") + n)))
        .groupBy("user_name", "category", "place")
        .agg(F.expr("bool_or(place = taken) AS is_taken"))
        .filter("NOT is_taken")
    )
    return (
        top_per_key(unseen_ranks, ["user_name"], ["place"], n, "slot")
        .join(ranked, ["category", "place"])
        .select(
            "user_name", "slot", "category", "post_id", "descriptions", "created_utc"
        )
    )
