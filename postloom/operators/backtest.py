"""Evaluate the recommender offline by predicting each user's latest topic from their history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.operators.profiles import get_top_interests_from_counts
from postloom.sources.scratch import materialize


def hold_out_latest(scored: DataFrame) -> DataFrame:
    """Run a leave-last-out backtest, returning one row per user with at least two submissions.

    ``scored`` has ``(user_name, post_id, created_utc, category, topic)``. The latest submission is
    held out (ties go to the highest id), and the other ``n_history`` determine the predicted
    ``category`` and ``topic``. ``hit`` is true if they match the holdout. ``baseline_hit`` is the
    same check for the most common pair across users (ties go to the smallest pair).

    Submissions are pre-aggregated before the shuffle by user, and the holdout is then subtracted
    from its group's count.
    """
    latest = F.max(F.struct("created_utc", "post_id", "category", "topic")).alias(
        "newest"
    )
    holdout = F.max("newest").over(Window.partitionBy("user_name"))
    history = (
        scored.groupBy("user_name", "category", "topic")
        .agg(F.count("*").alias("n"), latest)
        .withColumn("held", holdout)
        .withColumn("n", F.col("n") - (F.col("newest") == F.col("held")).cast("int"))
        .filter("n > 0")
    )
    history = materialize(history)
    users = materialize(
        get_top_interests_from_counts(history, ["user_name"])
        .join(history.select("user_name", "held").distinct(), "user_name")
        .withColumn("pair", F.struct("category", "topic"))
    )
    pair_counts = users.filter("topic IS NOT NULL").groupBy("pair").count()
    most_popular_pair = pair_counts.agg(F.expr("min_by(pair, (-count, pair))")).scalar()

    def matches_holdout(pair_col: str) -> str:
        return f"({pair_col}.category = held.category AND {pair_col}.topic = held.topic) IS TRUE"

    return users.withColumn("popular", most_popular_pair).selectExpr(
        "user_name",
        "n_posts AS n_history",
        "category",
        "topic",
        *(f"held.{name} AS held_{name}" for name in ("post_id", "category", "topic")),
        f"{matches_holdout('pair')} AS hit",
        f"{matches_holdout('popular')} AS baseline_hit",
    )


def compute_hit_rates(backtest: DataFrame) -> DataFrame:
    """Return one ``(n_users, hit_rate, baseline_hit_rate)`` row. Rates are null without users."""
    rates = (
        F.avg(F.col(hit).cast("int")).alias(f"{hit}_rate")
        for hit in ("hit", "baseline_hit")
    )
    return backtest.agg(F.count("*").alias("n_users"), *rates)
