"""Estimates for sizing and scheduling. Shuffles fixed-size sketches instead of raw values."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from postloom.functions.times import seconds_between, to_utc_date
from postloom.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Keeps the count error below 0.04% of all occurrences.
_MAX_TRACKED_TERMS = 10_000

# Limits the rank error to 0.01% of the row count.
_QUANTILE_ACCURACY = 10_000


def estimate_vocabulary_sizes(documents: DataFrame) -> DataFrame:
    """Estimate ``(category, n_uses, n_terms)``, plus a grand total row with a null category."""
    sketch = F.hll_sketch_agg("term", _HLL_LG_CONFIG_K).alias("sketch")
    per_category = materialize(
        _group_terms_by_category(documents).agg(F.count("term").alias("n_uses"), sketch)
    )
    overall = per_category.agg(
        F.sum("n_uses").alias("n_uses"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        per_category.unionByName(overall, allowMissingColumns=True)
        .select("category", "n_uses", F.hll_sketch_estimate("sketch").alias("n_terms"))
        .fillna(0)
    )


def estimate_frequent_terms(
    documents: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return all terms with at least ``min_share`` of their category's term occurrences.

    Terms slightly below ``min_share`` may also be included.
    """
    threshold = 0.9 * min_share
    top_k = F.expr(
        f"approx_top_k(term, {2 * int(1 / threshold)}, {_MAX_TRACKED_TERMS}) AS top"
    )
    return (
        _group_terms_by_category(documents.filter("size(terms) > 0"))
        .agg(F.count("*").alias("n_total"), top_k)
        .select("category", F.inline("top").alias("term", "n_uses"), "n_total")
        .filter(F.col("n_uses") >= threshold * F.col("n_total"))
    )


def estimate_listing_delays(earliest_observations: DataFrame) -> DataFrame:
    """Estimate per-category quantiles of the seconds from post creation to first observation."""
    delay = seconds_between(F.col("created_utc"), F.col("fetched_at"))
    quantiles = F.percentile_approx(delay, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
        "q"
    )
    return (
        earliest_observations.groupBy("category")
        .agg(F.count("*").alias("n_posts"), quantiles)
        .selectExpr("category", "n_posts", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def estimate_active_users(user_posts: DataFrame, window_days: int = 7) -> DataFrame:
    """Return the row count and estimated daily and trailing-week active users per UTC day."""
    # Hash user names first because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_name"), _HLL_LG_CONFIG_K).alias(
        "users"
    )
    daily_stats = (
        user_posts.dropna(subset=["user_name", "created_utc"])
        .groupBy(to_utc_date(F.col("created_utc")).alias("source_day"))
        .agg(F.count("*").alias("n_rows"), user_sketch)
    )
    window_end_dates = F.sequence(
        "source_day", F.date_add("source_day", window_days - 1)
    )
    is_same_day = F.col("day") == F.col("source_day")
    return (
        daily_stats.withColumn("day", F.explode(window_end_dates))
        .groupBy("day")
        .agg(
            F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
            _estimate_distinct(F.when(is_same_day, F.col("users"))).alias("day_users"),
            _estimate_distinct(F.col("users")).alias("week_users"),
        )
        .filter("n_rows IS NOT NULL")
    )


def _group_terms_by_category(documents: DataFrame) -> GroupedData:
    return documents.select("category", F.explode_outer("terms").alias("term")).groupBy(
        "category"
    )


def _estimate_distinct(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
