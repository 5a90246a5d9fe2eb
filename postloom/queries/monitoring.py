"""Counts and estimates for monitoring the stores and for sizing and scheduling jobs."""

from pyspark.sql import DataFrame, SparkSession

from postloom.operators import listings, sketches, stores
from postloom.operators.cleaning import TextCleaner
from postloom.plans.topic_modelling import prepare_post_documents
from postloom.sources.dataset import Dataset


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, missing texts and category distribution for both stores."""
    data = Dataset(spark, data_dir)
    return stores.summarize_stores(
        {"labelled_texts": data.labelled_texts, "posts": data.posts}
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count per category, to size vocabularies and hash buckets."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_vocabulary_sizes(
        prepare_post_documents(data.posts, TextCleaner(data))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms per category, to find stop word candidates."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_frequent_terms(
        prepare_post_documents(data.posts, TextCleaner(data))
    )


def approx_listing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay until link posts first appear in a pull, to tune the polling interval."""
    data = Dataset(spark, data_dir)
    link_posts_df = listings.extract_link_posts(
        listings.parse_pulls(data.listing_pulls), data.boards
    )
    return sketches.estimate_listing_delays(
        listings.get_earliest_observations(link_posts_df)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active users from submissions, to size the recommendation job."""
    return sketches.estimate_active_users(Dataset(spark, data_dir).user_posts)
