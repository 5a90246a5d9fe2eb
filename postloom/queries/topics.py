"""Queries for training, tuning, inspecting and applying the topic models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.concurrency import run_concurrently
from postloom.functions.arrays import argmax, array_max_ignore_nan
from postloom.models.topics import N_TOP_TERMS
from postloom.operators import coherence, topic_reports
from postloom.operators.cleaning import TextCleaner
from postloom.operators.vocabulary import get_top_terms
from postloom.plans import topic_modelling
from postloom.plans.topic_modelling import CATEGORIES, TUNED_TOPIC_COUNTS, TopicTraining
from postloom.queries.ingest import newly_loaded_posts
from postloom.sources.dataset import Dataset
from postloom.sources.scratch import (
    inline_or_materialize,
    materialize,
    create_scratch_folder,
)


def train_topic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic weights and dominant topic of every post in a modelled category."""
    data = Dataset(spark, data_dir)
    training = TopicTraining(
        data.posts, TextCleaner(data), create_scratch_folder(spark)
    )
    return training.post_topics.read().selectExpr(
        "id", "category", "n_known AS n_terms", "weights", "topic"
    )


def describe_tuned_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's ten highest-weighted terms, using the tuned topic counts."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    return TopicTraining(
        data.posts, TextCleaner(data), work_dir, TUNED_TOPIC_COUNTS
    ).models.top_terms()


def tune_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's coherence for models with 2 to 20 topics."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    return topic_modelling.tune_topic_counts(
        data.posts, TextCleaner(data), work_dir / "curves"
    )


def match_topics_across_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match topics across fits with different random seeds to measure their stability."""
    data = Dataset(spark, data_dir)
    return topic_modelling.compare_seeds(data.posts, TextCleaner(data))


def daily_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per learned topic and day."""
    data = Dataset(spark, data_dir)
    training = TopicTraining(
        data.posts, TextCleaner(data), create_scratch_folder(spark)
    )
    return topic_reports.count_daily_topic_posts(
        training.post_topics.read(), training.models.topic_words()
    )


def assign_topics_to_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to newly loaded posts using the models trained before the load."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    cleaner = TextCleaner(data)
    training = TopicTraining(data.posts, cleaner, work_dir / "topics")
    post_topics, new_posts = run_concurrently(
        lambda: training.post_topics,
        lambda: newly_loaded_posts(data, work_dir / "store"),
    )
    assigned_df = topic_modelling.assign_new_posts(
        new_posts, cleaner, training.models, post_topics
    )
    return assigned_df.select(
        "post_id", "category", "n_known", "n_unknown", "weights", "topic"
    )


def update_topic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train the saved models on new posts and compare each topic before and after."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    cleaner = TextCleaner(data)
    models, new_posts = run_concurrently(
        lambda: TopicTraining(data.posts, cleaner, work_dir / "topics").models,
        lambda: newly_loaded_posts(data, work_dir / "store"),
    )
    return topic_modelling.update_models(
        new_posts, cleaner, models, work_dir / "updated_models"
    )


def top_term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise co-occurrence and NPMI for each category's ten most frequent terms."""
    pairs = coherence.compute_term_pair_npmi(
        *_load_documents_and_top_terms(Dataset(spark, data_dir))
    )
    return pairs.filter("a < b").select(
        "category", "term_a", "term_b", "n_a", "n_b", "n_both", "npmi"
    )


def baseline_topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coherence of each category's ten most frequent terms as a model baseline."""
    documents, term_lists = _load_documents_and_top_terms(Dataset(spark, data_dir))
    return coherence.coherence(documents, term_lists.filter("size(top_terms) >= 2"))


def learned_topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served topic's coherence to identify those that underperform the baseline."""
    data = Dataset(spark, data_dir)
    scores = TopicTraining(
        data.posts, TextCleaner(data), create_scratch_folder(spark)
    ).coherence()
    return scores.select("category", "topic", "top_terms", "c_v", "c_npmi", "u_mass")


def strongest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and value of the maximum weight in each stored embedding."""
    weights = F.col("embedding")
    return Dataset(spark, data_dir).embeddings.select(
        "vec_id",
        argmax(weights).alias("topic"),
        array_max_ignore_nan(weights).alias("weight"),
    )


def _load_documents_and_top_terms(data: Dataset) -> tuple[DataFrame, DataFrame]:
    documents = topic_modelling.prepare_post_documents(
        data.posts, TextCleaner(data), CATEGORIES
    )
    documents = materialize(documents.select("category", "terms"))
    return documents, inline_or_materialize(get_top_terms(documents, N_TOP_TERMS))
