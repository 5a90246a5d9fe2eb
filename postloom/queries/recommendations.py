"""Queries for user profiles, post recommendations and their display cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators import pages, profiles, sampling, topic_reports, unseen
from postloom.operators.cleaning import TextCleaner
from postloom.plans.recommendation import (
    SAMPLING_SEED,
    POSTS_PER_USER,
    ModelSet,
    run_backtest,
    recommend,
    get_serving_tables,
)
from postloom.plans.refresh import refresh
from postloom.sources.dataset import Dataset
from postloom.sources.line_files import write_line_files
from postloom.sources.scratch import create_scratch_folder, scratch_scope
from postloom.sources.tables import write_table


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five posts from each user's top topic, formatted for display."""
    data = Dataset(spark, data_dir)
    serving_tables = get_serving_tables(create_scratch_folder(spark) / "served")
    with scratch_scope():
        serving_tables.replace(
            recommend(data.user_posts, data.linked_pages, model_set(data))
        )
    return serving_tables.read("recommendations")


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each user's history or a popularity baseline predicts their latest topic."""
    data = Dataset(spark, data_dir)
    return run_backtest(
        data.user_posts, model_set(data).profiler, create_scratch_folder(spark)
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh end to end and return the published recommendations."""
    data = Dataset(spark, data_dir)
    scratch_folder = create_scratch_folder(spark)
    write_line_files(data.corpus_lines, scratch_folder / "files")
    return refresh(data, scratch_folder / "files", scratch_folder / "home", run="first")


def predict_user_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each submitted post's category and its topic within that category."""
    data = Dataset(spark, data_dir)
    scored_df = model_set(data).profiler.score(
        profiles.get_latest_submissions(data.user_posts)
    )
    scored_df = scored_df.select(
        "user_name",
        "post_id",
        "n_terms",
        "label_name",
        "model_category",
        "weights",
        "topic",
    )
    return write_table(scored_df, create_scratch_folder(spark) / "scored_submissions")


def profile_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top category and top topic, as predicted by the models."""
    data = Dataset(spark, data_dir)
    profiles_df = model_set(data).profiler.profiles(
        profiles.get_latest_submissions(data.user_posts)
    )
    return write_table(profiles_df, create_scratch_folder(spark) / "profiles")


def topic_audience_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the interested users and available posts for each learned topic."""
    data = Dataset(spark, data_dir)
    models = model_set(data)
    profiler = models.profiler
    profiles_df = profiler.profiles(profiles.get_latest_submissions(data.user_posts))
    return topic_reports.count_topic_users_and_posts(
        profiles_df.withColumn("category", profiler.model_category(F.col("category"))),
        models.topics.post_topics.read(),
        profiler.topic_models.topic_words(),
        POSTS_PER_USER,
    )


def dominant_category_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board category that each user posts to most, without using a model."""
    data = Dataset(spark, data_dir)
    return profiles.get_dominant_categories(
        profiles.match_submissions_to_posts(data.user_posts, data.posts)
    )


def newest_unseen_posts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest posts by other users in each user's most frequent category."""
    data = Dataset(spark, data_dir)
    return unseen.get_latest_unseen_posts(data.user_posts, data.posts, POSTS_PER_USER)


def sample_posts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five posts per category, using a fixed seed for reproducibility."""
    posts_df = Dataset(spark, data_dir).posts.filter("category IS NOT NULL")
    sampled_df = sampling.sample_per_group(
        posts_df, ["category"], "id", POSTS_PER_USER, SAMPLING_SEED
    )
    return sampled_df.select(
        "category", "slot", "n_pool", "id", "post_id", "descriptions"
    )


def first_image_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first absolute image URL from each stored article page."""
    images_df = pages.extract_page_images(Dataset(spark, data_dir).linked_pages)
    return images_df.select("fetch_id", "url", "image_url")


def post_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a card for each stored post with its title, time, links and background image."""
    data = Dataset(spark, data_dir)
    return pages.post_cards(data.posts, pages.get_latest_images(data.linked_pages))


def model_set(data: Dataset) -> ModelSet:
    """Create a lazily trained ``ModelSet`` for the dataset, backed by a scratch folder."""
    return ModelSet(
        data.labelled_texts,
        data.posts,
        TextCleaner(data),
        create_scratch_folder(data.spark),
    )
