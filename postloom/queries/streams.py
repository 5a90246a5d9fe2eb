"""Streaming queries that replay the stored tables in batches, restarting between batches.

Each query returns the final state of its output table after all input has been processed.
"""

from pyspark.sql import DataFrame, SparkSession

from postloom.concurrency import map_concurrently, run_concurrently
from postloom.operators.cleaning import TextCleaner
from postloom.plans.ingest_corpus import CorpusStore, file_tallies
from postloom.plans.ingest_posts import PostStore
from postloom.queries.classification import trained_classifier
from postloom.queries.recommendations import model_set
from postloom.sources.dataset import Dataset
from postloom.sources.scratch import create_scratch_folder
from postloom.streaming import activity, ingest, scoring
from postloom.streaming.page_matches import PageMatches
from postloom.streaming.replay import Feed, replay_feeds


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listing stream and return the deduplicated link posts."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    feed = Feed.in_order_of(data.listing_pulls, "pull_id")
    store = PostStore.at(work_dir / "store")
    replay_feeds(
        ingest.ingest_posts(feed.stream, data.boards, store, work_dir / "checkpoint"),
        feed,
    )
    return store.posts.read().drop("id")


def stream_ingest_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the labelled CSV files and return the counts for each file."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    feed = Feed.of_files(data.corpus_lines)
    store = CorpusStore(work_dir / "store")
    replay_feeds(
        ingest.ingest_corpus_files(feed.stream, store, work_dir / "checkpoint"), feed
    )
    return file_tallies(store)


def stream_board_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's ingestion watermark and load counters."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    feed = Feed.in_order_of(data.listing_pulls, "pull_id")
    progress = ingest.get_board_progress_table(work_dir / "progress")
    writer = ingest.track_watermarks(
        feed.stream, data.boards, data.ingest_marks, progress, work_dir / "checkpoint"
    )
    replay_feeds(writer, feed)
    return progress.current().drop("last_pull_id")


def stream_hourly_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts per category and hour of creation."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    feed = Feed.in_any_order(data.posts)
    counts = activity.get_hourly_counts_table(work_dir / "counts")
    replay_feeds(
        activity.count_posts_hourly(feed.stream, counts, work_dir / "checkpoint"), feed
    )
    return counts.current()


def stream_daily_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms per category and day."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    feed = Feed.in_any_order(data.posts)
    counts = activity.get_daily_terms_table(work_dir / "counts")
    writer = activity.count_terms_daily(
        feed.stream, TextCleaner(data), counts, work_dir / "checkpoint"
    )
    replay_feeds(writer, feed)
    return activity.top_terms_per_day(counts)


def stream_user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board category that each user posts to most often."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    feed, user_categories = run_concurrently(
        lambda: Feed.in_any_order(data.user_posts),
        lambda: activity.UserCategories(work_dir / "users", data.posts),
    )
    replay_feeds(user_categories.follow(feed.stream, work_dir / "checkpoint"), feed)
    return user_categories.profiles.current()


def stream_match_pages_to_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each post to its first page fetch within one day, including the page's image."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    posts, pages = map_concurrently(Feed.in_any_order, [data.posts, data.linked_pages])
    matcher = PageMatches(work_dir / "pages")
    replay_feeds(
        matcher.follow(posts.stream, pages.stream, work_dir / "checkpoint"),
        posts,
        pages,
    )
    return matcher.matches.current()


def stream_classify_user_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incoming submission row with its predicted category."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    feed, model = run_concurrently(
        lambda: Feed.in_any_order(data.user_posts), lambda: trained_classifier(data)
    )
    predictions = scoring.get_labelled_posts_table(work_dir / "labelled")
    replay_feeds(
        scoring.label_posts(feed.stream, *model, predictions, work_dir / "checkpoint"),
        feed,
    )
    return predictions.read()


def stream_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a category, a topic and five recommended posts per page of a user's submissions."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark)
    models = model_set(data)
    feed, profiler = run_concurrently(
        lambda: Feed.in_any_order(data.user_posts), lambda: models.profiler
    )
    recommender = scoring.RequestRecommendations(
        work_dir / "requests", profiler, models.pools
    )
    replay_feeds(recommender.follow(feed.stream, work_dir / "checkpoint"), feed)
    return recommender.answers.current()
