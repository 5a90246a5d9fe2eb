"""Batch pipeline that derives each user's top category, top topic and recommended posts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.concurrency import run_concurrently
from postloom.models.classifier import CategoryClassifier
from postloom.models.topics import TopicModels
from postloom.operators.backtest import compute_hit_rates, hold_out_latest
from postloom.operators.cleaning import TextCleaner
from postloom.operators.joins import join_skewed_lookup
from postloom.operators.pages import get_latest_images, post_cards
from postloom.operators.profiles import (
    get_latest_submissions,
    get_top_interests,
    match_submissions_to_posts,
)
from postloom.operators.sampling import Pools
from postloom.plans.classification import ClassifierTraining, classify_posts
from postloom.plans.topic_modelling import SERVED_TOPIC_COUNTS, TopicTraining
from postloom.sources.files import Location
from postloom.sources.scratch import materialize, scratch_scope
from postloom.sources.tables import TableSet, write_table

POSTS_PER_USER = 5
SAMPLING_SEED = 7

# Categories without their own topic model use this category's model.
FALLBACK_CATEGORY = "World"

CLASSIFIER_FOLDER = "classifier"
TOPICS_FOLDER = "topics"

_SAMPLE_COLUMNS = ("user_name", "slot", "n_posts", "category", "topic", "topic_words")
_SERVING_SCHEMAS = {
    "profiles": "user_name string, n_posts bigint, category string, n_category bigint, "
    "topic_counts array<bigint>, topic int",
    "recommendations": "user_name string, slot int, n_posts bigint, category string, topic int, "
    "topic_words string, id bigint, descriptions string, created_text string, source_url string, "
    "post_url string, image_url string",
}


@dataclass(frozen=True)
class UserProfiler:
    """Scores user submissions with the saved models, without refitting them."""

    cleaner: TextCleaner
    classifier: CategoryClassifier
    topic_models: TopicModels
    modelled_categories: Sequence[str] = tuple(SERVED_TOPIC_COUNTS)

    def model_category(self, category: Column) -> Column:
        """Return ``category`` if it has a topic model, otherwise the fallback category."""
        has_own_model = category.isin(*self.modelled_categories)
        return F.when(has_own_model, category).otherwise(FALLBACK_CATEGORY)

    def score(self, posts: DataFrame) -> DataFrame:
        """Add each post's ``label_name``, its ``model_category``, and that model's topics."""
        classified_df = classify_posts(posts, self.cleaner, self.classifier)
        routed_df = classified_df.withColumn(
            "model_category", self.model_category(F.col("label_name"))
        )
        return self.topic_models.assign(routed_df, "model_category")

    def profiles(self, submissions: DataFrame) -> DataFrame:
        """Return each user's top category, with its ``topic_counts`` and top topic."""
        scored_df = self.score(submissions).selectExpr(
            "user_name", "label_name AS category", "topic"
        )
        n_topics = self.topic_models.n_topics(self.model_category(F.col("category")))
        topic_counts = F.transform(
            F.sequence(F.lit(0), n_topics - 1),
            lambda topic: F.coalesce(
                F.try_element_at("posts_per_topic", topic), F.lit(0)
            ),
        )
        return (
            get_top_interests(scored_df, ["user_name"])
            .withColumn("topic_counts", topic_counts)
            .select(
                "user_name",
                "n_posts",
                "category",
                "n_category",
                "topic_counts",
                "topic",
            )
        )


class ModelSet:
    """The classifier and topic models for the corpus and post stores, persisted in ``folder``.

    Each model is trained lazily, unless a previous run has already saved it.
    """

    def __init__(
        self,
        labelled_texts: DataFrame,
        posts: DataFrame,
        cleaner: TextCleaner,
        folder: Location,
        topic_counts: Mapping[str, int] = SERVED_TOPIC_COUNTS,
    ):
        self.posts = posts
        self.categories = ClassifierTraining(
            labelled_texts, cleaner, folder / CLASSIFIER_FOLDER
        )
        self.topics = TopicTraining(
            posts, cleaner, folder / TOPICS_FOLDER, topic_counts
        )
        self._cleaner = cleaner
        self._pools_folder = folder / "pools"
        self._modelled_categories = tuple(topic_counts)

    @cached_property
    def profiler(self) -> UserProfiler:
        """A profiler backed by the trained classifier and topic models."""
        classifier, topic_models = run_concurrently(
            lambda: self.categories.classifier, lambda: self.topics.models
        )
        return UserProfiler(
            self._cleaner, classifier, topic_models, self._modelled_categories
        )

    @cached_property
    def pools(self) -> Pools:
        """Sampling pools keyed by ``(model_category, topic)``, reindexed after posts are added."""
        table = self.topics.post_topics
        batches = table.batches()
        candidates_df = table.read(batches).withColumnRenamed(
            "category", "model_category"
        )
        return Pools(
            candidates_df,
            ["model_category", "topic"],
            self._pools_folder / batches[-1].name,
        )


def get_serving_tables(folder: Location) -> TableSet:
    """Return the ``profiles`` and ``recommendations`` tables, published together atomically."""
    return TableSet(folder, _SERVING_SCHEMAS)


def recommend(
    user_posts: DataFrame, pages: DataFrame, models: ModelSet, seed: int = SAMPLING_SEED
) -> dict[str, DataFrame]:
    """Build the serving table rows for all users. Change ``seed`` to get a different sample."""
    profiler = models.profiler
    profiles_df, pools = run_concurrently(
        lambda: materialize(profiler.profiles(get_latest_submissions(user_posts))),
        lambda: models.pools,
    )
    model_category = profiler.model_category(F.col("category")).alias("model_category")
    interests_df = profiles_df.select("user_name", "n_posts", model_category, "topic")
    sampled_df = materialize(
        pools.draw(interests_df, ["user_name"], POSTS_PER_USER, seed)
    )

    # Build each card once, even if its post was sampled for many users.
    sample_counts_df = sampled_df.groupBy("id").agg(F.count("*").alias("n_draws"))
    selected_df = materialize(
        models.posts.drop("category").join(sample_counts_df, "id")
    )
    cards_df = materialize(
        post_cards(selected_df, get_latest_images(pages, selected_df), "n_draws")
    )
    recommendations_df = (
        join_skewed_lookup(sampled_df, cards_df, ["id"], "n_draws")
        .withColumnRenamed("model_category", "category")
        # Small enough to broadcast: one row per topic of the loaded models.
        .join(F.broadcast(profiler.topic_models.topic_words()), ["category", "topic"])
        .select(*_SAMPLE_COLUMNS, *cards_df.drop("n_draws").columns)
    )
    return {"profiles": profiles_df, "recommendations": recommendations_df}


def recommend_for_user(
    user_name: str,
    user_posts: DataFrame,
    pages: DataFrame,
    models: ModelSet,
    seed: int = SAMPLING_SEED,
) -> dict[str, DataFrame]:
    """Run ``recommend`` for a single user. Only the sampled posts' pages are parsed."""
    return recommend(
        user_posts.filter(F.col("user_name") == user_name), pages, models, seed
    )


def run_backtest(
    user_posts: DataFrame, profiler: UserProfiler, folder: Location
) -> DataFrame:
    """Run ``hold_out_latest`` for all users and write the results and hit rates to ``folder``."""
    timestamped_df = get_latest_submissions(user_posts).filter(
        "created_utc IS NOT NULL"
    )
    with scratch_scope():
        scored_df = profiler.score(timestamped_df).withColumnRenamed(
            "label_name", "category"
        )
        user_results_df = write_table(hold_out_latest(scored_df), folder / "users")
    write_table(compute_hit_rates(user_results_df), folder / "hit_rates")
    return user_results_df


def build_profiles_from_known_topics(
    user_posts: DataFrame, posts: DataFrame
) -> DataFrame:
    """Profile users without a model, using stored ``posts`` that already have a ``topic``."""
    interests_df = get_top_interests(
        match_submissions_to_posts(user_posts, posts, "topic"), ["user_name"]
    )
    return interests_df.select(
        "user_name", "category", "n_category", "topic", "n_topic"
    )


def recommend_from_known_topics(
    user_posts: DataFrame, posts: DataFrame, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Sample posts in each user's top topic from stored ``posts`` that already have a ``topic``."""
    pool_keys = ["category", "topic"]
    profiles_df, pools = run_concurrently(
        lambda: build_profiles_from_known_topics(user_posts, posts),
        lambda: Pools(posts, pool_keys),
    )
    sampled_df = pools.draw(
        profiles_df.select("user_name", *pool_keys), ["user_name"], POSTS_PER_USER, seed
    )
    content_df = posts.drop(*pool_keys)
    return sampled_df.join(content_df, "id").select(
        "user_name", "slot", *pool_keys, "n_pool", *content_df.columns
    )
