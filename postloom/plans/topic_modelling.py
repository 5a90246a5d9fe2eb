"""Train, tune and update one topic model per category, and assign topics to stored posts."""

from collections.abc import Mapping, Sequence
from functools import cached_property

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.constants import create_literal_df
from postloom.models.topic_fitting import SEED, TopicCorpus, TopicSearch, TopicSpec
from postloom.models.topic_matching import match_topics
from postloom.models.topics import TopicModel, TopicModels, TopicSummary
from postloom.operators.cleaning import TextCleaner
from postloom.operators.coherence import coherence
from postloom.operators.stores import exclude_existing_keys
from postloom.sources.files import Location
from postloom.sources.scratch import materialize
from postloom.sources.tables import Table, write_table

# Topics per category: the counts used for serving, and those suggested by the coherence curves.
SERVED_TOPIC_COUNTS = {"Business": 3, "Sci/Tech": 4, "Sports": 4, "World": 3}
TUNED_TOPIC_COUNTS = {"Business": 3, "Sci/Tech": 4, "Sports": 4, "World": 4}
CATEGORIES = tuple(SERVED_TOPIC_COUNTS)
TOPIC_COUNTS_TO_TRY = range(2, 21)

POST_TOPICS = (
    "id bigint, post_id string, category string, created_utc timestamp, "
    "n_known int, n_unknown int, weights array<float>, topic int"
)
_CURVES = "category string, k int, n_docs bigint, top_terms array<array<string>>, coherence double"


def prepare_post_documents(
    posts: DataFrame, cleaner: TextCleaner, categories: Sequence[str] | None = None
) -> DataFrame:
    """Tokenize posts in ``categories`` (default: any non-null category) into ``terms``."""
    category = F.col("category")
    filtered_df = posts.filter(
        category.isNotNull() if categories is None else category.isin(*categories)
    )
    return cleaner.clean(filtered_df).select(
        "id", "post_id", "category", "created_utc", "terms"
    )


class TopicTraining:
    """The topic models for a post store and their derived tables, persisted in ``folder``.

    Each artifact is built lazily, unless a previous run has already saved it.
    """

    def __init__(
        self,
        posts: DataFrame,
        cleaner: TextCleaner,
        folder: Location,
        topic_counts: Mapping[str, int] = SERVED_TOPIC_COUNTS,
    ):
        self._posts = posts
        self._cleaner = cleaner
        self._folder = folder
        self._topic_counts = topic_counts

    @cached_property
    def models(self) -> TopicModels:
        """The models loaded from the folder, trained and saved first if missing."""
        models_folder = self._folder / "models"
        if not models_folder.exists():
            corpus = TopicCorpus(self._documents, list(self._topic_counts))
            fitted_models = corpus.fit(
                [TopicSpec(category, k) for category, k in self._topic_counts.items()]
            )
            TopicModels(models_folder.spark, fitted_models).save(models_folder)
        return TopicModels.load(models_folder)

    @cached_property
    def post_topics(self) -> Table:
        """The table of topic assignments. Each topic's top terms are written alongside it."""
        models = self.models
        table = Table(self._folder / "post_topics", POST_TOPICS)
        if not table.has("training"):
            write_table(models.top_terms(), self._folder / "top_terms")
            table.append(_with_topics(self._documents, models), label="training")
        return table

    def coherence(self) -> DataFrame:
        """Compute the three coherence metrics for each topic."""
        return _topic_coherence(list(self.models.by_category.values()), self._documents)

    @cached_property
    def _documents(self) -> DataFrame:
        return materialize(
            prepare_post_documents(self._posts, self._cleaner, list(self._topic_counts))
        )


def assign_new_posts(
    posts: DataFrame, cleaner: TextCleaner, models: TopicModels, post_topics: Table
) -> DataFrame:
    """Assign topics to ``posts`` missing from ``post_topics``, then append and return them."""
    new_posts_df = exclude_existing_keys(
        posts, post_topics.read(), "id", candidates=posts
    )
    documents_df = prepare_post_documents(
        new_posts_df, cleaner, list(models.by_category)
    )
    return post_topics.read([post_topics.append(_with_topics(documents_df, models))])


def update_models(
    new_posts: DataFrame, cleaner: TextCleaner, models: TopicModels, folder: Location
) -> DataFrame:
    """Incrementally train ``models`` on unseen posts and save the result to ``folder``.

    Returns one row per topic with its drift and its category's vocabulary changes:
    ``n_new_terms`` were added, ``n_dropped_terms`` were evicted to make room, and
    ``n_rejected_terms`` new terms were too rare to add. A rerun skips training.
    """
    if not folder.exists():
        categories = list(models.by_category)
        documents_df = materialize(
            prepare_post_documents(new_posts, cleaner, categories)
        )
        updated_models = TopicCorpus(documents_df, categories).update(
            list(models.by_category.values())
        )
        TopicModels(folder.spark, updated_models).save(folder)
    rows = []
    for category, new_model in TopicModels.load(folder).by_category.items():
        old_model = models.by_category[category]
        n_retained = pc.is_in(old_model.vocabulary, new_model.vocabulary).true_count
        n_dropped = len(old_model.vocabulary) - n_retained
        update_stats = (
            old_model.n_documents,
            new_model.n_documents - old_model.n_documents,
            len(new_model.vocabulary) - n_retained,
            n_dropped,
            (
                new_model.n_terms_left_out - n_dropped
                if new_model.n_documents > old_model.n_documents
                else 0
            ),
        )
        for topic, (old_terms, new_terms) in enumerate(
            zip(old_model.top_terms(), new_model.top_terms())
        ):
            n_shared = len(old_terms.keys() & new_terms.keys())
            rows.append(
                (
                    category,
                    topic,
                    *update_stats,
                    list(old_terms),
                    list(new_terms),
                    n_shared,
                )
            )
    schema = (
        "category string, topic int, n_old_posts bigint, n_new_posts bigint, n_new_terms int, "
        "n_dropped_terms int, n_rejected_terms bigint, terms_before array<string>, "
        "terms_after array<string>, n_shared int"
    )
    return create_literal_df(folder.spark, rows, schema)


def compare_seeds(
    posts: DataFrame,
    cleaner: TextCleaner,
    topic_counts: Mapping[str, int] = SERVED_TOPIC_COUNTS,
    seeds: tuple[int, int] = (SEED, SEED + 1),
) -> DataFrame:
    """Fit each category with two seeds and match the topics. Stable topics share many terms."""
    categories = list(topic_counts)
    corpus = TopicCorpus(
        materialize(prepare_post_documents(posts, cleaner, categories)), categories
    )
    fitted_models = corpus.fit(
        [
            TopicSpec(category, k, seed)
            for category, k in topic_counts.items()
            for seed in seeds
        ]
    )
    rows = [
        (first_model.category, *topic_pair)
        for first_model, second_model in zip(fitted_models[::2], fitted_models[1::2])
        for topic_pair in match_topics(first_model, second_model)
    ]
    schema = (
        "category string, topic int, terms array<string>, other_topic int, "
        "other_terms array<string>, n_shared int"
    )
    return create_literal_df(posts.sparkSession, rows, schema)


def tune_topic_counts(
    posts: DataFrame,
    cleaner: TextCleaner,
    folder: Location,
    categories: Sequence[str] = CATEGORIES,
    topic_counts: Sequence[int] = TOPIC_COUNTS_TO_TRY,
) -> DataFrame:
    """Compute coherence by topic count and flag each category's highest score as ``is_best``.

    Results are appended to the table in ``folder`` as fits complete, so a restart skips them.
    """
    results_table = Table(folder, _CURVES)
    is_requested = F.col("category").isin(*categories) & F.col("k").isin(*topic_counts)
    completed = set(
        map(
            tuple,
            results_table.read().filter(is_requested).select("category", "k").collect(),
        )
    )
    specs = [
        TopicSpec(c, k)
        for c in categories
        for k in topic_counts
        if (c, k) not in completed
    ]
    if specs:
        documents_df = materialize(prepare_post_documents(posts, cleaner, categories))
        for models in TopicSearch(documents_df, categories).fit_in_groups(specs):
            results_table.append(_mean_coherence(models, documents_df))
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("coherence"), "k")
    )
    return results_table.read().filter(is_requested).withColumn("is_best", rank == 1)


def _topic_coherence(
    models: Sequence[TopicModel | TopicSummary], documents: DataFrame
) -> DataFrame:
    """Compute the three coherence metrics for each topic of each model."""
    rows = [
        (model.category, model.k, model.n_documents, topic, list(terms))
        for model in models
        for topic, terms in enumerate(model.top_terms())
    ]
    schema = "category string, k int, n_docs bigint, topic int, top_terms array<string>"
    return coherence(documents, create_literal_df(documents.sparkSession, rows, schema))


def _mean_coherence(models: Sequence[TopicSummary], documents: DataFrame) -> DataFrame:
    return (
        _topic_coherence(models, documents)
        .groupBy("category", "k", "n_docs")
        .agg(F.expr("sort_array(collect_list((topic, top_terms, c_v))) AS topics"))
        .selectExpr(
            "category",
            "k",
            "n_docs",
            "topics.top_terms",
            "aggregate(topics.c_v, 0D, (total, c_v) -> total + c_v) / k AS coherence",
        )
    )


def _with_topics(documents: DataFrame, models: TopicModels) -> DataFrame:
    scorable_df = documents.filter(F.col("category").isin(*models.by_category))
    return models.assign(scorable_df).withColumn(
        "n_unknown", F.size("terms") - F.col("n_known")
    )
