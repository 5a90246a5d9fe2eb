"""Score streaming submissions with saved models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postloom.functions.times import to_utc_date
from postloom.models.classifier import CategoryClassifier
from postloom.operators.cleaning import TextCleaner
from postloom.operators.profiles import get_top_interests
from postloom.operators.sampling import Pools
from postloom.plans.classification import classify_posts
from postloom.plans.recommendation import SAMPLING_SEED, POSTS_PER_USER, UserProfiler
from postloom.sources.files import Location
from postloom.sources.scratch import materialize
from postloom.sources.tables import UpsertTable, Table
from postloom.streaming.sinks import foreach_batch

_REQUEST_KEY = ["user_name", "fetched_at"]


def get_labelled_posts_table(folder: Location) -> Table:
    return Table(
        folder,
        "user_name string, post_id string, fetched_at timestamp, n_terms int, label_name string",
    )


def label_posts(
    user_posts: DataFrame,
    cleaner: TextCleaner,
    classifier: CategoryClassifier,
    output_table: Table,
    checkpoint: Location,
) -> DataStreamWriter:
    """Classify each incoming row as a batch job would, and append it exactly once."""

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        output_table.append(classify_posts(batch_df, cleaner, classifier), batch_label)

    return foreach_batch(user_posts, checkpoint, append_batch)


class RequestRecommendations:
    """Recommends a category, a topic and posts per *request* (one fetch of a user's submissions).

    A request may span several micro-batches. Each row is scored once and stored, and the
    recommendation is recomputed whenever its request receives new rows.
    """

    def __init__(self, folder: Location, profiler: UserProfiler, pools: Pools):
        self._profiler = profiler
        self._pools = pools
        self._scored = Table(
            folder / "scored",
            "user_name string, fetched_at timestamp, post_id string, descriptions string, "
            "label_name string, topic int",
            partition_by=F.unix_date(to_utc_date(F.col("fetched_at"))),
        )
        self.answers = UpsertTable(
            folder / "answers",
            "user_name string, fetched_at timestamp, n_posts bigint, category string, topic int, "
            "ids array<bigint>",
            _REQUEST_KEY,
        )

    def follow(self, user_posts: DataFrame, checkpoint: Location) -> DataStreamWriter:
        """Return a writer that updates ``answers``, dropping rows with a null user or post id."""
        valid_posts = user_posts.dropna(subset=["user_name", "post_id"])
        return foreach_batch(valid_posts, checkpoint, self._answer)

    def _answer(self, batch_df: DataFrame, batch_label: str) -> None:
        new_scores = self._scored.read(
            [self._scored.append(self._profiler.score(batch_df), batch_label)]
        )
        affected_requests = materialize(new_scores.select(*_REQUEST_KEY).distinct())
        version = F.max(F.struct("descriptions", "label_name", "topic")).alias(
            "version"
        )
        posts = materialize(
            self._scored.read_near(affected_requests)
            .groupBy(*_REQUEST_KEY, "post_id")
            .agg(version)
            # Spark pushes this semi join below the aggregation if the batch can be broadcast.
            .join(affected_requests, _REQUEST_KEY, "left_semi")
            .selectExpr(
                *_REQUEST_KEY, "version.label_name AS category", "version.topic"
            )
        )
        model_category = self._profiler.model_category(F.col("category")).alias(
            "model_category"
        )
        interests = get_top_interests(posts, _REQUEST_KEY).select(
            *_REQUEST_KEY, "n_posts", "category", "topic", model_category
        )
        recommendations = self._pools.draw_lists(
            interests, _REQUEST_KEY, POSTS_PER_USER, SAMPLING_SEED
        )
        self.answers.upsert(recommendations, batch_label)
