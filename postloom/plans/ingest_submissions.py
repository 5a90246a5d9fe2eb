"""Ingest raw API responses listing user submissions into the ``user_posts`` schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators import answers, listings
from postloom.operators.stores import exclude_existing_keys
from postloom.sources import schemas
from postloom.sources.files import Location
from postloom.sources.scratch import materialize, scratch_scope
from postloom.sources.tables import TableSet


class SubmissionStore(TableSet):
    """Tables for ``submissions``, invalid pulls (``quarantine``) and processed ``pulls``.

    All three are updated atomically, so a pull is recorded if and only if its rows are stored.
    """

    def __init__(self, store_dir: Location):
        super().__init__(
            store_dir,
            {
                "submissions": f"pull_id bigint, position int, {schemas.USER_POSTS}",
                "quarantine": "pull_id bigint, user_name string, reason string, record string",
                "pulls": "pull_id bigint",
            },
        )


@scratch_scope()
def load_user_pulls(pulls: DataFrame, store: SubmissionStore) -> DataFrame:
    """Append one row per listed post in each unprocessed pull, and return the appended rows."""
    new_pulls = exclude_existing_keys(pulls, store.read("pulls"), "pull_id")
    parsed = materialize(answers.deduplicate_pulls(answers.parse_pulls(new_pulls)))
    submissions = (
        parsed.select("*", F.posexplode("children").alias("position", "child"))
        .withColumn("post", listings.extract_post_fields(F.col("child")))
        .select(
            "*",
            "post.post_id",
            F.col("post.title").alias("descriptions"),
            "post.created_utc",
        )
    )
    rejects = answers.get_rejected_pulls(parsed, "user_name")
    batch = store.append(
        {"submissions": submissions, "quarantine": rejects, "pulls": parsed}
    )
    return store.read("submissions", [batch])
