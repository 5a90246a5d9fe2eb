"""Parse forum API responses that list a board's newest posts.

Each response is a *pull*, and each post listed in it is an *observation*. Successive pulls
overlap, so a post is usually observed several times.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.times import from_epoch_seconds
from postloom.operators.answers import parse_pulls
from postloom.operators.ranking import first_per_key
from postloom.operators.validation import exceeds_max_length
from postloom.sources.schemas import POST_WIDTHS
from postloom.sources.scratch import materialize

# Maximum number of posts the forum returns per response.
LISTING_LIMIT = 100

REJECTS_SCHEMA = (
    "pull_id bigint, position int, board string, reason string, record string"
)


def extract_post_fields(child: Column) -> Column:
    """Convert one element of ``children`` to a struct with normalized field names and types."""
    post = child["data"]
    return F.struct(
        post["id"].alias("post_id"),
        post["title"].alias("title"),
        post["selftext"].alias("selftext"),
        from_epoch_seconds(post["created_utc"]).alias("created_utc"),
        post["url"].alias("url"),
    )


def explode_listed_posts(parsed_pulls: DataFrame) -> DataFrame:
    """Return one row per listed post, with its pull metadata and ``position`` in the pull."""
    return (
        _explode_children(parsed_pulls)
        .filter("position IS NOT NULL")
        .drop("problem", "body")
    )


def is_link_post(post_id: Column, selftext: Column, created_utc: Column) -> Column:
    """Check that a post has an ID and a creation time and is link-only (empty ``selftext``)."""
    return post_id.isNotNull() & created_utc.isNotNull() & selftext.eqNullSafe("")


def to_post_schema(observations: DataFrame) -> DataFrame:
    """Map observations joined with their board to the post schema and add a ``too_wide`` flag."""
    return (
        observations.withColumnsRenamed({"title": "descriptions", "url": "source_url"})
        .withColumn("post_url", F.concat("url_prefix", "post_id"))
        .withColumn("too_wide", exceeds_max_length(POST_WIDTHS))
    )


def extract_link_posts(parsed_pulls: DataFrame, boards: DataFrame) -> DataFrame:
    """Return link post observations for the tracked boards, mapped by ``to_post_schema``."""
    return to_post_schema(
        explode_listed_posts(parsed_pulls).filter(_is_link_row()).join(boards, "board")
    )


class IngestBatch(NamedTuple):
    """A batch's link posts, as from ``extract_link_posts``, and rejected rows to quarantine."""

    posts: DataFrame
    rejects: DataFrame


def prepare_ingest_batch(
    pulls: DataFrame, boards: DataFrame, post_filter: Column | bool = True
) -> IngestBatch:
    """Parse ``pulls`` once, materializing only invalid pulls and link posts matching the filter.

    Rejects are the invalid pulls and the posts that exceed the store's column length limits.
    """
    observations = _explode_children(parse_pulls(pulls)).join(boards, "board", "left")
    is_selected = F.col("url_prefix").isNotNull() & _is_link_row() & post_filter
    staged = materialize(
        to_post_schema(observations.filter(is_selected | F.col("problem").isNotNull()))
    )
    record = F.when(
        F.col("problem").isNull(), F.to_json(F.struct(*POST_WIDTHS, "created_utc"))
    )
    rejects = staged.filter("problem IS NOT NULL OR too_wide").select(
        "pull_id",
        "position",
        "board",
        F.expr("coalesce(problem, 'too_wide') AS reason"),
        record.otherwise(F.col("body")).alias("record"),
    )
    posts = staged.filter("problem IS NULL").drop("problem", "body")
    return IngestBatch(posts, rejects.dropDuplicates(["pull_id", "position"]))


def get_earliest_observations(observations: DataFrame) -> DataFrame:
    """Return the earliest observation of each post."""
    return first_per_key(observations, ["post_id"], ["pull_id", "position"])


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation of each post."""
    return first_per_key(
        observations, ["post_id"], [F.desc("pull_id"), F.desc("position")]
    )


def _explode_children(parsed_pulls: DataFrame) -> DataFrame:
    """Return one row per listed post, or one row with a null ``position`` for an empty pull."""
    return (
        parsed_pulls.select(
            "*", F.posexplode_outer("children").alias("position", "child")
        )
        .withColumn("post", extract_post_fields(F.col("child")))
        .select(
            "pull_id", "board", "fetched_at", "problem", "body", "position", "post.*"
        )
    )


def _is_link_row() -> Column:
    return is_link_post(F.col("post_id"), F.col("selftext"), F.col("created_utc"))
