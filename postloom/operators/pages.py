"""Join posts to the stored fetches of their linked articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions.html import first_image_link
from postloom.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    format_utc_timestamp,
)
from postloom.operators.execution import repartition_small_input
from postloom.operators.joins import MAX_BROADCAST_ROWS, join_lookup, forward_asof_join
from postloom.sources.scratch import materialize


def extract_page_images(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``image_url``. Call this first to avoid shuffling page HTML."""
    return (
        repartition_small_input(pages)
        .withColumn("image_url", first_image_link(F.col("html")))
        .drop("html")
    )


def get_latest_images(pages: DataFrame, posts: DataFrame | None = None) -> DataFrame:
    """Return ``(source_url, image_url)`` for articles whose latest successful fetch has an image.

    The result is materialized because many posts can share a URL, which skews the downstream join.
    If materialized ``posts`` are given and small enough to broadcast, unlinked pages are skipped.
    """
    pages = repartition_small_input(pages.filter("html IS NOT NULL"))
    if posts is not None and posts.count() <= MAX_BROADCAST_ROWS:
        url_hashes = F.broadcast(posts.select(F.xxhash64("source_url").alias("link")))
        pages = pages.join(url_hashes, F.xxhash64("url") == F.col("link"), "left_semi")
    return materialize(
        pages.withColumn("image_url", first_image_link(F.col("html")))
        .groupBy(F.col("url").alias("source_url"))
        .agg(F.expr("max_by(image_url, (fetched_at, fetch_id)) AS image_url"))
        .filter("image_url IS NOT NULL")
    )


def post_cards(posts: DataFrame, images: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``extra_cols`` and post display columns, with images from ``get_latest_images``."""
    return posts.join(images, "source_url", "left").select(
        *extra_cols,
        "id",
        "descriptions",
        format_utc_timestamp(F.col("created_utc")).alias("created_text"),
        "source_url",
        "post_url",
        "image_url",
    )


def match_earliest_fetches(
    posts: DataFrame, images: DataFrame, tolerance_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return ``(id, fetch_id, fetched_at, image_url)`` for each post's first fetch since creation.

    ``images`` comes from ``extract_page_images``. Posts with no fetch within
    ``tolerance_seconds`` are dropped.
    """
    queries = posts.selectExpr("id", "source_url AS key", "created_utc AS time")
    fetches = images.selectExpr(
        "url AS key", "fetched_at AS time", "(fetch_id, image_url) AS event"
    )
    delay_micros = F.unix_micros("event_time") - F.unix_micros("time")
    matches = forward_asof_join(queries, fetches).filter(
        delay_micros <= tolerance_seconds * MICROS_PER_SECOND
    )
    return join_lookup(queries, matches, ["key", "time"]).selectExpr(
        "id", "event.fetch_id", "event_time AS fetched_at", "event.image_url"
    )
