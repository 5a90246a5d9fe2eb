"""Match a stream of posts with a stream of fetches of their linked articles.

A stream-stream join would pair every post of a popular URL with every fetch of it in a single
task. Instead, both streams are projected to a few columns and appended to a table partitioned by
day, and each micro-batch recomputes the matches for the affected URLs and days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postloom.functions.times import to_utc_date
from postloom.operators.pages import match_earliest_fetches, extract_page_images
from postloom.sources.files import Location
from postloom.sources.scratch import materialize
from postloom.sources.tables import UpsertTable, Table
from postloom.streaming.sinks import foreach_batch


class PageMatches:
    """Maintains ``matches``, a table of each post's earliest fetch within a day of its creation."""

    def __init__(self, folder: Location):
        self._arrivals = Table(
            folder / "arrivals",
            "url string, day date, time timestamp, id bigint, fetch_id bigint, image_url string",
            partition_by=F.unix_date("day"),
        )
        self.matches = UpsertTable(
            folder / "matches",
            "id bigint, fetch_id bigint, fetched_at timestamp, image_url string",
            ["id"],
        )

    def follow(
        self, posts: DataFrame, pages: DataFrame, checkpoint: Location
    ) -> DataStreamWriter:
        """Return a writer that updates ``matches``. Either stream may arrive arbitrarily late."""
        post_events = posts.selectExpr("source_url AS url", "created_utc AS time", "id")
        images = extract_page_images(pages.filter("html IS NOT NULL"))
        fetch_events = images.withColumnRenamed("fetched_at", "time")
        events = (
            post_events.unionByName(fetch_events, allowMissingColumns=True)
            .filter("url IS NOT NULL AND time IS NOT NULL")
            .withColumn("day", to_utc_date(F.col("time")))
        )
        return foreach_batch(events, checkpoint, self._match)

    def _match(self, batch_df: DataFrame, batch_label: str) -> None:
        new_events = self._arrivals.read([self._arrivals.append(batch_df, batch_label)])
        # A new event can affect posts from the same day and the previous day, which in turn can
        # match fetches up to the following day.
        affected_keys = materialize(
            new_events.selectExpr(
                "url", "day AS arrival_day", "explode(array(-1, 0, 1)) AS shift"
            )
            .groupBy("url", F.expr("date_add(arrival_day, shift) AS day"))
            .agg(F.expr("bool_or(shift < 1) AS posts_affected"))
        )
        candidates = self._arrivals.read_near(affected_keys).join(
            affected_keys, ["url", "day"]
        )
        posts = candidates.filter("id IS NOT NULL AND posts_affected").selectExpr(
            "id", "url AS source_url", "time AS created_utc"
        )
        images = candidates.filter("fetch_id IS NOT NULL").withColumnRenamed(
            "time", "fetched_at"
        )
        self.matches.upsert(match_earliest_fetches(posts, images), batch_label)
