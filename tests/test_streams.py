"""Test crash recovery and redelivery. Stream results are compared with SQL in test_sql_definitions."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postloom.operators.cleaning import TextCleaner
from postloom.plans.classification import classify_posts
from postloom.queries import streams
from postloom.sources.tables import _BatchStore
from postloom.streaming import ingest, replay
from postloom.streaming.replay import Feed, replay_feeds
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name",
    [
        "stream_ingest_posts",
        "stream_ingest_corpus_files",
        "stream_board_marks",
        "stream_hourly_post_counts",
        "stream_daily_top_terms",
        "stream_user_categories",
        "stream_match_pages_to_posts",
        "stream_classify_user_posts",
        "stream_recommendation_requests",
    ],
)
def test_stream_recovers_from_crash_after_write(spark, awkward, name, monkeypatch):
    expected = awkward.result(name)
    original_add = _BatchStore._add
    original_catch_up = replay.catch_up
    write_counts, crashes = Counter(), []

    def crash_after_second_write_per_table(table, *args):
        batch = original_add(table, *args)
        write_counts[table.folder.path] += 1
        if write_counts[table.folder.path] == 2:
            raise InterruptedError
        return batch

    def catch_up_with_retry(*args):
        try:
            original_catch_up(*args)
        except StreamingQueryException as exc:
            assert "InterruptedError" in str(exc)
            crashes.append(exc)
            catch_up_with_retry(*args)

    monkeypatch.setattr(_BatchStore, "_add", crash_after_second_write_per_table)
    monkeypatch.setattr(replay, "catch_up", catch_up_with_retry)
    assert_same_rows(getattr(streams, name)(spark, awkward.folder), expected)
    assert crashes


def test_pull_redelivered_in_later_batch_is_counted_once(awkward, folder):
    pulls_df = awkward.listing_pulls
    batch_index = (F.col("pull_id") > 400_000).cast("int")
    duplicated_df = pulls_df.withColumn("turn", batch_index).union(
        pulls_df.withColumn("turn", batch_index + 1)
    )
    feed = Feed.of_rows(duplicated_df, F.col("turn"))
    progress = ingest.get_board_progress_table(folder / "progress")
    writer = ingest.track_watermarks(
        feed.stream,
        awkward.boards,
        awkward.ingest_marks,
        progress,
        folder / "checkpoint",
    )
    replay_feeds(writer, feed)
    assert_same_rows(
        progress.current().drop("last_pull_id"), awkward.result("stream_board_marks")
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_top_terms",
        "stream_classify_user_posts",
        "stream_recommendation_requests",
    ],
)
def test_results_are_unchanged_when_dictionaries_exceed_inline_limit(
    spark, awkward, name, monkeypatch
):
    inlined_result = awkward.result(name)
    monkeypatch.setattr(TextCleaner.__init__, "__defaults__", (2,))
    assert_same_rows(getattr(streams, name)(spark, awkward.folder), inlined_result)
