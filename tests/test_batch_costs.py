"""Test that micro-batches read only affected partitions and recent writes as history grows."""

import json
import re

import pytest
from pyspark.sql import functions as F
from postloom.sources import schemas
from postloom.sources.tables import UpsertTable, Table
from postloom.streaming import activity
from postloom.streaming.page_matches import PageMatches
from postloom.streaming.replay import Feed, catch_up
from tests.support import assert_same_rows, timestamp_at, make_df, collect_tuples

SECONDS_PER_DAY = 86_400


@pytest.fixture
def partitions_read(monkeypatch) -> list[set[str]]:
    """Record which partitions of compacted batches each ``read_near`` call reads."""
    calls, original_read_near = [], Table.read_near

    def read_near_spy(table, rows):
        result_df = original_read_near(table, rows)
        compacted_files = [file for file in result_df.inputFiles() if "-merge" in file]
        calls.append(
            {re.search(r"partition=(\d+)", file)[1] for file in compacted_files}
        )
        return result_df

    monkeypatch.setattr(Table, "batches_per_merge", 3)
    monkeypatch.setattr(Table, "read_near", read_near_spy)
    return calls


def test_compaction_limits_active_batches_and_rarely_rewrites_old_rows(
    folder, partitions_read
):
    table = Table(folder, "day int, n int", partition_by=F.col("day"))
    batch_counts = []
    for n in range(10):
        table.append(make_df([(n // 2, n)], table.schema), label=str(n))
        batch_counts.append(len(table.batches()))
    table.append(make_df([(0, 99)], table.schema), label="0")

    assert batch_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(table.read(), [(n // 2, n) for n in range(10)])
    assert_same_rows(
        table.read_near(make_df([(1,)], "day int")), [(1, 2), (1, 3), (4, 9)]
    )
    assert partitions_read == [{"1"}]


def test_upsert_table_lookup_returns_latest_row_and_prunes_partitions(
    folder, partitions_read
):
    table = UpsertTable(
        folder, "key int, value int", ["key"], partition_by=F.col("key")
    )
    for value in range(4):
        table.upsert(make_df([(value % 2, value), (None, -value)], table.schema))
    filtered_df = table.current(only=make_df([(0,)], "key int"))
    assert collect_tuples(filtered_df) == [(0, 2)]
    assert not any("partition=1" in file for file in filtered_df.inputFiles())
    assert_same_rows(table.current(), [(0, 2), (1, 3), (None, -3)])


def test_late_fetch_reads_only_affected_date_partitions(folder, partitions_read):
    posts = [
        (n, None, None, timestamp_at(10 * n * SECONDS_PER_DAY), f"link {n}", None, None)
        for n in range(4)
    ]
    fetches = [
        (1, "link 0", timestamp_at(60), ""),
        (2, "link 3", timestamp_at(30 * SECONDS_PER_DAY + 60), ""),
    ]
    post_feed = Feed.of_rows(make_df(posts, schemas.POSTS), F.col("id"))
    page_feed = Feed.of_rows(make_df(fetches, schemas.LINKED_PAGES), F.lit(3))
    matcher = PageMatches(folder / "pages")
    writer = matcher.follow(post_feed.stream, page_feed.stream, folder / "checkpoint")
    for batch_number in range(4):
        for feed in (post_feed, page_feed):
            feed.deliver(batch_number)
        catch_up(writer)

    assert_same_rows(
        matcher.matches.current().select("id", "fetch_id"), [(0, 1), (3, 2)]
    )
    assert partitions_read[-1] == {
        str(int(timestamp_at(0).timestamp()) // SECONDS_PER_DAY)
    }


def test_state_store_uses_requested_partition_count(awkward, folder):
    feed = Feed.in_any_order(awkward.posts)
    counts = activity.get_hourly_counts_table(folder / "counts")
    feed.deliver(0)
    catch_up(
        activity.count_posts_hourly(feed.stream, counts, folder / "saved"),
        state_partitions=3,
    )
    assert [n for n in (folder / "saved" / "state" / "0").names() if n.isdigit()] == [
        "0",
        "1",
        "2",
    ]
