"""Test all operators against empty DataFrames, nulls, duplicate rows and column name collisions."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from postloom.llm.decontamination import drop_contaminated, find_leaks
from postloom.llm.html_extraction import extract_main_text
from postloom.llm.quality import assess_quality, keep_good_documents
from postloom.llm.queries import OWNED_BY_SOURCE, load_piece_model
from postloom.llm.secret_scan import redact_secrets, scan_secrets
from postloom.llm.segmentation import encode
from postloom.llm.sharding import assign_shards
from postloom.llm.simhash import drop_near_copies, group_near_copies
from postloom.llm.substring_dedup import remove_repeated_passages
from postloom.llm.suffix_dedup import remove_repeated_bytes
from postloom.llm.toxicity import Lexicon, score_toxicity
from postloom.streaming.replay import Feed, replay_feeds
from tests.llm.support import make_text
from tests.support import assert_same_rows, make_df, group_rows, collect_dicts

# The credential and the question are synthetic test data.
QUESTION = make_text(60, seed=1)
TEXT_SUFFIX = f"{QUESTION} dolt token=Zq81kLm0Xw"
ROWS = [
    (0, QUESTION, "a"),
    (1, None, None),
    (2, "", "a"),
    (None, make_text(70, seed=2), None),
    (None, None, None),
    (3, make_text(70, seed=3), "b"),
    (3, make_text(70, seed=3), "b"),
    (4, f"{make_text(200_000, seed=4)} {TEXT_SUFFIX}", "b"),
]
INTERNAL_NAMES = (
    "_result _document _row document row key start hash root bits tokens a.b".split()
)


def make_benchmark():
    return make_df([(None, QUESTION), (1, None)], "item_id long, text string")


# Each entry is (operator, output column, check that the longest text was processed in full).
OPERATORS = {
    "quality": (assess_quality, "n_words", lambda n: n == 200_062),
    "simhash": (
        group_near_copies,
        "component_id",
        lambda component_id: component_id == 4,
    ),
    "leaks": (lambda df: find_leaks(df, make_benchmark()), "contaminated", bool),
    "secrets": (partial(scan_secrets, ownership=OWNED_BY_SOURCE), "findings", bool),
    "pieces": (
        lambda df: encode(df, load_piece_model()),
        "ids",
        lambda ids: ids[200_062:],
    ),
    "shards": (partial(assign_shards, max_bytes=600), "shard_rows", lambda n: n == 1),
    "passages": (remove_repeated_passages, "n_removed", lambda n: n == 60),
    "bytes": (remove_repeated_bytes, "n_removed", lambda n: n == len(QUESTION)),
    "toxicity": (
        partial(score_toxicity, lexicon=Lexicon({"dolt": 1.0})),
        "matches",
        bool,
    ),
    "html": (extract_main_text, "n_chars", lambda n: n == len(ROWS[-1][1])),
}
FILTERS = {
    "quality": (keep_good_documents, [None, 0, 3, 3, 4]),
    "simhash": (drop_near_copies, [None, 0, 1, 3, 4]),
    "leaks": (
        lambda df: drop_contaminated(df, make_benchmark()),
        [None, None, 1, 2, 3, 3],
    ),
    "secrets": (
        partial(redact_secrets, ownership=OWNED_BY_SOURCE),
        [None, None, 0, 1, 2, 3, 3, 4],
    ),
}


def table(rows, *extra_columns: str):
    df = make_df(rows, "doc_id long, text string, source string").withColumn(
        "html", F.col("text")
    )
    return df.withColumns(
        dict.fromkeys([*INTERNAL_NAMES, *extra_columns], F.lit("mine"))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_result_per_input_row(name):
    operator, column, is_expected = OPERATORS[name]
    result_df = operator(table(ROWS, column.upper()))
    assert column.upper() not in result_df.columns
    rows = collect_dicts(result_df)
    assert len(rows) == len(ROWS)
    assert all(row[col_name] == "mine" for row in rows for col_name in INTERNAL_NAMES)
    by_id = group_rows(rows, "doc_id")
    assert by_id[1][0][column] == by_id[2][0][column] or name == "shards"
    assert by_id[3][0][column] == by_id[3][1][column]
    assert is_expected(by_id[4][0][column])


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(name):
    operator, column, _ = OPERATORS[name]
    result_df = operator(table([]))
    assert column in result_df.columns and not result_df.collect()


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_input_columns(name):
    operator, expected_ids = FILTERS[name]
    input_df = table(ROWS, "kept", "is_first", "leaks", "findings")
    rows = collect_dicts(operator(input_df))
    assert (
        sorted((row["doc_id"] for row in rows), key=lambda n: -1 if n is None else n)
        == expected_ids
    )
    assert all(list(row) == input_df.columns for row in rows)
    assert all(
        row[col_name] == "mine" for row in rows for col_name in input_df.columns[4:]
    )


@pytest.mark.parametrize("name", ["quality", "pieces", "toxicity", "html"])
def test_stateless_operators_match_in_batch_and_streaming(name, folder):
    operator = OPERATORS[name][0]
    input_df = table(ROWS[:-1]).select("doc_id", "text", "html")
    feed = Feed.in_any_order(input_df)
    path = (folder / "results").path
    writer = operator(feed.stream).writeStream.format("parquet").option("path", path)
    replay_feeds(
        writer.option("checkpointLocation", (folder / "checkpoint").path), feed
    )
    assert_same_rows(
        input_df.sparkSession.read.parquet(path), operator(input_df).toArrow()
    )
