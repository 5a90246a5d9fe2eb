"""Test that each query with a SQL definition returns the same rows as that SQL."""

from pathlib import Path

import pytest

from postloom.queries import sql
from postloom.queries.catalog import QUERIES
from tests.awkward_data import write_empty_tables
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {file.stem for file in Path(sql.__file__).parent.glob("*.sql")}
)


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("empty")
    write_empty_tables(path)
    return str(path)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(data, name):
    expected = run_sql(sql.build_statement(name), data.folder)
    assert expected.num_rows > 0
    assert_same_rows(data.result(name), expected)


@pytest.mark.parametrize(
    "name",
    [
        "baseline_topic_coherence",
        "compact_post_store",
        "min_doc_freq_coverage",
        "newest_unseen_posts_per_user",
        "stream_board_marks",
        "update_document_frequency",
    ],
)
def test_query_matches_sql_definition_on_empty_tables(spark, empty_tables, name):
    assert_same_rows(
        QUERIES[name](spark, empty_tables),
        run_sql(sql.build_statement(name), empty_tables),
    )


@pytest.mark.parametrize("name", ["refresh_recommendations", "tune_topic_counts"])
def test_training_on_empty_tables_returns_no_rows(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).isEmpty()
