"""Tests for ingestion, reloads and restarts. The malformed records are synthetic test data."""

import json

import pytest
from pyspark.sql import functions as F

from postloom.operators import answers, listings
from postloom.plans.document_frequency import DocumentFrequencies
from postloom.plans.ingest_submissions import SubmissionStore, load_user_pulls
from postloom.sources import schemas
from postloom.sources.tables import Table
from tests.support import assert_same_rows, timestamp_at, executed_plan, make_df


def test_corpus_load_preserves_existing_rows_and_appends_valid_records(data):
    stored_rows = data.query("ingest_labelled_corpus")
    old_rows = [row for row in stored_rows if not row.pop("is_new")]
    new_rows = [
        row
        for row in stored_rows
        if row["tag_id"] > max(old_row["tag_id"] for old_row in old_rows)
    ]
    valid_records = [
        record for record in data.sql("corpus_records") if record["status"] == "good"
    ]

    def get_sorted_texts(rows):
        return sorted(repr((row["category"], row["descriptions"])) for row in rows)

    assert sorted(map(repr, old_rows)) == sorted(
        map(repr, data.table("labelled_texts"))
    )
    assert get_sorted_texts(new_rows) == get_sorted_texts(valid_records)
    assert (
        len({row["tag_id"] for row in stored_rows})
        == len(stored_rows)
        == len(old_rows) + len(new_rows)
    )


def test_invalid_pulls_are_rejected_with_reason():
    valid_body = '{"data": {"children": [{"data": {"id": "a"}}]}}'
    cases = [
        (200, valid_body, None),
        (None, None, "no_answer"),
        (504, valid_body, "bad_status"),
        (200, None, "no_body"),
        (200, valid_body[:-1], "malformed_body"),
        (200, valid_body + " trailing", "malformed_body"),
        (200, valid_body + ',"x":1', "malformed_body"),
        (200, valid_body + ',"ended":true} junk', "malformed_body"),
        (200, 'null,"body":' + valid_body, "malformed_body"),
        (200, f"{valid_body},{valid_body}", "malformed_body"),
        (200, f'1],"parts":[1,{valid_body}', "malformed_body"),
        (200, valid_body + ',{"seal":""}]}', "malformed_body"),
        (200, "", "malformed_body"),
        (200, '{"data": {}}', "no_children"),
        (200, f"[{valid_body}]", "no_children"),
        (200, "null", "no_children"),
    ]
    pulls = [
        (n, "b", timestamp_at(0), status, body)
        for n, (status, body, _) in enumerate(cases)
    ]
    batch = listings.prepare_ingest_batch(
        make_df(pulls * 2, schemas.LISTING_PULLS), make_df([], schemas.BOARDS)
    )
    assert_same_rows(
        batch.rejects,
        [
            (n, None, "b", reason, body)
            for n, (_, body, reason) in enumerate(cases)
            if reason
        ],
    )


def test_user_pull_load_is_idempotent_and_does_not_parse_strings_as_posts(folder):
    post = {
        "data": {
            "id": "a",
            "title": "é\n",
            "created_utc": timestamp_at(1.5).timestamp(),
        }
    }
    body = json.dumps({"data": {"children": [post, json.dumps(post), None]}})
    pulls = make_df(
        [(1, "u", timestamp_at(9), 200, body), (2, "u", timestamp_at(9), 200, "{")] * 2,
        schemas.USER_PULLS,
    )
    store = SubmissionStore(folder)

    null_post_rows = [
        (1, position, "u", None, None, None, timestamp_at(9)) for position in (1, 2)
    ]
    valid_row = 1, 0, "u", "a", "é\n", timestamp_at(1), timestamp_at(9)
    assert_same_rows(load_user_pulls(pulls, store), [valid_row, *null_post_rows])
    assert load_user_pulls(pulls, store).isEmpty()
    assert_same_rows(store.read("quarantine"), [(2, "u", "malformed_body", "{")])


def test_link_post_filters_do_not_reparse_listing_json(awkward):
    plan = executed_plan(
        listings.extract_link_posts(
            answers.parse_pulls(awkward.listing_pulls), awkward.boards
        )
    )
    assert not any(
        "from_json" in line for line in plan.splitlines() if " Filter " in line
    )


def test_document_frequencies_count_each_file_once(awkward, folder):
    doc_freqs = DocumentFrequencies(folder)
    doc_freqs.start_from(make_df([(["a", "a"],), ([],)], "terms array<string>"))
    files = [("one", "a b"), ("two", "b")]
    for batch in (files[:1], files, files):
        doc_freqs.add_files(
            make_df(batch, "file_name string, descriptions string"), awkward.cleaner()
        )

    weights = doc_freqs.weights(min_doc_freq=2).select("term", "doc_freq", F.exp("idf"))
    assert_same_rows(weights, [("a", 2, 5 / 3), ("b", 2, 5 / 3)])
