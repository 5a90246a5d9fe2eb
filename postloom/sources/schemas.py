"""Explicit schemas for the input tables. Schema inference is never used."""

CORPUS_LINES = "file_name string, line_no bigint, line string"
LABELLED_TEXTS = "tag_id bigint, category string, descriptions string"
BOARDS = "board string, category string, url_prefix string"
LISTING_PULLS = (
    "pull_id bigint, board string, fetched_at timestamp, status_code int, body string"
)
INGEST_MARKS = "board string, last_time timestamp"
POST_CONTENT = (
    "post_id string, descriptions string, created_utc timestamp, source_url string, "
    "post_url string, category string"
)
POSTS = f"id bigint, {POST_CONTENT}"
USER_POSTS = (
    "user_name string, post_id string, descriptions string, created_utc timestamp, "
    "fetched_at timestamp"
)
USER_PULLS = "pull_id bigint, user_name string, fetched_at timestamp, status_code int, body string"
LINKED_PAGES = "fetch_id bigint, url string, fetched_at timestamp, html string"
EMBEDDINGS = "vec_id bigint, embedding array<float>"

ABBREVIATION_LINES = "line_no bigint, line string"
SYMBOL_NAMES = "entry_no bigint, kind string, symbol string, name string"
VERB_FORMS = "form string, lemma string"
STOP_WORDS = "word string"

# Maximum lengths of the stores' text columns, in code points.
LABELLED_TEXT_WIDTHS = {"category": 10, "descriptions": 1000}
POST_WIDTHS = {
    "post_id": 10,
    "descriptions": 1000,
    "source_url": 1000,
    "post_url": 100,
    "category": 20,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema. Struct and map columns are not supported."""
    return [column.split()[0] for column in schema.split(",")]
