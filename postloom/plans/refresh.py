"""Scheduled refresh: ingest new data, retrain the models and replace the serving tables."""

import zlib

from pyspark.sql import DataFrame

from postloom.concurrency import run_concurrently
from postloom.operators.cleaning import TextCleaner
from postloom.plans.ingest_corpus import CorpusStore, load_corpus_files
from postloom.plans.ingest_posts import PostStore, load_new_posts
from postloom.plans.ingest_submissions import SubmissionStore
from postloom.plans.recommendation import ModelSet, recommend, get_serving_tables
from postloom.sources.dataset import Dataset
from postloom.sources.files import Location
from postloom.sources.scratch import scratch_scope


def get_corpus_store(home: Location) -> CorpusStore:
    """Return the store of labelled texts under ``home``."""
    return CorpusStore(home / "corpus")


def get_post_store(home: Location) -> PostStore:
    """Return the store of posts and watermarks under ``home``."""
    return PostStore.at(home / "forum")


def get_submission_store(home: Location) -> SubmissionStore:
    """Return the store of ingested user submission pages under ``home``."""
    return SubmissionStore(home / "submissions")


def read_all_user_posts(data: Dataset, home: Location) -> DataFrame:
    """Union the dataset's submissions with those ingested from raw pages."""
    ingested_df = get_submission_store(home).read("submissions")
    return data.user_posts.union(ingested_df.select(data.user_posts.columns))


@scratch_scope()
def refresh(
    data: Dataset, corpus_files: Location, home: Location, run: str
) -> DataFrame:
    """Run the refresh identified by ``run`` (e.g. a date) and return the served recommendations.

    ``home`` holds the stores, one folder per run, and the serving tables. The first run bootstraps
    the stores from the dataset. Rerunning with the same run ID resumes after the last completed
    step. Readers see the previous run's results until the final step. The run ID seeds the
    sampling, so each run recommends different posts while a resumed run keeps the same sample.
    """
    serving_tables = get_serving_tables(home / "served")
    if not serving_tables.has(run):
        corpus_store = get_corpus_store(home)
        post_store = get_post_store(home)
        run_folder = home / "runs" / run

        def ingest(marker_folder: Location) -> None:
            _, report = run_concurrently(
                lambda: load_corpus_files(
                    corpus_files, corpus_store.start_from(data.labelled_texts)
                ),
                lambda: load_new_posts(
                    data.listing_pulls,
                    data.boards,
                    post_store.start_from(data.posts, data.ingest_marks),
                ),
            )
            (marker_folder / "report.json").write_json({"n_posts": report.n_stored})

        # Ingest only once per run: loading more data after training would leave the models stale.
        if not (run_folder / "loaded").exists():
            (run_folder / "loaded").publish(ingest)
        models = ModelSet(
            corpus_store.read("texts"),
            post_store.posts.read(),
            TextCleaner(data),
            run_folder,
        )
        user_posts_df = read_all_user_posts(data, home)
        seed = zlib.crc32(run.encode())
        serving_tables.replace(
            recommend(user_posts_df, data.linked_pages, models, seed), label=run
        )
    return serving_tables.read("recommendations")
