"""Queries that ingest into the corpus and post stores and audit the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.concurrency import run_concurrently
from postloom.operators import answers, corpus, listings, marks, profiles, stores
from postloom.plans import ingest_posts, restart_drill, store_upkeep
from postloom.plans.database_loads import DatabaseStores
from postloom.plans.ingest_corpus import CorpusStore, load_corpus_files
from postloom.plans.ingest_posts import PostStore
from postloom.plans.ingest_submissions import SubmissionStore, load_user_pulls
from postloom.sources import schemas
from postloom.sources.database import DatabaseTable, embedded_database
from postloom.sources.dataset import Dataset
from postloom.sources.files import Location
from postloom.sources.line_files import write_line_files
from postloom.sources.scratch import materialize, create_scratch_folder
from postloom.sources.tables import Table, write_table


def ingest_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending CSV files and return all labelled texts; ``is_new`` flags added rows."""
    data = Dataset(spark, data_dir)
    scratch_folder = create_scratch_folder(spark)
    store = CorpusStore(scratch_folder / "store")
    run_concurrently(
        lambda: write_line_files(data.corpus_lines, scratch_folder / "files"),
        lambda: store.start_from(data.labelled_texts),
    )
    load_corpus_files(scratch_folder / "files", store)
    return store.read("texts").selectExpr(
        "tag_id", "category", "descriptions", "file_name IS NOT NULL AS is_new"
    )


def ingest_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending listings and return the posts appended to the store."""
    return newly_loaded_posts(
        Dataset(spark, data_dir), create_scratch_folder(spark)
    ).drop("id")


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and the latest watermark per category after recovering from two crashes."""
    data = Dataset(spark, data_dir)
    scratch_folder = create_scratch_folder(spark)
    store = PostStore.at(scratch_folder).start_from(data.posts, data.ingest_marks)
    restart_drill.load_with_simulated_crashes(
        data.listing_pulls, data.boards, scratch_folder
    )

    initial_batch, *incremental_batches = store.posts.batches()
    appended_df = store.posts.read(incremental_batches).withColumn("added", F.lit(True))
    counts_df = (
        store.posts.read([initial_batch])
        .unionByName(appended_df, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("post_id").alias("n_post_ids"),
            F.count("added").alias("n_added"),
        )
    )
    watermarks_df = (
        store.marks.read()
        .join(data.boards, "board")
        .groupBy(F.col("category").alias("board_category"))
        .agg(F.max("last_time").alias("newest_mark"))
    )
    return counts_df.join(
        watermarks_df, F.expr("category = board_category"), "left"
    ).drop("board_category")


def explode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid listings into one row per post and quarantine invalid pulls."""
    parsed_df = materialize(
        answers.deduplicate_pulls(_load_parsed_pulls(Dataset(spark, data_dir)))
    )
    write_table(
        answers.get_rejected_pulls(parsed_df, "board"),
        create_scratch_folder(spark) / "quarantine",
    )
    return listings.explode_listed_posts(parsed_df).select(
        "pull_id",
        "position",
        "board",
        "post_id",
        "title",
        "selftext",
        "created_utc",
        "url",
    )


def explode_user_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid user submission pages into one row per post and quarantine invalid pulls."""
    store = SubmissionStore(create_scratch_folder(spark) / "submissions")
    return load_user_pulls(Dataset(spark, data_dir).user_pulls, store)


def advance_ingest_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append watermarks for pending listings to the history; return old and new ones per board."""
    data = Dataset(spark, data_dir)
    history_table = Table(create_scratch_folder(spark) / "marks", schemas.INGEST_MARKS)
    boards, _ = run_concurrently(
        lambda: _load_boards_with_watermarks(data),
        lambda: history_table.append(data.ingest_marks),
    )
    accepted_df = listings.prepare_ingest_batch(
        data.listing_pulls, boards, marks.is_after_mark()
    ).posts
    watermarks_df = materialize(marks.advance_marks(boards, accepted_df))
    ingest_posts.save_marks(watermarks_df, history_table)
    return watermarks_df


def replay_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the pulls in order as separate loads and return one row per pull."""
    data = Dataset(spark, data_dir)
    return marks.replay_runs(
        _load_parsed_pulls(data), _load_boards_with_watermarks(data)
    )


def posts_missed_by_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that ingesting one pull at a time would miss, with the reason."""
    data = Dataset(spark, data_dir)
    return marks.missed_posts(
        _load_parsed_pulls(data), _load_boards_with_watermarks(data)
    )


def ingest_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed posts that a load appends or skips, by board and reason."""
    data = Dataset(spark, data_dir)
    return marks.outcome_counts(
        _load_parsed_pulls(data), _load_boards_with_watermarks(data), data.posts
    )


def listing_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pulls that failed or ran too late to capture every post, per board."""
    return marks.coverage_gaps(_load_parsed_pulls(Dataset(spark, data_dir)))


def rejected_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records each load would reject, by board or file and reason, to detect broken feeds."""
    data = Dataset(spark, data_dir)
    ingest_batch, lines_df = run_concurrently(
        lambda: listings.prepare_ingest_batch(
            data.listing_pulls,
            _load_boards_with_watermarks(data),
            marks.is_after_mark(),
        ),
        lambda: corpus.parse_lines(data.corpus_lines, "line_no"),
    )
    return (
        ingest_batch.rejects.selectExpr(
            "'listings' AS feed", "board AS origin", "reason"
        )
        .union(
            corpus.bad_records(lines_df).selectExpr("'corpus'", "file_name", "reason")
        )
        .groupBy("feed", "origin", "reason")
        .agg(F.count("*").alias("n"))
    )


def merge_listed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest listed version of each link post and return the compacted store."""
    data = Dataset(spark, data_dir)
    scratch_folder = create_scratch_folder(spark)
    target = Table(scratch_folder / "posts", schemas.POST_CONTENT)
    target.replace(stores.deduplicate_posts(data.posts))
    quarantine = ingest_posts.quarantine_table(scratch_folder / "quarantine")
    return store_upkeep.merge_listed_posts(
        data.listing_pulls, data.boards, target, quarantine
    )


def compact_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact posts into category partitions; return each post's first record and copy count."""
    folder = create_scratch_folder(spark) / "compacted"
    store_upkeep.compact_posts(Dataset(spark, data_dir).posts, folder)
    return store_upkeep.read_compacted(folder).selectExpr(
        "post_id", "* EXCEPT (post_id)"
    )


def latest_user_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user and submitted post."""
    submissions_df = profiles.get_latest_submissions(
        Dataset(spark, data_dir).user_posts
    )
    return write_table(submissions_df, create_scratch_folder(spark) / "submissions")


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all posts to an embedded database and read back the Business posts."""
    with embedded_database(spark) as connection:
        table = DatabaseTable(spark, connection, "posts", schemas.POSTS, key="id")
        store_upkeep.copy_to_database(Dataset(spark, data_dir).posts, table)
        return materialize(table.read(category="Business"))


def append_loads_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the corpus and post loads twice on an embedded database and return the appended rows."""
    data = Dataset(spark, data_dir)
    scratch_folder = create_scratch_folder(spark)
    write_line_files(data.corpus_lines, scratch_folder / "files")
    with embedded_database(spark) as connection:
        database = DatabaseStores(connection, scratch_folder / "home")
        database.start_from(data.labelled_texts, data.posts, data.ingest_marks)
        initial_max_keys = {
            table: table.highest_key() for table in (database.texts, database.posts)
        }
        for _ in range(2):
            run_concurrently(
                lambda: database.load_texts(scratch_folder / "files"),
                lambda: database.load_posts(data.listing_pulls, data.boards),
            )
        texts_df, posts_df = (
            table.read()
            .filter(F.col(table.key) > max_key)
            .withColumns(
                {"store": F.lit(table.name), "n": F.lit(table.count()).cast("bigint")}
            )
            for table, max_key in initial_max_keys.items()
        )
        appended_df = texts_df.unionByName(posts_df, allowMissingColumns=True)
        content_cols = (
            "category",
            "descriptions",
            "post_id",
            "created_utc",
            "source_url",
            "post_url",
        )
        return materialize(
            appended_df.selectExpr("store", *content_cols, "n AS store_rows")
        )


def newly_loaded_posts(data: Dataset, folder: Location) -> DataFrame:
    """Load the pending listings into a copy of the store in ``folder``; return the new posts."""
    store = PostStore.at(folder).start_from(data.posts, data.ingest_marks)
    return ingest_posts.load_new_posts(data.listing_pulls, data.boards, store).appended


def _load_parsed_pulls(data: Dataset) -> DataFrame:
    return answers.parse_pulls(data.listing_pulls)


def _load_boards_with_watermarks(data: Dataset) -> DataFrame:
    return marks.boards_with_marks(data.boards, data.ingest_marks)
