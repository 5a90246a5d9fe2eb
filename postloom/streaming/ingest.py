"""Stream posts and labelled files into their stores, and track each board's watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postloom.operators import answers, listings, marks
from postloom.plans.ingest_corpus import CorpusStore, load_lines
from postloom.plans.ingest_posts import PostStore, store_posts
from postloom.sources.files import Location
from postloom.sources.scratch import materialize
from postloom.sources.tables import UpsertTable
from postloom.streaming.sinks import foreach_batch


def ingest_posts(
    pulls: DataFrame, boards: DataFrame, store: PostStore, checkpoint: Location
) -> DataStreamWriter:
    """Ingest each link post exactly once. Pulls must arrive in id order.

    Progress is tracked by the checkpoint instead of board watermarks, so late posts are kept. The
    store handles deduplication, which unlike a watermark works however far apart duplicates arrive.
    """

    def load_batch(batch_df: DataFrame, _batch_label: str) -> None:
        store_posts(listings.prepare_ingest_batch(batch_df, boards), store)

    return foreach_batch(pulls, checkpoint, load_batch)


def ingest_corpus_files(
    lines: DataFrame, store: CorpusStore, checkpoint: Location
) -> DataStreamWriter:
    """Load each labelled CSV file once. ``lines`` is a streaming ``read_lines`` of whole files."""
    return foreach_batch(
        lines, checkpoint, lambda df, _batch_label: load_lines(df, store)
    )


def get_board_progress_table(folder: Location) -> UpsertTable:
    schema = "board string, n_runs bigint, n_accepted bigint, mark timestamp, last_pull_id bigint"
    return UpsertTable(folder, schema, ["board"])


def track_watermarks(
    pulls: DataFrame,
    boards: DataFrame,
    watermark_history: DataFrame,
    progress_table: UpsertTable,
    checkpoint: Location,
) -> DataStreamWriter:
    """Incrementally update each board's watermark and counters. Pulls must arrive in id order.

    The state is one row per board, whose last pull id is used to filter out redelivered pulls.
    """
    initial_watermarks = marks.boards_with_marks(
        boards.select("board"), watermark_history
    )

    def update_progress(batch_df: DataFrame, batch_label: str) -> None:
        if progress_table.has(batch_label):
            return
        previous_state = materialize(
            initial_watermarks.join(
                progress_table.current(), "board", "left"
            ).selectExpr(
                "board",
                "coalesce(mark, old_mark) AS old_mark",
                "coalesce(n_runs, 0) AS runs_before",
                "coalesce(n_accepted, 0) AS accepted_before",
                "last_pull_id AS seen_up_to",
            )
        )
        new_pulls = (
            batch_df.join(previous_state, "board")
            .filter("seen_up_to IS NULL OR pull_id > seen_up_to")
            .select(*batch_df.columns)
        )
        deltas = (
            marks.replay_runs(answers.parse_pulls(new_pulls), previous_state)
            .groupBy("board")
            .agg(
                F.count("*").alias("runs"),
                F.sum("n_accepted").alias("accepted"),
                F.max("mark_after").alias("mark"),
                F.max("pull_id").alias("last_pull_id"),
            )
        )
        totals = {
            "n_runs": F.expr("runs_before + runs"),
            "n_accepted": F.expr("accepted_before + accepted"),
        }
        progress_table.upsert(
            deltas.join(previous_state, "board").withColumns(totals), batch_label
        )

    return foreach_batch(pulls, checkpoint, update_progress)
