"""Store intermediate results on the cluster's shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from postloom.sources.files import Location

_MAX_INLINE_ROWS = 10_000

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession) -> Location:
    """A new, empty folder below ``spark.checkpoint.dir``, removed when the application ends."""
    folder = _shared_folder(spark) / f"postloom-{uuid.uuid4().hex}"
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        fs.deleteOnExit(path)
    else:
        tracked_folders.append(folder)
    return folder


def materialize(rows: DataFrame, read_by: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``read_by`` session if given.

    This truncates the lineage, enables column pruning downstream, and gives the optimizer accurate
    size statistics for deciding whether to broadcast.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession), read_by or rows.sparkSession
    )


def inline_or_materialize(df: DataFrame) -> DataFrame:
    """Collect a small result into a local DataFrame, falling back to ``materialize`` if large."""
    arrow_table = df.limit(_MAX_INLINE_ROWS + 1).toArrow()
    if arrow_table.num_rows > _MAX_INLINE_ROWS:
        return materialize(df)
    return df.sparkSession.createDataFrame(arrow_table)


def materialize_and_clean_up(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute_fn`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(compute_fn(), folder, spark)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Required for long-running streams."""
    tracked_folders: list[Location] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            fs, path = folder.hadoop()
            fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(
    rows: DataFrame, folder: Location, read_by: SparkSession
) -> DataFrame:
    table_dir = folder / "rows"
    rows.write.parquet(table_dir.path)
    return read_by.read.schema(rows.schema).parquet(table_dir.path)


def _shared_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)
