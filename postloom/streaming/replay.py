"""Replay stored data through a streaming query, to backfill its tables or to test it.

The data is split into a few deliveries. The query stops after each one and resumes from its
checkpoint, as it would when run periodically by a scheduler.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postloom.functions.randomness import random_below
from postloom.operators.joins import join_lookup
from postloom.operators.ranking import top_per_key_large_n
from postloom.sources.files import Location
from postloom.sources.line_files import read_lines, write_line_files
from postloom.sources.scratch import materialize, create_scratch_folder
from postloom.streaming.sinks import start

N_DELIVERIES = 3

_MIN_STATE_PARTITIONS = 8
_BYTES_PER_STATE_PARTITION = 1024**3


class Feed:
    """Deliveries staged in a scratch folder, and the ``stream`` that reads them once delivered."""

    def __init__(self, staging_dir: Location, input_dir: Location, stream: DataFrame):
        self._waiting = staging_dir
        self._inbox = input_dir
        self.stream = stream

    @classmethod
    def of_rows(cls, df: DataFrame, delivery: Column) -> "Feed":
        """Create a feed from ``df``, partitioned by the delivery number in ``delivery``."""
        spark = df.sparkSession
        staging_dir = create_scratch_folder(spark) / "waiting"
        input_dir = create_scratch_folder(spark)
        df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
            staging_dir.path
        )
        reader = spark.readStream.schema(df.schema)
        return cls(
            staging_dir,
            input_dir,
            reader.parquet(input_dir.path, recursiveFileLookup=True),
        )

    @classmethod
    def in_any_order(cls, df: DataFrame) -> "Feed":
        """Assign rows to deliveries at random, so that many of them arrive late."""
        return cls.of_rows(df, random_below(N_DELIVERIES, "delivery", *df.columns))

    @classmethod
    def in_order_of(cls, df: DataFrame, column: str) -> "Feed":
        """Range-partition rows into deliveries in ascending order of ``column``."""
        quantiles = [i / N_DELIVERIES for i in range(1, N_DELIVERIES)]
        bounds = df.agg(F.percentile_approx(column, quantiles)).head()[0] or []
        return cls.of_rows(
            df, sum(((F.col(column) > bound).cast("int") for bound in bounds), F.lit(0))
        )

    @classmethod
    def of_files(cls, lines: DataFrame) -> "Feed":
        """Stage ``(file_name, line_no, line)`` rows as whole text files, delivered round-robin."""
        spark = lines.sparkSession
        staging_dir = create_scratch_folder(spark) / "waiting"
        input_dir = create_scratch_folder(spark)
        file_names = materialize(lines.select("file_name").distinct())
        ranked_files = top_per_key_large_n(
            file_names, [], ["file_name"], file_names.count(), "turn"
        )
        ranked_files = ranked_files.withColumn("delivery", F.col("turn") % N_DELIVERIES)
        write_line_files(
            join_lookup(lines, ranked_files, ["file_name"]),
            staging_dir,
            folders_by=["delivery"],
        )
        return cls(staging_dir, input_dir, read_lines(input_dir, streaming=True))

    def n_bytes(self) -> int:
        """Return the on-disk size of the pending deliveries."""
        return self._waiting.size()

    def deliver(self, number: int) -> bool:
        """Move a whole delivery into the input directory. Return whether it contained any data."""
        partition = f"delivery={number}"
        if not (self._waiting / partition).exists():
            return False
        (self._waiting / partition).move_to(self._inbox / partition)
        return True


def replay_feeds(writer: DataStreamWriter, *feeds: Feed) -> None:
    """Run the query until the feeds are consumed, scaling state partitions to their total size."""
    n_bytes = sum(feed.n_bytes() for feed in feeds)
    state_partitions = _MIN_STATE_PARTITIONS + n_bytes // _BYTES_PER_STATE_PARTITION
    for number in range(N_DELIVERIES):
        if any([feed.deliver(number) for feed in feeds]):
            catch_up(writer, state_partitions)


def catch_up(writer: DataStreamWriter, state_partitions: int | None = None) -> None:
    """Resume the query from its checkpoint, process all available data, and stop."""
    start(writer.trigger(availableNow=True), state_partitions).awaitTermination()
