"""Crash-safe Parquet tables with atomic writes.

Each write is committed atomically as a numbered subfolder, called a *batch*. Batches are never
overwritten or deleted, so a DataFrame is a snapshot of the table at the time it was read.
A write may have a *label*, which acts as an idempotency key: later writes with the same label are
skipped, making retries safe. A table supports only one writer at a time.

To limit the batch count, sixteen batches with equal write counts are compacted into one. After n
writes, at most about 15 log16(n) batches are live, and each row has been rewritten log16(n) times.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.concurrency import map_concurrently
from postloom.functions.constants import create_literal_df
from postloom.sources.files import Location

_LABEL = re.compile(r"[\w.-]*", re.ASCII)
_MODE = r"append|replace|merge(?P<n_merged>\d+)"
_BATCH = re.compile(
    rf"batch=(?P<number>\d+)-(?P<mode>{_MODE})-?(?P<label>{_LABEL.pattern})"
)
_PARTITION = "partition"


class _BatchStore:
    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    def batches(self) -> list[Location]:
        """Return the batches in the current snapshot, oldest first."""
        return [self.folder / name for name, _ in self._live()]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        _check_label(label)
        return any(batch["label"] == label for batch in self._listing())

    def _live(self) -> list[tuple[str, int]]:
        """Return the name and write count of each live batch."""
        live_batches: list[tuple[str, int]] = []
        for batch in self._listing():
            if batch["mode"] == "replace":
                live_batches.clear()
            compacted = [live_batches.pop() for _ in range(int(batch["n_merged"] or 0))]
            live_batches.append(
                (batch.string, sum(n_writes for _, n_writes in compacted) or 1)
            )
        return live_batches

    def _listing(self) -> list[re.Match]:
        return [batch for batch in map(_BATCH.fullmatch, self.folder.names()) if batch]

    def _add(
        self, mode: str, label: str, write_fn: Callable[[Location], object]
    ) -> Location:
        _check_label(label)
        listing = self._listing()
        for batch in listing:
            if label and batch["label"] == label:
                return self.folder / batch.string
        batch_id = int(listing[-1]["number"]) + 1 if listing else 0
        target = self.folder / (
            f"batch={batch_id:010d}-{mode}" + (f"-{label}" if label else "")
        )
        target.publish(write_fn)
        return target

    def _read(self, folders: Sequence[Location], schema: str) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(folder.path for folder in folders))


class Table(_BatchStore):
    """A table with an explicit schema that supports appends and full replacement.

    ``partition_by`` is an integer partition expression, such as a day number. Compacted batches
    have one folder per partition, so ``read_near`` scans only recent writes and matching partitions.
    """

    batches_per_merge = 16

    def __init__(
        self, folder: Location, schema: str, partition_by: Column | None = None
    ):
        super().__init__(folder)
        self.schema = schema
        self._partition = partition_by
        if partition_by is not None:
            self._partition = F.coalesce(partition_by.cast("long"), F.lit(0)).alias(
                _PARTITION
            )

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, batches: Sequence[Location] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given batches."""
        return self._read(self.batches() if batches is None else batches, self.schema)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the partitions that occur in ``df``.

        Unpartitioned batches are read in full, so rows from other partitions may be included.
        """
        return self.read(self._folders_near(df))

    def append(
        self, df: DataFrame, label: str = "", partitioned: bool = False
    ) -> Location:
        """Append ``df`` and return its batch. Set ``partitioned`` to partition a bulk load on write."""
        new_batch = self._add(
            "append", label, lambda batch: self.write_files(df, batch, partitioned)
        )
        while to_compact := self._due_for_merging():
            merged_df = self._merged(to_compact)
            self._add(
                f"merge{len(to_compact)}",
                "",
                lambda batch: self.write_files(merged_df, batch, True),
            )
        return new_batch

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the contents with ``df``, which may derive from this table, and read them back."""
        batch = self._add(
            "replace", "", lambda batch: self.write_files(df, batch, True)
        )
        return self._read([batch], self.schema)

    def write_files(self, df: DataFrame, batch: Location, partitioned: bool) -> None:
        """Write the Parquet files for an uncommitted batch."""
        df = _cast_to_schema(df, self.schema)
        if partitioned and self._partition is not None:
            rebalanced_df = df.select("*", self._partition).hint(
                "rebalance", _PARTITION
            )
            rebalanced_df.write.partitionBy(_PARTITION).parquet(batch.path)
        else:
            df.write.parquet(batch.path)

    def _due_for_merging(self) -> list[Location]:
        names, write_counts = zip(*self._live()[-self.batches_per_merge :])
        needs_compaction = (
            write_counts.count(write_counts[-1]) == self.batches_per_merge
        )
        return [self.folder / name for name in names] if needs_compaction else []

    def _merged(self, batches: Sequence[Location]) -> DataFrame:
        return self.read(batches).hint("rebalance")

    def _folders_near(self, df: DataFrame) -> list[Location]:
        @cache
        def get_required_partitions() -> set[str]:
            partition_values = df.select(self._partition).distinct().collect()
            return {f"{_PARTITION}={value}" for (value,) in partition_values}

        folders = []
        for batch in self.batches():
            names = batch.names() if self._partition is not None else []
            if any(name.startswith(f"{_PARTITION}=") for name in names):
                folders += [
                    batch / name for name in names if name in get_required_partitions()
                ]
            else:
                folders.append(batch)
        return folders


class _MergeOnReadTable(Table, ABC):
    """A table that appends changes and merges rows with the same key at read time.

    Write cost depends only on the rows written. ``partition_by`` must depend only on key columns.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        partition_by: Column | None = None,
    ):
        super().__init__(folder, schema, partition_by)
        self.key = list(key)

    def current(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered to the keys matching ``only``."""
        return self._merged(
            self.batches() if only is None else self._folders_near(only), only
        )

    def _merged(
        self, batches: Sequence[Location], only: DataFrame | None = None
    ) -> DataFrame:
        df = self.read(batches)
        if len(batches) > 1:
            df = df.withColumn("_file", F.col("_metadata.file_path"))
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        if len(batches) > 1:
            df = self._merge(df.groupBy(*self.key))
        return _cast_to_schema(df, self.schema)

    @abstractmethod
    def _merge(self, versions: GroupedData) -> DataFrame:
        """Merge each key's versions into one row. ``_file`` orders them from oldest to newest."""


class UpsertTable(_MergeOnReadTable):
    """A merge-on-read table that resolves each key to its latest row."""

    def upsert(self, df: DataFrame, label: str = "") -> Location:
        """Upsert ``df``, which must have unique keys, and return its batch."""
        return self.append(df, label)

    def _merge(self, versions: GroupedData) -> DataFrame:
        values = F.struct(*(name for name in self.columns if name not in self.key))
        return versions.agg(F.max_by(values, "_file").alias("newest")).select(
            *self.key, "newest.*"
        )


class TotalsTable(_MergeOnReadTable):
    """A merge-on-read table of running aggregates.

    ``totals`` maps column names to aggregate functions. The remaining columns form the key.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        totals: Mapping[str, Callable],
        partition_by: Column | None = None,
    ):
        key = [name for name in StructType.fromDDL(schema).names if name not in totals]
        super().__init__(folder, schema, key, partition_by)
        self._totals = totals

    def add(self, df: DataFrame, label: str = "") -> Location:
        """Add ``df``, which must have unique keys, to the totals and return its batch."""
        return self.append(df, label)

    def _merge(self, versions: GroupedData) -> DataFrame:
        return versions.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self._totals.items())
        )


class TableSet(_BatchStore):
    """A group of tables updated in one atomic commit. Every write needs an entry for each table."""

    def __init__(self, folder: Location, schemas: Mapping[str, str]):
        super().__init__(folder)
        self.schemas = dict(schemas)

    def read(self, table: str, batches: Sequence[Location] | None = None) -> DataFrame:
        """Read one table from the current snapshot, or from only the given batches."""
        batches = self.batches() if batches is None else batches
        return self._read([batch / table for batch in batches], self.schemas[table])

    def append(self, dfs: Mapping[str, DataFrame | None], label: str = "") -> Location:
        """Append to all tables atomically and return the new batch. ``None`` means no rows."""
        return self._add("append", label, lambda batch: self._write_files(dfs, batch))

    def replace(self, dfs: Mapping[str, DataFrame | None], label: str = "") -> Location:
        """Replace the contents of all tables atomically and return the new batch."""
        return self._add("replace", label, lambda batch: self._write_files(dfs, batch))

    def _write_files(
        self, dfs: Mapping[str, DataFrame | None], batch: Location
    ) -> None:
        def write_table_files(table: str) -> None:
            if dfs[table] is None:
                (batch / table).make_folder()
            else:
                _cast_to_schema(dfs[table], self.schemas[table]).write.parquet(
                    (batch / table).path
                )

        map_concurrently(write_table_files, self.schemas)


def write_table(df: DataFrame, folder: Location) -> DataFrame:
    """Replace the contents of the table in ``folder`` with ``df`` and read them back."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    return Table(folder, schema).replace(df)


def _check_label(label: str) -> None:
    if not _LABEL.fullmatch(label):
        raise ValueError(
            f"a label may hold letters, digits, '_', '.' and '-', not {label!r}"
        )


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema).fields
    target_dtypes = [(field.name, field.dataType.simpleString()) for field in fields]
    if df.dtypes == target_dtypes:
        return df
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in target_dtypes)
    )
