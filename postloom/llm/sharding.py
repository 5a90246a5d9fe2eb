"""Partition a table into size-limited shards using extendible hashing (Fagin et al., 1979).

A *bucket* holds the rows whose key hashes share a bit prefix. Starting from a single bucket, only
buckets that exceed the byte limit are split on the next bit. The *directory* lists the leaf
buckets, which are the shards. It is independent of row order, and when rows are added, each shard
either keeps its name and all its rows or splits.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.llm.frames import run_with_cleanup, materialize_small
from postloom.operators.joins import broadcast_if_small
from postloom.sources.files import Location
from postloom.sources.scratch import materialize

MAX_SHARD_BYTES = 64 * 1024 * 1024

_HASH_BITS = 60
_BITS_PER_PASS = 12
_RESULT_COLUMNS = ["n_bytes", "shard", "depth", "shard_rows", "shard_bytes"]


def assign_shards(
    rows: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``n_bytes`` and ``shard``, and the shard's ``depth``, row count and size.

    Row size is given by ``size`` (default: the UTF-8 length of ``text``) and is at least 1, even if
    null. A shard is named ``b`` followed by its hash prefix, and holds at most ``max_bytes`` unless
    it is a single oversized row. Rows with equal keys, including null, share a shard. If one key
    exceeds the limit, its rows are split further by the hash of a generated row id, whose prefix is
    appended to the shard name after a ``-``.
    """
    return _assign_shards(rows, max_bytes, key, size)[0]


class ShardedTable:
    """A table stored as one Parquet file per shard, with a shard directory for key lookups."""

    def __init__(self, folder: Location):
        self.folder = folder

    def write(
        self,
        rows: DataFrame,
        max_bytes: int = MAX_SHARD_BYTES,
        key: str = "doc_id",
        size: Column | None = None,
    ) -> None:
        """Atomically create the table folder from the result of ``assign_shards``."""
        assigned, directory = _assign_shards(rows, max_bytes, key, size)
        n_full_shards = (
            directory.agg(F.sum("shard_bytes")).head()[0] or 0
        ) // max_bytes
        n_partitions = 2 << n_full_shards.bit_length()
        partitioned = assigned.repartitionById(
            n_partitions, _shard_to_partition(F.col("shard"), n_partitions)
        )

        def write_files(target: Location) -> None:
            partitioned.write.partitionBy("shard").parquet((target / "rows").path)
            directory.drop("root").write.parquet((target / "directory").path)
            (target / "table.json").write_json(
                {"key": key, "schema": assigned.schema.jsonValue()}
            )

        self.folder.publish(write_files)

    def read(self) -> DataFrame:
        """Read all rows. Filters on ``shard`` benefit from partition pruning."""
        schema = StructType.fromJson((self.folder / "table.json").read_json()["schema"])
        return self.folder.spark.read.schema(schema).parquet(
            (self.folder / "rows").path
        )

    def directory(self) -> DataFrame:
        """Read the shard directory as ``(shard, depth, prefix, shard_rows, shard_bytes)``.

        A key that overflows into multiple shards has a single entry.
        """
        return self.folder.spark.read.parquet((self.folder / "directory").path)

    def find(self, value: object) -> DataFrame:
        """Return the rows whose key equals ``value``, reading only the bucket it hashes to."""
        rows = self.read()
        key = (self.folder / "table.json").read_json()["key"]
        lookup_key = F.lit(value).cast(rows.schema[key].dataType)
        matches_prefix = F.col("prefix") == _hash_prefix(
            _hash_key(lookup_key), F.col("depth")
        )
        buckets = [
            entry["shard"]
            for entry in self.directory().filter(matches_prefix).collect()
        ]
        in_bucket = F.substring_index("shard", "-", 1).isin(buckets)
        return rows.filter(in_bucket & F.col(key).eqNullSafe(lookup_key))


def _assign_shards(
    rows: DataFrame, max_bytes: int, key: str, size: Column | None
) -> tuple[DataFrame, DataFrame]:
    if max_bytes < 1:
        raise ValueError("a shard must have room for a byte")
    size = F.greatest(F.octet_length("text") if size is None else size, F.lit(1)).cast(
        "long"
    )
    records = rows.select(
        F.struct("*").alias("row"),
        size.alias("n_bytes"),
        F.lit("b").alias("root"),
        _hash_key(F.col(key)).alias("hash"),
    )
    directory = _split_oversized_buckets(records, max_bytes)
    assigned = _lookup_shards(records, directory, F.lit(directory.count()))
    is_oversized = (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)
    if not directory.filter(is_oversized).isEmpty():
        row_id_hash = _hash_key(F.monotonically_increasing_id()).alias("hash")
        root = F.concat("shard", F.lit("-")).alias("root")
        hot_key_rows = materialize(
            assigned.filter(is_oversized).select("row", "n_bytes", root, row_id_hash)
        )
        subshards = _split_oversized_buckets(hot_key_rows, max_bytes)
        counts = broadcast_if_small(subshards.groupBy("root").count())
        reassigned = _lookup_shards(
            hot_key_rows.join(counts, "root"),
            subshards.join(counts, "root"),
            F.col("count"),
        )
        assigned = assigned.filter(~is_oversized).union(reassigned)
    input_columns = (
        F.col("row")[name].alias(name) for name in rows.drop(*_RESULT_COLUMNS).columns
    )
    return assigned.select(*input_columns, *_RESULT_COLUMNS), directory


def _split_oversized_buckets(records: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets under each ``root`` and return the resulting shard directory.

    Each pass aggregates the bucket sizes for the next 12 hash bits. Only hashes in buckets that are
    still oversized go on to the next pass.
    """

    def must_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    bucket_aggs = [
        *(F.sum(name).alias(name) for name in ("shard_rows", "shard_bytes")),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]
    parent_window = Window.partitionBy("root", "depth", F.shiftright("prefix", 1))
    needs_split = must_split(F.col("shard_bytes"), F.col("least"), F.col("greatest"))
    parent_aggs = F.sum("shard_bytes"), F.min("least"), F.max("greatest")
    parent_needs_split = must_split(*(agg.over(parent_window) for agg in parent_aggs))

    def build_directory() -> DataFrame:
        row_stats = (
            "1 AS shard_rows",
            "n_bytes AS shard_bytes",
            "hash AS least",
            "hash AS greatest",
        )
        pending = materialize(records.selectExpr("root", *row_stats))
        shards = []
        for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
            max_depth = F.lit(min_depth + _BITS_PER_PASS)
            pending = pending.withColumn(
                "prefix", _hash_prefix(F.col("least"), max_depth)
            )
            buckets = materialize_small(
                pending.groupBy("root", "prefix")
                .agg(*bucket_aggs)
                .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), max_depth)))
                .groupBy(
                    "root",
                    "depth",
                    _hash_prefix(F.col("least"), F.col("depth")).alias("prefix"),
                )
                .agg(*bucket_aggs)
                .withColumn(
                    "is_shard",
                    ~needs_split & (parent_needs_split | (F.col("depth") == 0)),
                )
            )
            shards.append(buckets.filter("is_shard"))
            oversized = buckets.filter(needs_split & (F.col("depth") == max_depth))
            if oversized.isEmpty():
                break
            pending = materialize_small(
                pending.groupBy("root", "prefix", F.col("least").alias("hash"))
                .agg(*bucket_aggs)
                .join(oversized, ["root", "prefix"], "left_semi")
                .drop("hash")
            )
        shard_name = F.concat(
            "root", F.lpad(F.bin("prefix"), F.col("depth"), "0")
        ).alias("shard")
        directory = reduce(DataFrame.union, shards)
        return directory.select(
            "root", shard_name, "depth", "prefix", "shard_rows", "shard_bytes"
        )

    return run_with_cleanup(records.sparkSession, build_directory)


def _lookup_shards(
    records: DataFrame, directory: DataFrame, n_shards: Column
) -> DataFrame:
    """Join each record to its shard, using the leading hash bits (the *slot*) as a join key.

    ``n_shards`` is evaluated on both sides and counts the shards under the row's root; there are
    about as many slots. A shallow shard spans several slots, while the rare deep shards share one,
    so a few hashes with a long common prefix cannot inflate the directory.
    """
    index_bits = F.ceil(F.log2(n_shards)).cast("int")
    first_hash = F.expr(f"shiftleft(prefix, {_HASH_BITS} - depth)")
    last_hash = F.expr(f"shiftleft(prefix + 1, {_HASH_BITS} - depth) - 1")
    shard_slots = F.sequence(
        _hash_prefix(first_hash, index_bits), _hash_prefix(last_hash, index_bits)
    )
    slots = broadcast_if_small(directory.withColumn("slot", F.explode(shard_slots)))
    return (
        records.withColumn("slot", _hash_prefix(F.col("hash"), index_bits))
        .join(slots, ["root", "slot"])
        .filter(_hash_prefix(F.col("hash"), F.col("depth")) == F.col("prefix"))
        .select("row", *_RESULT_COLUMNS)
    )


def _shard_to_partition(shard: Column, n_partitions: int) -> Column:
    """Map a shard to a partition id by reversing its bits. Only rare deep shards can collide."""
    reversed_bits = F.concat(F.lit("0"), F.reverse(F.substr(shard, F.lit(2))))
    partition_key = F.when(shard.contains("-"), F.xxhash64(shard))
    partition_key = partition_key.otherwise(F.conv(reversed_bits, 2, 10).cast("long"))
    return F.pmod(partition_key, F.lit(n_partitions)).cast("int")


def _hash_key(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)


def _hash_prefix(hash_value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftright", hash_value, _HASH_BITS - n_bits)
