"""Build literal columns from small Python collections, for lookups without a join or UDF."""

import json
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ENTRIES_PER_BUCKET = 4


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested ``data_type`` value that the optimizer constant-folds into a single literal.

    ``F.lit`` would build one expression per element, which takes seconds for a dictionary.
    """
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small, bounded set of rows. Reading it needs no Python worker."""
    field_names = StructType.fromDDL(schema).names
    records = [dict(zip(field_names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, f"array<struct<{schema}>>"))
    )


def build_lookup(
    mapping: Mapping[str, Any], value_type: str = "string"
) -> Callable[[Column], Column]:
    """Build a function that looks up a key column in ``mapping``, returning null for missing keys.

    Spark map lookups are linear scans, so entries are hash-bucketed into many small maps and
    the key's CRC32 selects the single bucket to scan.
    """
    n_buckets = len(mapping) // _ENTRIES_PER_BUCKET + 1
    buckets: list[dict[str, Any]] = [{} for _ in range(n_buckets)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % n_buckets][key] = value
    bucket_maps = nested_literal(buckets, f"array<map<string,{value_type}>>")

    def lookup(key: Column) -> Column:
        bucket_id = (F.crc32(key.cast("binary")) % n_buckets).cast("int")
        return F.try_element_at(F.get(bucket_maps, bucket_id), key)

    return lookup
