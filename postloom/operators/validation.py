"""Input validation and size limits for data collected to the driver."""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, **expected_types: str) -> None:
    """Raise ``ValueError`` unless ``df`` has each named column with the given type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError(
            f"the input needs {', '.join(mismatches)}; it is {df.schema.simpleString()}"
        )


def exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any named column exceeds its maximum length in code points. Never null."""
    overflows = [
        F.length(name) > max_length for name, max_length in max_lengths.items()
    ]
    return F.coalesce(reduce(or_, overflows), F.lit(False))


def collect_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising instead of truncating above ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return table


def collect_compressed(df: DataFrame) -> pa.Table:
    """Collect a large but bounded DataFrame as Arrow, compressing it on executors for transfer."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            pq.write_table(
                pa.table(batch), sink, compression="zstd", use_dictionary=False
            )
            yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})

    parts = df.mapInArrow(compress, "part binary").toArrow()["part"]
    tables = [pq.read_table(pa.BufferReader(part.as_buffer())) for part in parts]
    return pa.concat_tables(tables) if tables else df.limit(0).toArrow()
