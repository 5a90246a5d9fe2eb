"""Helpers for building small inputs and comparing results."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2023, 6, 1, tzinfo=timezone.utc)


def timestamp_at(seconds: float) -> datetime:
    """Return ``START`` offset by the given number of seconds."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(rows: Iterable[Sequence], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema))


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in collect_dicts(table)]


def apply(
    function: Callable[[Column], Column], values: Iterable, data_type="string"
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    df = make_df(enumerate(values), f"n int, value {data_type}")
    result_df = df.select("n", function(df["value"]).alias("result"))
    return [result for _, result in sorted(collect_tuples(result_df))]


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict:
    """Group rows by the given columns. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.schema.names
        expected = collect_tuples(expected)
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, including AQE changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    ]
    return repr(non_floats), [v for v in row if type(v) is float]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
