from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postloom.concurrency import run_concurrently
from postloom.operators.validation import collect_at_most
from postloom.sources.scratch import materialize, create_scratch_folder, scratch_scope
from postloom.sources.tables import UpsertTable, Table, TableSet, TotalsTable
from tests.support import assert_same_rows, make_df

SCHEMA = "key string, value int"


def rows(*pairs):
    return make_df(pairs, SCHEMA)


def make_failing_df(spark):
    value_expr = "if(id = 7, raise_error('stopped'), 1) AS value"
    return spark.range(8, numPartitions=4).selectExpr("'x' AS key", value_expr)


def test_append_accumulates_rows_and_replace_overwrites(folder):
    table = Table(folder, SCHEMA)
    assert_same_rows(table.read(), [])
    table.append(rows(("a", 1)))
    second_batch = table.append(rows(("a", 1), (None, None)))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key IS NULL"))

    assert_same_rows(table.read(), [(None, None)])
    assert_same_rows(table.read([second_batch]), [("a", 1), (None, None)])
    assert snapshot_df.count() == 3


def test_labelled_write_is_idempotent(folder):
    table = Table(folder, SCHEMA)
    first_batch = table.append(rows(("a", 1)), label="2023-06-01")
    retried_batch = table.append(rows(("b", 2)), label="2023-06-01")
    assert first_batch.path == retried_batch.path
    assert table.has("2023-06-01") and not table.has("06-01")
    assert_same_rows(table.read(), [("a", 1)])
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), label="../up")


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder, SCHEMA)
    table.append(rows(("a", 1)))
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="stopped"):
            write(make_failing_df(spark))
    table.append(rows(("b", 2)))

    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert spark.read.parquet(folder.path).count() == 2


def test_table_set_replace_is_atomic(spark, folder):
    tables = TableSet(folder, {"left": SCHEMA, "right": SCHEMA})
    tables.replace({"left": rows(("a", 1)), "right": None})
    with pytest.raises(Exception, match="stopped"):
        tables.replace({"left": rows(("b", 2)), "right": make_failing_df(spark)})

    assert_same_rows(tables.read("left"), [("a", 1)])
    assert_same_rows(tables.read("right"), [])


def test_upsert_keeps_latest_row_across_compactions(folder):
    table = UpsertTable(folder, SCHEMA, ["key"])
    expected = {}
    table.batches_per_merge = 3
    for batch_id in range(7):
        changes = {
            "hot": batch_id,
            f"k{batch_id % 3}": None if batch_id == 5 else -batch_id,
        }
        table.upsert(rows(*changes.items()), label=str(batch_id))
        expected |= changes
    table.upsert(rows(("hot", 99)), label="1")

    assert len(table.batches()) <= 3
    assert_same_rows(table.current(), expected.items())
    assert_same_rows(table.current(only=rows(("hot", 0)).select("key")), [("hot", 6)])


def test_totals_accumulate_across_compactions(folder):
    table = TotalsTable(folder, SCHEMA, {"value": F.sum})
    table.batches_per_merge = 2
    for label in "abcbda":
        table.add(rows(("all", 1), (label, 10)), label)
    assert_same_rows(table.current(), [("all", 4), *((label, 10) for label in "abcd")])


def test_publish_does_not_overwrite_existing_folder(folder):
    (folder / "model").publish(lambda target: (target / "a.json").write_json({"é": 1}))
    with pytest.raises(FileExistsError):
        (folder / "model").publish(lambda target: (target / "a.json").write_json({}))
    assert folder.names() == ["model"]
    assert (folder / "model" / "a.json").read_json() == {"é": 1}


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    unscoped_df = materialize(rows(("a", 1)))
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(lambda: create_scratch_folder(spark)),
        ]
        assert all(scratch_folder.exists() for scratch_folder in scoped_folders)
    assert not any(scratch_folder.exists() for scratch_folder in scoped_folders)
    assert unscoped_df.count() == 1


def test_scratch_folders_are_created_in_session_checkpoint_dir(spark):
    scratch_folder = create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_folder.path).parent == Path(checkpoint_dir)


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert collect_at_most(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")
