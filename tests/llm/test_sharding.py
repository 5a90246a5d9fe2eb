import random
from pathlib import Path

import pytest
import xxhash
from pyspark.sql import functions as F

from postloom.llm.queries import document_shards
from postloom.llm.sharding import ShardedTable, assign_shards
from tests.llm.support import make_documents, collect_sorted
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    group_rows,
    collect_dicts,
    collect_tuples,
)


def make_variable_length_texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ["é" * rng.randrange(1, 50) for _ in range(n)]


def reference_shards(texts: list[str], max_bytes: int) -> list[str]:
    """Return the shard assigned to each text by classic extendible hashing."""
    hashes = (
        xxhash.xxh64(doc_id.to_bytes(8, "little"), 42).intdigest()
        for doc_id in range(len(texts))
    )
    bits = [f"b{value:064b}" for value in hashes]
    buckets: dict[str, list[int]] = {"b": []}

    def insert(doc_id: int) -> None:
        prefix = next(
            bits[doc_id][:end] for end in range(1, 65) if bits[doc_id][:end] in buckets
        )
        members = buckets[prefix] = [*buckets[prefix], doc_id]
        if (
            len(members) > 1
            and sum(len(texts[m].encode()) for m in members) > max_bytes
        ):
            buckets.update({prefix + "0": [], prefix + "1": []})
            for member in buckets.pop(prefix):
                insert(member)

    for doc_id in range(len(texts)):
        insert(doc_id)
    shard_by_id = {
        member: prefix for prefix, members in buckets.items() for member in members
    }
    return [shard_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.mark.parametrize("max_bytes", [90, 2000, 10**6])
def test_shards_match_sequential_insertion(max_bytes):
    texts = make_variable_length_texts(600)
    rows = collect_sorted(assign_shards(make_documents(texts), max_bytes))
    assert [row["shard"] for row in rows] == reference_shards(texts, max_bytes)
    for (shard, depth, n_rows, n_bytes), shard_rows in group_rows(
        rows, "shard", "depth", "shard_rows", "shard_bytes"
    ).items():
        assert (depth, n_rows) == (len(shard) - 1, len(shard_rows))
        assert n_bytes == sum(len(row["text"].encode()) for row in shard_rows)
        assert n_bytes <= max_bytes or n_rows == 1


def test_oversized_keys_are_split_across_shards():
    rows = [(None, "0123456789")] * 200 + [(7, "same")] * 100 + [(8, None)] * 150
    rows += [(9, "x" * 500), (9, "y"), (10, "x" * 50), (10, "y" * 50)]
    result = assign_shards(make_df(rows, "doc_id long, text string"), 100).toArrow()
    assert_same_rows(result.select(["doc_id", "text"]), rows)
    for shard_rows in group_rows(collect_dicts(result), "shard").values():
        assert sum(row["n_bytes"] for row in shard_rows) <= 100 or len(shard_rows) == 1
    assert (
        len({row["shard"] for row in collect_dicts(result) if row["doc_id"] == 10}) == 1
    )


def test_writes_one_file_per_shard_and_supports_key_lookup(folder):
    texts = make_variable_length_texts(200)
    table = ShardedTable(folder / "shards")
    table.write(make_documents(texts), 2000)
    assert_same_rows(table.read().select("doc_id", "text"), enumerate(texts))
    partition_dirs = sorted(
        file.parent.name for file in Path(folder.path).glob("shards/rows/*/*.parquet")
    )
    assert partition_dirs == sorted(
        f"shard={entry['shard']}" for entry in collect_dicts(table.directory())
    )
    assert collect_tuples(table.find(77).select("doc_id", "text")) == [(77, texts[77])]
    assert table.find(-1).isEmpty()
    with pytest.raises(FileExistsError):
        table.write(make_documents(texts))


def test_shard_assignment_uses_broadcast_hash_join_without_shuffle(supplied):
    plan = executed_plan(
        assign_shards(supplied.posts, 10_000, "id", F.length("descriptions"))
    )
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "ShuffleQueryStage" not in plan


def test_writes_and_reads_empty_table(folder):
    table = ShardedTable(folder / "shards")
    table.write(make_documents([]))
    assert table.read().isEmpty() and table.find(1).isEmpty()


def test_every_sample_document_is_stored_once(spark, supplied):
    expected = [
        (row["doc_id"], len(row["text"].encode()))
        for row in supplied.table("documents")
    ]
    assert_same_rows(
        document_shards(spark, supplied.folder).select("doc_id", "n_bytes"), expected
    )
