"""Group near-duplicates by their SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

If two fingerprints differ in at most k bits and the bits are split into k + 1 blocks, at least one
block matches exactly. So only fingerprints that share a *bucket* (a block and its value) are
compared. A bucket that is too large for one task is split the same way, on the bits that still vary
within it. No edges are lost, regardless of the size of the corpus or of a near-duplicate group.

Fingerprints are deduplicated before the search, and each task emits only a spanning forest of the
edges it has verified, so a group is never expanded into all of its pairs.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.constants import nested_literal
from postloom.llm.components import connected_components
from postloom.llm.frames import (
    Annotated,
    document_key,
    run_with_cleanup,
    map_groups,
    apply_arrow_udf,
    materialize_small,
    sanitize_text,
)
from postloom.operators.joins import join_skewed_lookup

SEED = 42

_BIT_MASKS = [*(1 << bit for bit in range(63)), -(1 << 63)]
_ROWS_PER_COMPARISON = 128
_HASHES_PER_COUNT = 4_096


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate settings. ``max_bucket`` limits work per task and does not affect results."""

    shingle_words: int = 4
    max_distance: int = 4
    max_bucket: int = 16_384

    def __post_init__(self):
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError("shingles need a word, and a distance cannot be negative")
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "a bucket must hold 2 ** max_distance fingerprints to be splittable"
            )


def group_near_copies(
    documents: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``fingerprint``, ``component_id``, ``n_members`` and ``is_first`` to every row.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest ``doc_id`` in the
    row's connected component; it is null only if every id in the group is null. ``n_members`` is
    the group's row count, and ``is_first`` marks its representative: the document with the
    smallest id, with ties between different texts broken by text hash.

    Null, empty and blank texts have a fingerprint of zero and so fall into one group. Duplicate
    rows get the same result.
    """
    return Annotated.join(
        documents, _assign_duplicate_groups(documents, simhash)
    ).as_columns()


def drop_near_copies(
    documents: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one representative row per ``group_near_copies`` group, even if it repeats."""
    representatives = (
        _assign_duplicate_groups(documents, simhash)
        .filter("is_first")
        .select("document", "is_first")
    )
    return Annotated.join(documents, representatives, distinct=True).rows_where(
        lambda annotation: annotation.isNotNull()
    )


def fingerprint(
    text: Column, shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    Only A to Z are lowercased. Every occurrence of a shingle counts, and a text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    return apply_arrow_udf(_fingerprints, "long", text, shingle_words=shingle_words)


def link_fingerprints(
    fingerprints: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct values of ``bits``.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    n_blocks = simhash.max_distance + 1
    all_bits = F.lit(-1).cast("long")
    (masks,) = (
        fingerprints.sparkSession.range(1)
        .select(_split_bit_mask(all_bits, n_blocks))
        .first()
    )
    pending = fingerprints.select(
        "bits",
        F.lit(0).alias("bucket"),
        nested_literal(masks, "array<long>").alias("masks"),
    )
    finalized_entries = []
    while True:
        block_value = F.col("bits").bitwiseAND(F.col("mask"))
        entries = pending.withColumn("mask", F.explode("masks")).select(
            "bits", F.xxhash64("bucket", "mask", block_value).alias("bucket")
        )
        varying_bits = F.bit_or("bits").bitwiseXOR(F.bit_and("bits"))
        oversized_buckets = materialize_small(
            entries.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(F.col("size") > simhash.max_bucket)
            .select(
                "bucket",
                "size",
                _split_bit_mask(F.col("varying"), n_blocks).alias("masks"),
            )
        )
        if oversized_buckets.isEmpty():
            break
        joined = materialize_small(
            join_skewed_lookup(entries, oversized_buckets, ["bucket"], "size", "left")
        )
        finalized_entries.append(joined.filter("size IS NULL").select("bits", "bucket"))
        pending = joined.filter("size IS NOT NULL")
    buckets = reduce(DataFrame.union, finalized_entries, entries)
    return map_groups(
        buckets, "bucket", _verify, "a long, b long", limit=simhash.max_distance
    )


def _assign_duplicate_groups(documents: DataFrame, simhash: SimHashConfig) -> DataFrame:
    def compute_groups() -> DataFrame:
        bits = fingerprint(sanitize_text(), simhash.shingle_words).alias("bits")
        members = materialize_small(
            documents.select(document_key(), bits).groupBy("document", "bits").count()
        )
        sort_key = F.struct(F.isnull("document.doc_id").alias("nameless"), "document")
        fingerprints = materialize_small(
            members.groupBy("bits").agg(
                F.min(sort_key).alias("first"), F.sum("count").alias("n")
            )
        )
        roots = connected_components(link_fingerprints(fingerprints, simhash)).toDF(
            "bits", "root"
        )
        fingerprints = fingerprints.join(roots, "bits", "left").withColumn(
            "root", F.coalesce("root", "bits")
        )
        groups = materialize_small(
            fingerprints.groupBy("root").agg(
                F.min("first")["document"].alias("first"), F.sum("n").alias("n_members")
            )
        )
        fingerprints = materialize_small(
            join_skewed_lookup(
                fingerprints.drop("first"), groups, ["root"], "n_members"
            )
        )
        return join_skewed_lookup(members, fingerprints, ["bits"], "n").select(
            "document",
            F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
            F.col("first.doc_id").alias("component_id"),
            "n_members",
            (F.col("document") == F.col("first")).alias("is_first"),
        )

    return run_with_cleanup(documents.sparkSession, compute_groups)


def _split_bit_mask(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_blocks`` masks."""
    bits = F.filter(
        nested_literal(_BIT_MASKS, "array<long>"), lambda bit: mask.bitwiseAND(bit) != 0
    )
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_blocks - 1)),
        lambda block: F.aggregate(
            F.filter(bits, lambda _, index: index % n_blocks == block),
            F.lit(0).cast("long"),
            lambda acc, bit: acc.bitwiseOR(bit),
        ),
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        if words := (text or b"").lower().split():
            shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
            shingles = map(b" ".join, zip(*shifted))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
            )
            bit_counts = np.zeros(64, np.int32)
            for offset in range(0, len(hashes), _HASHES_PER_COUNT):
                bits = np.unpackbits(
                    hashes[offset : offset + _HASHES_PER_COUNT].view(np.uint8)
                )
                bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
            majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _verify(entries: pa.RecordBatch, limit: int) -> pa.RecordBatch:
    """Check Hamming distances within buckets and link each fingerprint to its component's minimum."""
    values, nodes = np.unique(entries["bits"].to_numpy(), return_inverse=True)
    bits = values.view(np.uint64)
    roots = np.arange(len(values))
    _, starts, sizes = np.unique(
        entries["bucket"], return_index=True, return_counts=True
    )
    for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
        for offset in range(start, start + size - 1, _ROWS_PER_COMPARISON):
            candidates = nodes[offset : start + size]
            chunk = candidates[:_ROWS_PER_COMPARISON]
            is_match = np.bitwise_count(bits[chunk, None] ^ bits[candidates]) <= limit
            if np.count_nonzero(is_match) > len(chunk):
                left, right = np.nonzero(
                    is_match & (roots[chunk, None] != roots[candidates])
                )
                roots = _union_roots(roots, chunk[left], candidates[right])
    has_parent = roots != np.arange(len(values))
    return pa.record_batch({"a": values[roots[has_parent]], "b": values[has_parent]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each pair ``left[i]``, ``right[i]``; return every node's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
