"""Remove passages that appear verbatim in an earlier document, using fixed-block anchors.

1. **Index.** Split every text into non-overlapping blocks of half a window, so that each window
   contains a full block. The index deduplicates blocks, keeping the earliest document's.
2. **Probe.** Look up every block-length word n-gram in the index. Probes are shuffled as 32-bit
   tags packed into arrays; the full hash is verified once a hit is joined back to its text.
3. **Extend by blocks.** Hits on consecutive blocks of one source, at the same relative offset, form
   one match. This resolves all but the two ends of a long duplicate, however often it occurs.
4. **Extend by words.** The earliest source of a block may not give the longest match. So both sides
   of a hit expand it, one word at a time, to every enclosing window, and an aggregation groups
   identical windows. This extends a hit against all sources without a pairwise join.

Word sequences are compared by hash: 64 bits for a block, 128 for a window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.batches import (
    TokenizedBatch,
    as_lists,
    as_structs,
    build_span_mask,
    merge_spans,
)
from postloom.llm.frames import (
    DOCUMENT_KEY_DDL,
    Annotated,
    document_key,
    run_with_cleanup,
    map_batches,
    apply_arrow_udf,
    materialize_small,
    sanitize_text,
)
from postloom.llm.spans import SPANS_TYPE, MergedSpans, cut, collect_spans_by_document
from postloom.operators.joins import join_skewed_lookup
from postloom.sources.scratch import materialize

WINDOW_WORDS = 50
BUCKET_BYTES = 16 * 1024 * 1024

# Limits the size of the skewed-bucket table, which is broadcast to every task.
_MAX_BUCKETS = 2**22
_HASH_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_BLOCKS_SCHEMA = "bucket long, n_probes long, block long, doc_id long, place long"
_PROBES_SCHEMA = "cell long, tags array<int>, doc_ids array<long>"
_HITS_SCHEMA = "doc_id long, block long, place long, is_source boolean"
_EXTENSIONS_SCHEMA = (
    f"{DOCUMENT_KEY_DDL}, start int, end int, head long, tail long, is_open boolean"
)


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every word in a window that also appears in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``spans`` (maximal duplicate spans as zero-based word positions,
    end exclusive) and ``kept_text``, which preserves the whitespace of the remaining words. Windows
    are matched against the original input, so the first occurrence of a passage is kept.

    Nothing is removed from null texts or texts shorter than a window. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    ``bucket_bytes`` is the amount of text whose blocks and probes are processed in one call; it does
    not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), document_key(), sanitize_text().alias("text")
    )

    def find_duplicates() -> DataFrame:
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        layout = _IndexLayout(
            window_words, min(math.ceil(n_bytes / bucket_bytes), _MAX_BUCKETS)
        )
        return collect_spans_by_document(
            _find_duplicate_spans(texts, _find_hits(texts, layout), layout)
        )

    result_type = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string"
    return (
        Annotated.join(
            documents, run_with_cleanup(documents.sparkSession, find_duplicates)
        )
        .then(
            lambda annotation: apply_arrow_udf(
                _remove_words, result_type, sanitize_text(), annotation["spans"]
            )
        )
        .as_columns()
    )


@dataclass(frozen=True)
class _IndexLayout:
    window: int
    n_buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Assign each hash to a bucket by its high 32 bits; the low 32 bits are its tag."""
        return (hashes >> 32) % self.n_buckets


def _find_hits(texts: DataFrame, layout: _IndexLayout) -> DataFrame:
    """For each ``doc_id``, find the earlier documents' blocks it contains and its own matched blocks.

    A skewed bucket (over twice the mean probe count, e.g. due to a very common passage) is salted
    across several *cells*. Each cell gets all of the bucket's blocks and a share of its probes.
    """
    blocks_and_loads = materialize(
        map_batches(texts, _cut_blocks, _BLOCKS_SCHEMA, layout=layout)
    )
    bucket_loads = (
        blocks_and_loads.where("block IS NULL")
        .groupBy("bucket")
        .agg(F.sum("n_probes").alias("load"))
    )
    bucket_loads = bucket_loads.toArrow()
    n_cells = np.ones(layout.n_buckets, np.int32)
    probe_counts = bucket_loads["load"].to_numpy()
    n_cells[bucket_loads["bucket"].to_numpy()] = np.ceil(
        probe_counts / (2 * probe_counts.sum() / layout.n_buckets)
    )
    skewed_buckets = np.flatnonzero(n_cells > 1)
    salt_ranges = pa.table(
        {"bucket": skewed_buckets, "last_cell": n_cells[skewed_buckets] - 1}
    )

    salt = F.explode(
        F.sequence(F.lit(0), F.coalesce("last_cell", F.lit(0)).cast("long"))
    )
    index = (
        blocks_and_loads.where("block IS NOT NULL")
        .groupBy("bucket", "block")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("place", "doc_id").alias("place"),
        )
        .join(
            F.broadcast(texts.sparkSession.createDataFrame(salt_ranges)),
            "bucket",
            "left",
        )
        .withColumn("copy", salt)
        .selectExpr(
            f"copy * {layout.n_buckets} + bucket AS cell", "block", "source_id", "place"
        )
    )
    probes = map_batches(
        texts, _pack_probes, _PROBES_SCHEMA, layout=layout, n_cells=n_cells
    )
    hits = (
        index.groupBy("cell")
        .cogroup(probes.groupBy("cell"))
        .applyInArrow(_probe_index, _HITS_SCHEMA)
    )
    document_hits = F.collect_set(F.struct("block", "place", "is_source")).alias("hits")
    return materialize_small(
        hits.repartition("doc_id").groupBy("doc_id").agg(document_hits)
    )


def _find_duplicate_spans(
    texts: DataFrame, hits: DataFrame, layout: _IndexLayout
) -> DataFrame:
    """Return ``(document, start, end)`` spans that together cover exactly the words to remove."""
    with_hits = texts.join(hits, "doc_id")
    extensions = materialize(
        map_batches(with_hits, _extend_hits, _EXTENSIONS_SCHEMA, layout=layout)
    )
    windows = extensions.where("head IS NOT NULL").withColumn(
        "doc_id", F.col("document.doc_id")
    )
    shared_windows = materialize_small(
        windows.groupBy("head", "tail")
        .agg(
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
            F.count("*").alias("n"),
        )
        .where("first < last")
    )
    window_matches = join_skewed_lookup(
        windows.where("is_open"), shared_windows, ["head", "tail"], "n"
    )
    span_columns = ["document", "start", "end"]
    block_matches = extensions.where("head IS NULL").select(span_columns)
    return block_matches.union(
        window_matches.where("first < doc_id").select(span_columns)
    )


def _rolling_hashes(words: TokenizedBatch, size: int) -> np.ndarray:
    """Compute a polynomial hash of the ``size`` words starting at each word.

    The hash is not valid where fewer than ``size`` words remain in the text.
    """

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(words.codes), base, np.uint64))

    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    prefix_sums = np.cumsum(
        np.pad(word_hashes * compute_powers(_HASH_BASE), (1, size - 1))
    )
    return (
        (prefix_sums[size:] - prefix_sums[:-size])
        * compute_powers(pow(_HASH_BASE, -1, 2**64))
    ).view(np.int64)


def _combine_hashes(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Combine each hash with its document or row id into a single hash."""
    return hashes + (ids.astype(np.uint64) * np.uint64(_HASH_BASE)).view(np.int64)


def _cut_blocks(
    batch: pa.RecordBatch, layout: _IndexLayout
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's blocks, then its probe count for each bucket.

    A block's ``place`` is its position plus its text's hash, so only consecutive blocks of the same
    text are exactly one block length apart.
    """
    words = TokenizedBatch(batch["text"])
    hashes = _rolling_hashes(words, layout.block)
    has_full_block = words.room >= layout.block
    starts = np.flatnonzero(has_full_block & (words.positions % layout.block == 0))
    rows = words.rows[starts]
    text_hashes = batch["document"].field("text_hash").to_numpy()
    yield pa.record_batch(
        {
            "bucket": layout.bucket(hashes[starts]),
            "n_probes": pa.nulls(len(starts), pa.int64()),
            "block": hashes[starts],
            "doc_id": batch["doc_id"].take(rows),
            "place": text_hashes[rows] + words.positions[starts],
        }
    )
    buckets, probe_counts = np.unique(
        layout.bucket(hashes[has_full_block]), return_counts=True
    )
    null_columns = dict.fromkeys(
        ["block", "doc_id", "place"], pa.nulls(len(buckets), pa.int64())
    )
    yield pa.record_batch({"bucket": buckets, "n_probes": probe_counts, **null_columns})


def _pack_probes(
    batch: pa.RecordBatch, layout: _IndexLayout, n_cells: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each document's probes and pack them into one row per cell."""
    words = TokenizedBatch(batch["text"])
    has_full_block = words.room >= layout.block
    hashes = _rolling_hashes(words, layout.block)[has_full_block]
    doc_ids = batch["doc_id"].to_numpy()[words.rows[has_full_block]]
    probe_keys = _combine_hashes(hashes, doc_ids)
    unique_indices = np.flatnonzero(~pd.Series(probe_keys).duplicated())
    buckets = layout.bucket(hashes[unique_indices])
    salts = (probe_keys[unique_indices] >> 32) % n_cells[buckets]
    cell_codes, cells = pd.factorize(salts * layout.n_buckets + buckets)
    sorted_indices = unique_indices[
        np.argsort(cell_codes.astype(np.min_scalar_type(len(cells))), kind="stable")
    ]
    sizes = np.bincount(cell_codes)
    tag_lists = as_lists(hashes[sorted_indices].astype(np.int32), sizes)
    doc_id_lists = as_lists(doc_ids[sorted_indices], sizes)
    yield pa.record_batch({"cell": cells, "tags": tag_lists, "doc_ids": doc_id_lists})


def _probe_index(index: pa.Table, probes: pa.Table) -> pa.Table:
    """Look up one cell's probes and emit each hit for both the later document and its source."""
    blocks = index.to_pandas().assign(
        tag=lambda df: df["block"].to_numpy().astype(np.int32)
    )
    flat_probes = pa.table(
        {
            "tag": pc.list_flatten(probes["tags"]),
            "doc_id": pc.list_flatten(probes["doc_ids"]),
        }
    )
    matched_probes = flat_probes.filter(
        pc.is_in(flat_probes["tag"], pa.array(blocks["tag"]))
    ).to_pandas()
    hits = matched_probes.merge(blocks, on="tag")
    hits = hits[hits["doc_id"] > hits["source_id"]].assign(is_source=False)
    sources = hits.drop_duplicates("block")
    all_hits = pd.concat(
        [hits, sources.assign(doc_id=sources["source_id"], is_source=True)]
    )
    return pa.table(
        {name: all_hits[name] for name in ("doc_id", "block", "place", "is_source")}
    )


def _extend_hits(
    batch: pa.RecordBatch, layout: _IndexLayout
) -> Iterator[pa.RecordBatch]:
    """Yield spans confirmed by chains of hits (with null hashes), then the windows around the hits.

    ``is_open`` marks a window that may appear in an earlier document and would then remove at least
    one more word. Other windows act only as sources, and are omitted where a chain already confirms
    an earlier source.
    """
    block_size = layout.block
    window_size = layout.window
    words = TokenizedBatch(batch["text"])
    hits = batch["hits"].flatten()
    hashes = _rolling_hashes(words, block_size)
    n_words = len(words.codes)
    hit_rows = pc.list_parent_indices(batch["hits"]).to_numpy()
    hit_keys = pa.array(_combine_hashes(hits.field("block").to_numpy(), hit_rows))
    hit_indices = (
        pc.index_in(_combine_hashes(hashes, words.rows), hit_keys)
        .fill_null(-1)
        .to_numpy()
    )
    anchors = np.flatnonzero((hit_indices >= 0) & (words.room >= block_size))
    duplicates = anchors[
        ~hits.field("is_source").to_numpy(zero_copy_only=False)[hit_indices[anchors]]
    ]

    def get_source_offsets(positions: np.ndarray) -> np.ndarray:
        return hits.field("place").to_numpy()[hit_indices[positions]]

    def build_window_mask(positions: np.ndarray, length: int) -> np.ndarray:
        return build_span_mask(positions + length - window_size, positions + 1, n_words)

    pair_starts = duplicates[
        np.isin(duplicates + block_size, duplicates)
        & (words.room[duplicates] >= 2 * block_size)
    ]
    pair_starts = pair_starts[
        get_source_offsets(pair_starts + block_size) - get_source_offsets(pair_starts)
        == block_size
    ]
    pair_positions = words.positions[pair_starts]
    rows, starts, ends = merge_spans(
        words.rows[pair_starts], pair_positions, pair_positions + 2 * block_size
    )
    null_hashes = pa.nulls(len(rows), pa.int64())
    all_false = np.zeros(len(rows), bool)
    column_names = ["document", "start", "end", "head", "tail", "is_open"]
    documents = batch["document"].take(rows)
    yield pa.record_batch(
        [documents, starts, ends, null_hashes, null_hashes, all_false], column_names
    )

    has_next_pair = np.isin(pair_starts + block_size, pair_starts)
    inside_chain = build_span_mask(
        pair_starts, pair_starts + np.where(has_next_pair, block_size, 1), n_words
    )
    window_starts = np.flatnonzero(
        build_window_mask(anchors, block_size)
        & ~inside_chain
        & (words.room >= window_size)
    )
    remaining_words = np.flatnonzero(
        ~build_span_mask(pair_starts, pair_starts + 2 * block_size, n_words)
    )
    is_open = (
        build_window_mask(duplicates, block_size)
        & build_window_mask(remaining_words, 1)
    )[window_starts]
    documents = batch["document"].take(words.rows[window_starts])
    starts = words.positions[window_starts]
    window_hashes = (
        hashes[window_starts],
        hashes[window_starts + window_size - block_size],
    )
    span_arrays = starts.astype(np.int32), (starts + window_size).astype(np.int32)
    yield pa.record_batch(
        [documents, *span_arrays, *window_hashes, is_open], column_names
    )


def _remove_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    merged_spans = MergedSpans(spans)
    n_words, kept_texts = [], []
    for text, edges in zip(texts.cast(pa.binary()).to_pylist(), merged_spans.edges()):
        is_whitespace = _WHITE_SPACE.take(np.frombuffer(b" " + text, np.uint8))
        word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
        n_words.append(len(word_starts))
        kept_texts.append(
            cut(text, np.append(word_starts, len(text))[edges]) if len(edges) else text
        )
    return as_structs(
        n_words=pa.array(n_words, pa.int64()),
        n_removed=merged_spans.lengths(),
        spans=merged_spans.as_lists(),
        kept_text=pa.array(kept_texts, pa.string()),
    )
