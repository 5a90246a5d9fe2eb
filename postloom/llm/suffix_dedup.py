"""Remove all long duplicate byte strings, using a suffix array built by prefix-free parsing.

A string is a duplicate if it is a common prefix of adjacent suffixes in the corpus's suffix array.
The full array is never built. Texts are parsed into phrases (see ``prefix_free``), and the suffixes
that start in a phrase are represented by an *excerpt* containing ``min_bytes`` bytes of each.
Suffixes that share that many bytes also share the *core*: the bytes, starting at the phrase's
closing trigger, that all of the excerpt's suffixes contain. So the array can be partitioned by core
and each partition processed independently:

- a core that occurs once has no duplicates;
- an excerpt that occurs more than once is a duplicate in full, and is sorted only once;
- where a core has several distinct excerpts, which happens at the boundaries of duplicates, their
  bytes are fetched, and the suffix arrays of their dictionary and parse give order and adjacency.

Only phrase hashes are shuffled before that last step, so the sort cost scales with the distinct
text around the boundaries of duplicates rather than with the number of copies.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.batches import as_structs, concat_bytes, merge_spans
from postloom.llm.frames import (
    DOCUMENT_KEY_DDL,
    Annotated,
    document_key,
    run_with_cleanup,
    map_batches,
    map_groups,
    apply_arrow_udf,
    materialize_small,
)
from postloom.llm.prefix_free import TriggerSelector, sort_suffixes
from postloom.llm.spans import SPANS_TYPE, MergedSpans, cut, collect_spans_by_document
from postloom.operators.joins import join_skewed_lookup
from postloom.sources.scratch import materialize

MIN_BYTES = 200
MAX_EXCERPTS_PER_SORT = 16_384

_SPAN_COLUMNS = ["document", "start", "end"]
_SPAN_SCHEMA = f"{DOCUMENT_KEY_DDL}, start int, end int"


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_excerpts: int = MAX_EXCERPTS_PER_SORT,
) -> DataFrame:
    """Remove every UTF-8 byte in a ``min_bytes``-long substring that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within one document. Adds
    ``n_bytes``, ``n_removed``, ``n_spans``, ``spans`` (maximal removed spans as zero-based byte
    offsets, end exclusive) and ``kept_bytes``, which is binary because a span boundary may fall
    inside a multi-byte character.

    Nothing is removed from null texts or texts shorter than ``min_bytes``. Ids do not affect
    matching, and a duplicate row counts as another occurrence of its text. ``max_excerpts`` limits
    how many excerpts a task sorts for one core; it does not affect the result.
    """
    spark = documents.sparkSession
    triggers = TriggerSelector(min_bytes)
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = documents.select(document_key(), text.alias("text"))

    def find_duplicates() -> DataFrame:
        phrases = run_with_cleanup(
            spark, lambda: _find_phrases_with_shared_cores(texts, triggers)
        )
        batch_duplicates = phrases.where("core IS NULL")
        phrases = phrases.where("core IS NOT NULL")
        dictionary = materialize_small(
            phrases.groupBy("core", "excerpt").agg(
                F.count("*").alias("n"), F.min(F.struct(*_SPAN_COLUMNS)).alias("first")
            )
        )
        duplicate_excerpts = join_skewed_lookup(
            phrases, dictionary.where("n > 1"), ["core", "excerpt"], "n"
        )
        branching_excerpts = _fetch_branching_excerpts(texts, dictionary)
        within_limit = F.col("n_excerpts") <= max_excerpts
        suffix_spans = map_groups(
            branching_excerpts.where(within_limit),
            "core",
            _repeats,
            _SPAN_SCHEMA,
            triggers=triggers,
        )
        skewed_core_spans = _find_repeats_in_skewed_cores(
            branching_excerpts.where(~within_limit), min_bytes
        )
        all_spans = (
            batch_duplicates.select(_SPAN_COLUMNS)
            .union(duplicate_excerpts.select(_SPAN_COLUMNS))
            .union(suffix_spans)
            .union(skewed_core_spans)
        )
        return collect_spans_by_document(all_spans)

    result_type = f"n_bytes long, n_removed long, n_spans long, spans {SPANS_TYPE}, kept_bytes binary"
    return (
        Annotated.join(documents, run_with_cleanup(spark, find_duplicates))
        .then(
            lambda annotation: apply_arrow_udf(
                _remove_bytes, result_type, text, annotation["spans"]
            )
        )
        .as_columns()
    )


def _find_phrases_with_shared_cores(
    texts: DataFrame, triggers: TriggerSelector
) -> DataFrame:
    """Parse texts into phrases and drop those whose core occurs only once."""
    schema = f"{_SPAN_SCHEMA}, core long, excerpt long"
    phrases = materialize(map_batches(texts, _parse, schema, triggers=triggers))
    candidates = phrases.where("core IS NOT NULL")
    shared_cores = materialize_small(
        candidates.groupBy("core").count().where("count > 1")
    )
    matched_phrases = join_skewed_lookup(
        candidates, shared_cores, ["core"], "count"
    ).drop("count")
    return phrases.where("core IS NULL").unionByName(matched_phrases)


def _fetch_branching_excerpts(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Fetch one occurrence, with its ``bytes``, of each excerpt whose core has multiple excerpts."""
    excerpt_counts = dictionary.groupBy("core").agg(F.count("*").alias("n_excerpts"))
    branching_excerpts = join_skewed_lookup(
        dictionary,
        materialize_small(excerpt_counts.where("n_excerpts > 1")),
        ["core"],
        "n_excerpts",
    )
    spans_by_document = branching_excerpts.groupBy("first.document").agg(
        F.collect_list(
            F.struct("core", "n_excerpts", "first.start", "first.end")
        ).alias("wanted")
    )
    excerpt_bytes = _slice(F.col("text"), F.col("start"), F.col("end") - F.col("start"))
    return materialize(
        texts.join(spans_by_document, "document")
        .dropDuplicates(["document"])
        .select("document", "text", F.inline("wanted"))
        .select("core", "n_excerpts", "document", "start", excerpt_bytes.alias("bytes"))
    )


def _find_repeats_in_skewed_cores(excerpts: DataFrame, min_bytes: int) -> DataFrame:
    """Find duplicates in cores with too many excerpts for one task, e.g. at boilerplate boundaries.

    Suffixes are shuffled individually, keyed by 128 bits of hash of their first ``min_bytes`` bytes.
    Those that would be adjacent matches in the suffix array are then grouped and counted.
    """
    prefix = _slice(F.col("bytes"), F.col("position"), F.lit(min_bytes))
    start = F.col("start") + F.col("position")
    suffixes = excerpts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length("bytes") - min_bytes))
    ).select(
        "core", F.xxhash64(prefix).alias("prefix"), "document", start.alias("start")
    )
    duplicate_prefixes = materialize_small(
        suffixes.groupBy("core", "prefix").count().where("count > 1")
    )
    matched_suffixes = join_skewed_lookup(
        suffixes, duplicate_prefixes, ["core", "prefix"], "count"
    )
    return matched_suffixes.select(
        "document", "start", (F.col("start") + min_bytes).alias("end")
    )


def _slice(data: Column, start: Column, length: Column) -> Column:
    return data.substr(start + 1, length)


def _parse(
    batch: pa.RecordBatch, triggers: TriggerSelector
) -> Iterator[pa.RecordBatch]:
    """Yield the span and hashes of each distinct excerpt in the batch.

    Duplicates within the batch are resolved locally and emitted as merged spans with null hashes.
    """
    data, offsets = concat_bytes(batch["text"])
    rows, trigger_offsets = triggers.find(data, offsets)
    starts = np.maximum(np.insert(trigger_offsets + 1, 0, 0)[:-1], offsets[rows])
    ends = np.minimum(trigger_offsets + triggers.min_bytes, offsets[rows + 1])
    has_min_length = ends - starts >= triggers.min_bytes
    rows, trigger_offsets, starts, ends = (
        values[has_min_length] for values in (rows, trigger_offsets, starts, ends)
    )

    def hash_slices(slice_starts: np.ndarray, slice_ends: np.ndarray) -> np.ndarray:
        slices = (
            data[start:end]
            for start, end in zip(slice_starts.tolist(), slice_ends.tolist())
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64).view(
            np.int64
        )

    excerpt_hashes = pd.Index(hash_slices(starts, ends))
    is_first = ~excerpt_hashes.duplicated()
    is_duplicate = excerpt_hashes.duplicated(keep=False)
    core_hashes = hash_slices(
        trigger_offsets[is_first],
        trigger_offsets[is_first] + triggers.min_bytes - triggers.max_gap + 1,
    )
    starts, ends = (
        (bounds - offsets[rows]).astype(np.int32) for bounds in (starts, ends)
    )
    column_names = [*_SPAN_COLUMNS, "core", "excerpt"]
    documents = batch["document"]
    span_arrays = documents.take(rows[is_first]), starts[is_first], ends[is_first]
    yield pa.record_batch(
        [*span_arrays, core_hashes, excerpt_hashes[is_first].to_numpy()], column_names
    )
    rows, starts, ends = merge_spans(
        rows[is_duplicate], starts[is_duplicate], ends[is_duplicate]
    )
    null_hashes = pa.nulls(len(rows), pa.int64())
    yield pa.record_batch(
        [documents.take(rows), starts, ends, null_hashes, null_hashes], column_names
    )


def _repeats(excerpts: pa.RecordBatch, triggers: TriggerSelector) -> pa.RecordBatch:
    """Return the spans of suffixes that share ``min_bytes`` with an adjacent suffix array entry."""
    suffixes = sort_suffixes(excerpts["bytes"], triggers)
    is_duplicate = suffixes.equals_next | np.roll(suffixes.equals_next, 1)
    rows = suffixes.excerpts[is_duplicate]
    starts = excerpts["start"].to_numpy()[rows] + suffixes.positions[is_duplicate]
    rows, starts, ends = merge_spans(rows, starts, starts + triggers.min_bytes)
    return pa.record_batch(
        [excerpts["document"].take(rows), starts, ends], _SPAN_COLUMNS
    )


def _remove_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    merged_spans = MergedSpans(spans)
    text_bytes = texts.to_pylist()
    return as_structs(
        n_bytes=pa.array(map(len, text_bytes), pa.int64()),
        n_removed=merged_spans.lengths(),
        n_spans=merged_spans.counts,
        spans=merged_spans.as_lists(),
        kept_bytes=pa.array(map(cut, text_bytes, merged_spans.edges()), pa.binary()),
    )
