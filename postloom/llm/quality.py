"""Filter out documents whose compression ratio is outside the expected range for prose.

Repeated lines, tables and templates are highly compressible with zstandard, while encoded or random
data is nearly incompressible. The compression ratio of prose depends on its length, so the accepted
range (*band*) does too. Fixed-size chunks are also checked, because a text that is half repetition
and half noise has a normal overall ratio. Runs in one pass with no shuffle, in batch or streaming.

The default bands are wide enough for any prose. ``fit_rules`` makes an extra pass to tighten the
lower bounds for a specific corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.arrays import let
from postloom.llm.batches import TokenizedBatch, as_structs, build_span_mask
from postloom.llm.frames import Annotated, apply_arrow_udf, make_struct, sanitize_text

# (UTF-8 length, min ratio, max ratio), where ratio is compressed size / uncompressed size.
PROSE_BANDS = (
    (64, 0.50, 1.30),
    (256, 0.46, 0.88),
    (1024, 0.40, 0.70),
    (4096, 0.32, 0.58),
    (16384, 0.26, 0.55),
    (65536, 0.22, 0.53),
)

# CJK scripts (Kana, Han and Hangul). Prose with a large character set compresses less, so the upper
# bound grows with the CJK share of the bytes, reaching the full allowance at the share given here.
_LARGE_SCRIPTS = r"[\x{3040}-\x{9FFF}\x{AC00}-\x{D7A3}]+"
_LARGE_SCRIPT_ALLOWANCE = 0.12
_LARGE_SCRIPT_SHARE = 0.6

# Accented Latin prose can drop to about this many characters per byte without compressing better.
_LATIN_CHARS_PER_BYTE = 0.9

# Margin between the median ratio and a fitted bound: in standard deviations, and its minimum value.
_FIT_DEVIATIONS, _MIN_FIT_MARGIN = 3.0, 0.035
# Approximate bytes saved by one repeated phrase, which must not be enough to reject a short text.
_MIN_FIT_BYTES = 48
_QUARTILE_Z_SCORE = 0.6745
_MIN_FIT_LENGTHS = 20
_RATIO_STEP = 0.001

_REPEAT_WINDOW = 3
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio bounds are interpolated between ``bands`` by log length."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.4
    level: int = 3

    def band(self, n_bytes: Column) -> tuple[Column, Column]:
        """Return the minimum and maximum accepted compression ratio for this length."""
        _, low, high = map(F.lit, self.bands[0])
        for (size, from_low, from_high), (next_size, to_low, to_high) in pairwise(
            self.bands
        ):
            clamped = F.least(F.greatest(n_bytes, F.lit(size)), F.lit(next_size))
            weight = F.log(clamped / size) / math.log(next_size / size)
            low = low + weight * (to_low - from_low)
            high = high + weight * (to_high - from_high)
        return low, high


def fit_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> QualityRules:
    """Return ``rules`` with the lower bounds raised to just below the corpus's typical ratios.

    Texts are bucketed by log2 length. Each bucket's bound is derived from the median and lower
    quartile of its in-band texts, so most of those should be prose. Texts of equal length share a
    total weight of 1 so that duplicates cannot skew the fit. Multibyte scripts are excluded.

    Buckets with fewer than 20 distinct lengths are interpolated from their neighbours. If no bucket
    has enough, ``rules`` is returned unchanged. Bounds are never lowered.
    """
    adjustments = {}
    for log2_size, bucket in _build_ratio_margin_histogram(documents, rules).groupby(
        "doubling"
    ):
        if round(bucket["votes"].sum()) >= _MIN_FIT_LENGTHS:
            quartile, median = _RATIO_STEP * np.quantile(
                bucket["step"],
                [0.25, 0.5],
                weights=bucket["votes"],
                method="inverted_cdf",
            )
            stddev = (median - quartile) / _QUARTILE_Z_SCORE
            size = 2 ** int(log2_size)
            margin = max(
                _FIT_DEVIATIONS * stddev, _MIN_FIT_MARGIN, _MIN_FIT_BYTES / size
            )
            adjustments[size] = max(median - margin, 0.0)
    if not adjustments:
        return rules
    base_sizes, lows, highs = zip(*rules.bands)
    sizes = sorted({*base_sizes, *adjustments})

    def interpolate(known_sizes: Sequence[int], values: Sequence[float]) -> np.ndarray:
        return np.interp(np.log(sizes), np.log(known_sizes), values)

    base_lows = interpolate(base_sizes, lows)
    fitted_lows = base_lows + interpolate(list(adjustments), list(adjustments.values()))
    # Below the fitted range, we only know that shorter texts do not compress any better.
    first_fitted = sizes.index(min(adjustments))
    fitted_lows[:first_fitted] = np.maximum(
        base_lows[:first_fitted], fitted_lows[first_fitted]
    )
    bands = zip(sizes, fitted_lows.tolist(), interpolate(base_sizes, highs).tolist())
    return replace(rules, bands=tuple(bands))


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and the filter result to each document.

    - ``n_words`` and ``word_chars``: the number of words and their total code points;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by word trigrams that occur more than once;
    - ``base_failed``: whether there are too few words or too many repeated words;
    - ``kept``: whether the document passes both the base checks and the compression checks;
    - ``reason``: the first of ``too_short``, ``repeated_words``, ``repetitive``,
      ``incompressible``, ``repetitive_chunks`` and ``incompressible_chunks`` that applies, or null;
    - ``ratio`` and ``chunk_ratios``: compressed size / uncompressed size. The last chunk is aligned
      to the end of the text and may overlap the previous one. A text that fits in a single chunk
      has no chunk ratios.

    A null or empty text has zero counts and a null ratio, and is too short. Values equal to a
    threshold pass. Rows are evaluated independently, so ids and duplicate rows have no effect.
    """
    return _assess_quality(documents, rules).as_columns()


def keep_good_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with only the input columns."""
    return _assess_quality(documents, rules).rows_where(lambda result: result["kept"])


def _build_ratio_margin_histogram(
    documents: DataFrame, rules: QualityRules
) -> pd.DataFrame:
    """Sum weights (``votes``) by log2 length (``doubling``) and lower-bound margin (``step``)."""
    text, n_bytes = sanitize_text(), F.col("n_bytes")
    sizes = apply_arrow_udf(
        _whole_sizes, "n_bytes int, n_chars int, size int", text, level=rules.level
    )
    ratio, (low, high) = F.try_divide("size", n_bytes), rules.band(n_bytes)
    return (
        Annotated.compute(documents.select("text"), sizes)
        .as_columns()
        .where(
            ratio.between(low, high)
            & (F.col("n_chars") >= _LATIN_CHARS_PER_BYTE * n_bytes)
        )
        .groupBy("n_bytes", F.floor((ratio - low) / _RATIO_STEP).alias("step"))
        .count()
        .withColumn(
            "votes", F.col("count") / F.sum("count").over(Window.partitionBy("n_bytes"))
        )
        .groupBy(F.round(F.log2(n_bytes)).alias("doubling"), "step")
        # Sum as decimals so the result does not depend on row order.
        .agg(
            F.sum(F.col("votes").cast("decimal(13, 12)")).cast("double").alias("votes")
        )
        .toArrow()
        .to_pandas()
    )


def _assess_quality(documents: DataFrame, rules: QualityRules) -> Annotated:
    text = sanitize_text()
    counts = apply_arrow_udf(
        _count_words, "n_words long, word_chars long, n_repeat_words long", text
    )
    sizes = apply_arrow_udf(
        _compressed_sizes,
        "whole int, chunks array<int>",
        text,
        chunk_bytes=rules.chunk_bytes,
        level=rules.level,
    )
    text_stats = apply_arrow_udf(
        _count_characters_and_lines,
        "n_bytes int, n_chars int, n_small_script_bytes int, n_symbols long, n_dup_lines long",
        text,
    )
    metrics = make_struct(counts=counts, sizes=sizes, makeup=text_stats)
    return Annotated.compute(documents, metrics).then(
        lambda column: _evaluate_rules(column, rules)
    )


def _evaluate_rules(metrics: Column, rules: QualityRules) -> Column:
    """Apply the rules to precomputed metrics. Spark re-evaluates expressions here on every use."""
    counts = metrics["counts"]
    sizes = metrics["sizes"]
    text_stats = metrics["makeup"]
    n_words = counts["n_words"]
    n_bytes = text_stats["n_bytes"]
    ratio = F.try_divide(sizes["whole"], n_bytes)
    chunk_ratios = F.transform(sizes["chunks"], lambda size: size / rules.chunk_bytes)
    low, high = rules.band(n_bytes)
    chunk_low, chunk_high = rules.band(F.lit(rules.chunk_bytes))
    # Multibyte scripts compress better without being more repetitive.
    chars_per_byte = F.try_divide(text_stats["n_chars"], n_bytes)
    script_factor = F.least(chars_per_byte / _LATIN_CHARS_PER_BYTE, F.lit(1.0))
    chunk_low *= script_factor
    n_low_chunks = let(
        chunk_low, lambda limit: F.size(F.filter(chunk_ratios, lambda r: r < limit))
    )
    allowance = _large_script_allowance(text_stats["n_small_script_bytes"], n_bytes)
    chunk_high += allowance
    n_high_chunks = let(
        chunk_high, lambda limit: F.size(F.filter(chunk_ratios, lambda r: r > limit))
    )
    max_outlier_chunks = rules.max_odd_chunk_share * F.size(sizes["chunks"])

    too_short = n_words < rules.min_words
    repeated_words = 100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    reason = (
        F.when(too_short, "too_short")
        .when(repeated_words, "repeated_words")
        .when(ratio < low * script_factor, "repetitive")
        .when(ratio > high + allowance, "incompressible")
        .when(n_low_chunks > max_outlier_chunks, "repetitive_chunks")
        .when(n_high_chunks > max_outlier_chunks, "incompressible_chunks")
    )
    return make_struct(
        n_words=n_words,
        word_chars=counts["word_chars"],
        n_symbols=text_stats["n_symbols"],
        n_dup_lines=text_stats["n_dup_lines"],
        n_repeat_words=counts["n_repeat_words"],
        base_failed=too_short | repeated_words,
        kept=reason.isNull(),
        reason=reason,
        ratio=ratio,
        chunk_ratios=chunk_ratios,
    )


def _large_script_allowance(n_non_cjk_bytes: Column, n_bytes: Column) -> Column:
    cjk_share = 1 - F.try_divide(n_non_cjk_bytes, n_bytes)
    return _LARGE_SCRIPT_ALLOWANCE * F.least(
        cjk_share / _LARGE_SCRIPT_SHARE, F.lit(1.0)
    )


def _count_characters_and_lines(texts: pa.Array) -> pa.Array:
    n_symbols, n_dup_lines = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_symbols.append(len(text) - len(text.translate(None, delete=_SYMBOLS)))
        n_dup_lines.append(len(lines) - len(set(lines)))
    non_cjk_texts = pc.replace_substring_regex(texts, _LARGE_SCRIPTS, "")
    return as_structs(
        n_bytes=pc.binary_length(texts),
        n_chars=pc.utf8_length(texts),
        n_small_script_bytes=pc.binary_length(non_cjk_texts),
        n_symbols=pa.array(n_symbols, pa.int64()),
        n_dup_lines=pa.array(n_dup_lines, pa.int64()),
    )


def _count_words(texts: pa.Array) -> pa.Array:
    words = TokenizedBatch(texts)
    starts = np.flatnonzero(words.room >= _REPEAT_WINDOW)
    # Two n-grams share an id only if they come from the same text and match word for word.
    ngram_ids = words.rows[starts]
    vocab_size = len(words.vocabulary)
    for offset in range(_REPEAT_WINDOW):
        would_overflow = (int(ngram_ids.max(initial=0)) + 1) * vocab_size > np.iinfo(
            ngram_ids.dtype
        ).max
        if would_overflow:
            ngram_ids, _ = pd.factorize(ngram_ids)
        ngram_ids = ngram_ids * vocab_size + words.codes[starts + offset]
    repeat_starts = starts[pd.Series(ngram_ids).duplicated(keep=False).to_numpy()]
    repeat_mask = build_span_mask(
        repeat_starts, repeat_starts + _REPEAT_WINDOW, len(words.codes)
    )
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return as_structs(
        n_words=words.counts,
        word_chars=np.bincount(words.rows, lengths, len(texts)).astype(np.int64),
        n_repeat_words=np.bincount(words.rows[repeat_mask], minlength=len(texts)),
    )


def _whole_sizes(texts: pa.Array, level: int) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=level).compress
    sizes = pa.array(
        [len(compress(text)) for text in texts.cast(pa.binary()).to_pylist()],
        pa.int32(),
    )
    return as_structs(
        n_bytes=pc.binary_length(texts), n_chars=pc.utf8_length(texts), size=sizes
    )


def _compressed_sizes(texts: pa.Array, chunk_bytes: int, level: int) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=level).compress
    text_sizes, chunk_sizes = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
        )
        text_sizes.append(len(compress(text)))
        chunk_sizes.append(
            [len(compress(text[start : start + chunk_bytes])) for start in starts]
        )
    return as_structs(
        whole=pa.array(text_sizes, pa.int32()),
        chunks=pa.array(chunk_sizes, pa.list_(pa.int32())),
    )
