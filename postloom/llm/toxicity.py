"""Score texts for toxicity with a weighted lexicon, and learn that lexicon from labelled texts.

Each text is normalized (see ``folding``), and a single Aho-Corasick automaton matches all terms and
exception phrases in it. Terms inside an exception are ignored. The remaining weights are summed and
divided by the square root of the text length, so a long text needs more matches without fully
diluting a single insult. Scoring takes one pass with no shuffle, in batch or streaming mode.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.arrays import let
from postloom.llm.batches import as_lists, as_structs
from postloom.llm.folding import TextNormalizer
from postloom.llm.frames import (
    Annotated,
    apply_arrow_udf,
    make_struct,
    materialize_small,
    sanitize_text,
)
from postloom.operators.joins import broadcast_if_small
from postloom.operators.validation import collect_at_most
from postloom.sources.files import Location
from postloom.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 1_000_000
MAX_ENTRIES = 50_000
SUFFIX_WILDCARD = "*"

# Added to every word count, so that a single match in a short text does not get an extreme score.
_PADDING_WORDS = 50
# Minimum log-likelihood ratio, against the overall toxic rate, for a word to become a term.
_MIN_EVIDENCE = 6.0
# Minimum document frequency for a term or an exception, however rare toxic texts are.
_MIN_TEXTS = 3
_STEM_LENGTHS = range(4, 9)
_SHINGLE_WORDS = 5
# Texts with 80% shingle similarity collide in at least one band with 98% probability.
_N_BANDS, _HASHES_PER_BAND = 8, 4
_STEPS_PER_DOUBLING = 16
_MATCHES_SCHEMA = "density double, matches array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, benign phrases that contain terms, and the density that scores 0.5.

    Entries may have several words and are normalized the same way as the texts. They match whole
    words, except that an entry ending in ``*`` is a *stem*, whose last word matches as a prefix.
    """

    terms: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.1

    def save(self, file: Location) -> None:
        """Write the lexicon to a new JSON file."""
        file.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> "Lexicon":
        data = file.read_json()
        return cls(data["terms"], tuple(data["exceptions"]), data["threshold"])


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``density`` and ``matches``.

    ``matches`` lists the normalized terms that were scored, in text order. If several start at the
    same word, the highest weight wins, with ties going to the longest. A text with no matches,
    including a null or empty text, scores 0. The score depends on no column other than the text.
    """
    match_col = apply_arrow_udf(
        _match, _MATCHES_SCHEMA, sanitize_text(), automaton=_build_automaton(lexicon)
    )

    def build_score_struct(result: Column) -> Column:
        density = result["density"]
        score = density / (density + lexicon.threshold)
        predicted = (score >= 0.5).cast("int")
        return make_struct(
            score=score, predicted=predicted, density=density, matches=result["matches"]
        )

    return Annotated.compute(documents, match_col).then(build_score_struct).as_columns()


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    known: Lexicon = Lexicon({}),
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> Lexicon:
    """Extend ``known`` using the documents that have a ``(doc_id, toxic)`` row in ``labels``.

    A word or stem becomes a term if most texts containing it are toxic and the association is
    statistically significant; stronger associations get higher weights. A term plus an adjacent
    word becomes an exception if that bigram occurs in several clean texts and no toxic ones. The
    threshold is chosen to minimize errors on the examples.

    At most ``max_examples`` labels are used, sampled by a hash of their id. Terms and exceptions
    are never truncated; more than ``max_entries`` of either raises ``ValueError``. Exact and near
    duplicates with the same label count once, otherwise every rare word in a duplicated toxic text
    would become a term. Labels with a null id or value are ignored, and ``known`` is returned
    unchanged unless both classes are present.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_scope():
        examples = _deduplicate_examples(labelled_df)
        class_sizes = dict(examples.groupBy("toxic").count().collect())
        if len(class_sizes) < 2:
            return known
        terms = _select_toxic_terms(
            examples, class_sizes[True] / sum(class_sizes.values()), max_entries
        )
        terms |= {
            _normalize_entry(term, TextNormalizer()): weight
            for term, weight in known.terms.items()
        }
        exceptions = (
            *known.exceptions,
            *_find_benign_bigrams(examples, terms, max_entries),
        )
        return _calibrate_threshold(
            Lexicon(terms, exceptions, known.threshold), examples
        )


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Return the normalized ``(text, toxic)`` rows that rank first in all their MinHash bands.

    Rows are ranked by hash and row id to avoid shuffling the text.
    """
    minhash_col = apply_arrow_udf(
        _fold_and_sketch, "text string, bands array<long>", sanitize_text()
    )
    normalized_df = Annotated.compute(labelled_df, minhash_col).as_columns()
    normalized_df = materialize(
        normalized_df.withColumn("row", F.monotonically_increasing_id())
    )
    canonical_ids = materialize_small(
        normalized_df.withColumn("rank", F.struct(F.xxhash64("text"), "row"))
        .select("toxic", "rank", F.explode("bands").alias("band"))
        .groupBy("toxic", "band")
        .agg(F.min("rank")["row"].alias("row"))
        .groupBy("row")
        .count()
        .filter(F.col("count") == _N_BANDS)
    )
    return normalized_df.join(
        broadcast_if_small(canonical_ids), "row", "left_semi"
    ).select("text", "toxic")


def _count_entries_by_label(examples: DataFrame, entries: Column) -> DataFrame:
    """Count each entry's occurrences in toxic and in clean examples."""
    toxic = F.col("toxic")
    return (
        examples.select("toxic", F.explode(entries).alias("entry"))
        .filter("entry IS NOT NULL")
        .groupBy("entry")
        .agg(F.count_if(toxic).alias("n_toxic"), F.count_if(~toxic).alias("n_clean"))
    )


def _count_words_and_stems(examples: DataFrame, min_toxic: int = 0) -> DataFrame:
    """Count toxic and clean examples for each word or stem in at least ``min_toxic`` toxic ones.

    Words are aggregated first, so stems are derived from the vocabulary rather than every text.
    Summing over a stem's words overcounts texts that contain several of them. Those words are
    adjacent once sorted, so each adjacent pair is subtracted from the stems it shares.
    """
    word, previous, counted, entry = map(
        F.col, ("word", "previous", "counted", "entry")
    )
    words = F.sort_array(F.array_distinct(F.split("text", " ")))
    pairs = let(words, lambda arr: F.arrays_zip(arr, F.array_prepend(arr, "")))
    occurrences = examples.select(
        "toxic", F.inline(pairs).alias("word", "previous")
    ).filter(word != "")
    sign = F.when(counted.endswith(SUFFIX_WILDCARD), -1).otherwise(1)
    meets_min_toxic = F.col("n_toxic") >= min_toxic
    return (
        _count_entries_by_label(
            occurrences, F.array(word, _longest_shared_stem(word, previous))
        )
        .withColumnRenamed("entry", "counted")
        .withColumn(
            "entry", F.explode(_expand_stems(F.rtrim(counted, F.lit(SUFFIX_WILDCARD))))
        )
        # Whole-word counts are already final, so filter out rare words before the next shuffle.
        .filter(
            entry.endswith(SUFFIX_WILDCARD) | ((entry == counted) & meets_min_toxic)
        )
        .groupBy("entry")
        .agg(
            *(F.sum(sign * F.col(name)).alias(name) for name in ("n_toxic", "n_clean"))
        )
        .filter(meets_min_toxic)
    )


def _longest_shared_stem(word: Column, previous: Column) -> Column:
    """Return the longest stem that a word shares with one that sorts before it, or null."""

    def common_prefix(length: int) -> Column:
        prefix = word.substr(1, length)
        return F.when(previous.startswith(prefix), prefix)

    longest = F.coalesce(*map(common_prefix, reversed(_STEM_LENGTHS)))
    # Most pairs do not even share the shortest stem, so check it first to short-circuit the rest.
    return F.when(
        common_prefix(min(_STEM_LENGTHS)).isNotNull(),
        F.concat(longest, F.lit(SUFFIX_WILDCARD)),
    )


def _select_toxic_terms(
    examples: DataFrame, toxic_rate: float, limit: int
) -> dict[str, float]:
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")

    def llr_term(n: Column, expected_rate: float) -> Column:
        return F.coalesce(
            n * F.log(n / (n_toxic + n_clean) / expected_rate), F.lit(0.0)
        )

    log_likelihood_ratio = llr_term(n_toxic, toxic_rate) + llr_term(
        n_clean, 1 - toxic_rate
    )
    is_mostly_toxic = n_toxic >= max(0.5, toxic_rate) * (n_toxic + n_clean)
    margin = n_toxic - n_clean
    weight = F.log1p(n_toxic / (n_clean + 1))
    candidates = materialize_small(
        _count_words_and_stems(examples, min_toxic=_MIN_TEXTS)
        .filter(is_mostly_toxic & (log_likelihood_ratio >= _MIN_EVIDENCE))
        .select("entry", margin.alias("margin"), weight.alias("weight"))
    )
    terms = collect_at_most(
        _prune_entries(candidates), limit, "terms; raise max_entries"
    ).sort_by("entry")
    return dict(zip(terms["entry"].to_pylist(), terms["weight"].to_pylist()))


def _expand_stems(word: Column) -> Column:
    """Return an array of the word and its stems, with nulls for stems longer than the word."""

    def build_stem(length: int) -> Column:
        return F.when(
            F.length(word) >= length,
            F.concat(word.substr(1, length), F.lit(SUFFIX_WILDCARD)),
        )

    return F.array(word, *map(build_stem, _STEM_LENGTHS))


def _prune_entries(entries: DataFrame) -> DataFrame:
    """Drop redundant ``(entry, margin, weight)`` rows, where margin is toxic minus clean texts.

    A stem is kept only if it classifies more examples correctly than every narrower entry. Entries
    covered by a retained stem with a higher weight are dropped, as they would never be scored.
    """
    entry, stem = F.col("entry"), F.col("stem")
    stems = entries.selectExpr(
        "entry AS stem", "margin AS stem_margin", "weight AS stem_weight"
    )
    stripped_entry = F.rtrim(entry, F.lit(SUFFIX_WILDCARD))
    entry_stem_pairs = (
        entries.withColumn("stem", F.explode(_expand_stems(stripped_entry)))
        .filter(stem.endswith(SUFFIX_WILDCARD) & (stem != entry))
        .join(stems, "stem")
    )
    overbroad_stems = entry_stem_pairs.filter("stem_margin <= margin").select("stem")
    shadowed_entries = entry_stem_pairs.filter("stem_weight > weight").join(
        overbroad_stems, "stem", "left_anti"
    )
    return entries.join(
        shadowed_entries.select("entry").union(overbroad_stems), "entry", "left_anti"
    )


def _find_benign_bigrams(
    examples: DataFrame, terms: Mapping[str, float], limit: int
) -> list[str]:
    automaton = _build_automaton(Lexicon(terms))
    bigrams = apply_arrow_udf(
        _pairs_around_terms, "array<string>", F.col("text"), automaton=automaton
    )
    counts = _count_entries_by_label(examples, F.array_distinct(bigrams))
    benign_df = counts.filter(
        (F.col("n_toxic") == 0) & (F.col("n_clean") >= _MIN_TEXTS)
    )
    exceptions = collect_at_most(
        benign_df.select("entry"), limit, "exceptions; raise max_entries"
    )
    return sorted(exceptions["entry"].to_pylist())


def _calibrate_threshold(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Return the lexicon with its threshold tuned on a log-scale histogram of the densities."""
    bin_col = F.floor(F.log2("density") * _STEPS_PER_DOUBLING).alias("step")
    gain = F.sum(F.when(F.col("toxic"), 1).otherwise(-1))
    matched_df = score_toxicity(examples, lexicon).filter("density > 0")
    histogram = sorted(matched_df.groupBy(bin_col).agg(gain).collect(), reverse=True)
    if not histogram:
        return lexicon
    bins, gains = np.array(histogram).T
    cutoff_idx = np.argmax(np.cumsum(gains))
    lower_edges, upper_edges = (
        2 ** (edge / _STEPS_PER_DOUBLING) for edge in (bins, bins + 1)
    )
    bounds = lower_edges[cutoff_idx], np.append(upper_edges, 0)[cutoff_idx + 1]
    return replace(lexicon, threshold=float(np.mean(bounds)))


def _fold_and_sketch(texts: pa.Array) -> pa.Array:
    """Normalize each text and compute one hash per band of its shingles' MinHash signature."""
    shape = _N_BANDS, _HASHES_PER_BAND, 1
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64) | 1
    )
    normalized = list(map(TextNormalizer().fold, texts.to_pylist()))
    bands = []
    for text in normalized:
        words = text.encode().split(b" ")
        shifted = (words[offset:] for offset in range(min(_SHINGLE_WORDS, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64)
        bands += ((band * hashes).min(axis=1).sum() for band in multipliers)
    bands = as_lists(
        np.array(bands, np.uint64).view(np.int64), np.full(len(normalized), _N_BANDS)
    )
    return as_structs(text=pa.array(normalized, pa.string()), bands=bands)


def _normalize_entry(entry: str, normalizer: TextNormalizer) -> str:
    normalized = normalizer.fold(entry)
    return (
        normalized + SUFFIX_WILDCARD
        if normalized and entry.endswith(SUFFIX_WILDCARD)
        else normalized
    )


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton of ``(length, normalized entry, weight)``; exceptions have weight None."""
    normalizer = TextNormalizer()
    automaton = ahocorasick.Automaton()
    for entry, weight in (
        dict(lexicon.terms) | dict.fromkeys(lexicon.exceptions)
    ).items():
        if normalized := _normalize_entry(entry, normalizer):
            pattern = f" {normalized} ".removesuffix(f"{SUFFIX_WILDCARD} ")
            automaton.add_word(pattern, (len(pattern), normalized, weight))
    automaton.make_automaton()
    return automaton


class _Match(NamedTuple):
    weight: float | None
    end: int
    start: int
    entry: str


def _find_term_matches(
    padded_text: str, automaton: ahocorasick.Automaton
) -> list[_Match]:
    """Return the matches to score, in order, for a normalized text with a space at both ends."""
    raw_matches = automaton.iter(padded_text) if len(automaton) else ()
    matches = (
        _Match(weight, last + 1, last + 1 - n, entry)
        for last, (n, entry, weight) in raw_matches
    )
    best_by_start: dict[int, _Match] = {}
    exception_end = 0
    for match in sorted(matches, key=lambda m: (m.start, m.weight is not None)):
        word_end = padded_text.index(" ", match.end - 1)
        if match.weight is None:
            exception_end = max(exception_end, word_end)
        elif word_end > exception_end:
            best_by_start[match.start] = max(
                match, best_by_start.get(match.start, match)
            )
    return list(best_by_start.values())


def _match(texts: pa.Array, automaton: ahocorasick.Automaton) -> pa.Array:
    densities, matches = [], []
    for text in map(TextNormalizer().fold, texts.to_pylist()):
        term_matches = _find_term_matches(f" {text} ", automaton)
        total_weight = sum(match.weight for match in term_matches)
        densities.append(
            max(total_weight, 0.0) / math.sqrt(text.count(" ") + 1 + _PADDING_WORDS)
        )
        matches.append([match.entry for match in term_matches])
    return as_structs(
        density=pa.array(densities, pa.float64()),
        matches=pa.array(matches, pa.list_(pa.string())),
    )


def _pairs_around_terms(
    folded_texts: pa.Array, automaton: ahocorasick.Automaton
) -> pa.Array:
    """For each text, pair each scored match's words with the previous word and with the next."""
    bigrams: list[list[str]] = []
    for padded in (f" {text} " for text in folded_texts.to_pylist()):
        bigrams.append([])
        for match in _find_term_matches(padded, automaton):
            end = padded.index(" ", match.end - 1)
            prev_start = padded.rfind(" ", 0, match.start)
            next_end = padded.find(" ", end + 1)
            spans = (prev_start, end), (match.start, next_end)
            bigrams[-1] += (
                padded[left + 1 : right] for left, right in spans if 0 <= left < right
            )
    return pa.array(bigrams, pa.list_(pa.string()))
