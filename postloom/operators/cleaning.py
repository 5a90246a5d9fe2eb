"""The six-step cleaning pipeline that converts raw text into the terms used by every model."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.concurrency import run_concurrently
from postloom.functions.constants import build_lookup
from postloom.functions.text import (
    replace_in_order,
    split_words,
    strip_digits,
    tokenize,
)
from postloom.operators.execution import (
    with_column_no_pushdown,
    repartition_small_input,
)
from postloom.operators.joins import join_lookup
from postloom.operators.validation import collect_at_most
from postloom.operators.vocabulary import count_term_usage
from postloom.sources import dictionaries
from postloom.sources.dataset import Dataset
from postloom.sources.dictionaries import Dictionaries

# Word dictionaries up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_ENTRIES = 200_000

# Unicode has fewer than 5,000 emoji, variants included.
MAX_SYMBOLS = 100_000


class TextCleaner:
    """Cleans text in a single pass, with no shuffle unless a dictionary is too large to inline.

    Dictionaries are loaded lazily and cached. Streaming jobs clean each micro-batch, which works
    for any dictionary size.
    """

    def __init__(
        self,
        source: Dataset | Dictionaries,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        self._source = source
        self._max_inline_entries = max_inline_entries

    def clean(self, df: DataFrame, text_col: str = "descriptions") -> DataFrame:
        """Add ``clean_text``, ``words`` and ``terms``. Null text yields null and empty arrays.

        ``clean_text`` has digits removed and acronyms and symbols expanded; ``words`` holds its
        tokens with verbs lemmatized; ``terms`` is ``words`` with stop words removed.
        """
        run_concurrently(
            lambda: self._expansions,
            lambda: self._symbols,
            lambda: self._lemmas,
            lambda: self._stop_words,
        )
        cleaned = self.expand_abbreviations(
            repartition_small_input(df), strip_digits(F.col(text_col)), "_expanded"
        )
        cleaned = cleaned.withColumn(
            "clean_text", self.name_symbols(F.col("_expanded"))
        )
        cleaned = self.lemmatize(cleaned, tokenize(F.col("clean_text")), "words")
        cleaned = self.remove_stop_words(cleaned, F.col("words"), "terms")
        return with_column_no_pushdown(cleaned, "terms", F.col("terms")).drop(
            "_expanded"
        )

    def expand_abbreviations(
        self, df: DataFrame, text: Column, output_col: str, count: str | None = None
    ) -> DataFrame:
        """Expand whole-word acronym matches and rejoin the words with single spaces.

        If ``count`` is given, add a column of that name with the number of replacements.
        """
        with_words, lookup = self._expansions.prepare(df, split_words(text))
        expanded = F.transform("_words", lambda word: F.coalesce(lookup(word), word))
        new_columns = {output_col: F.array_join(expanded, " ")}
        if count:
            matches = F.filter("_words", lambda word: lookup(word).isNotNull())
            new_columns[count] = F.coalesce(F.array_size(matches), F.lit(0))
        return _finalize_columns(with_words, new_columns)

    def name_symbols(self, text: Column) -> Column:
        """Replace emoticons, then emoji, with their names, in dictionary entry order."""
        return replace_in_order(text, self._symbols)

    def lemmatize(self, df: DataFrame, tokens: Column, output_col: str) -> DataFrame:
        """Replace the verb forms in ``tokens`` with their lemmas."""
        with_words, lookup = self._lemmas.prepare(df, tokens)
        lemmas = F.transform("_words", lambda word: F.coalesce(lookup(word), word))
        return _finalize_columns(with_words, {output_col: lemmas})

    def remove_stop_words(
        self, df: DataFrame, tokens: Column, output_col: str
    ) -> DataFrame:
        """Remove stop words from ``tokens``, preserving order and duplicates."""
        with_words, lookup = self._stop_words.prepare(df, tokens)
        return _finalize_columns(
            with_words,
            {output_col: F.filter("_words", lambda word: lookup(word).isNull())},
        )

    @cached_property
    def _expansions(self) -> "_WordDictionary":
        entries = dictionaries.parse_abbreviation_lines(self._source.abbreviation_lines)
        return _WordDictionary(
            entries.select("acronym", "expansion"), self._max_inline_entries
        )

    @cached_property
    def _symbols(self) -> list[tuple[str, str]]:
        entries = dictionaries.build_symbol_replacements(self._source.symbol_names)
        rows = collect_at_most(entries, MAX_SYMBOLS, "symbols").to_pylist()
        rows.sort(key=lambda row: (row["kind_no"], row["entry_no"]))
        return [(row["symbol"], row["name"]) for row in rows]

    @cached_property
    def _lemmas(self) -> "_WordDictionary":
        entries = dictionaries.build_lemma_lookup(self._source.verb_forms)
        return _WordDictionary(entries, self._max_inline_entries)

    @cached_property
    def _stop_words(self) -> "_WordDictionary":
        entries = dictionaries.normalize_stop_words(self._source.stop_words)
        return _WordDictionary(
            entries.withColumn("value", F.lit("")), self._max_inline_entries
        )


class _WordDictionary:
    """A ``(word, value)`` string lookup table that is applied to arrays of words."""

    def __init__(self, entries: DataFrame, max_inline_entries: int):
        self._entries = entries.toDF("word", "value")
        head = self._entries.limit(max_inline_entries + 1).collect()
        self._find = (
            build_lookup(dict(head)) if len(head) <= max_inline_entries else None
        )

    def prepare(
        self, df: DataFrame, words: Column
    ) -> tuple[DataFrame, Callable[[Column], Column]]:
        """Return ``df`` with ``words`` added as ``_words``, and a lookup function for its items."""
        df = df.withColumn("_words", words)
        if self._find is not None:
            return df, self._find
        keyed = df.withColumn("_digest", F.sha2(F.array_join("_words", " "), 256))
        exploded = keyed.select(
            "_digest", F.explode_outer("_words").alias("word")
        ).distinct()
        matches = (
            join_lookup(exploded, self._entries.distinct(), ["word"])
            .groupBy("_digest")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "value"))).alias(
                    "_hits"
                )
            )
        )
        with_matches = join_lookup(keyed, matches, ["_digest"], "left")
        return with_matches, lambda word: F.try_element_at("_hits", word)


def _finalize_columns(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    return df.withColumns(new_columns).drop("_words", "_digest", "_hits")


def count_abbreviation_usage(texts: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Count each acronym's occurrences and matching rows in the ``descriptions`` of ``texts``."""
    words = repartition_small_input(texts).select(
        split_words(strip_digits(F.col("descriptions"))).alias("terms")
    )
    usage = count_term_usage(words).toDF("acronym", "n_hits", "n_rows")
    # Spark pushes this semi join below the aggregation if the dictionary can be broadcast.
    matches = usage.join(abbreviations, "acronym", "left_semi")
    return (
        abbreviations.select("acronym", "expansion")
        .join(matches, "acronym", "left")
        .fillna(0)
    )
