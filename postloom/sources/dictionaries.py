"""Build the text cleaning lookup tables from the four raw dictionaries."""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.functions.constants import create_literal_df
from postloom.functions.text import split_words
from postloom.sources import schemas
from postloom.sources.files import Location
from postloom.sources.line_files import read_lines, with_line_order

# (inflected suffix, base form suffix) pairs for regular verbs.
SUFFIX_RULES = (
    ("s", ""),
    ("es", ""),
    ("ed", ""),
    ("ing", ""),
    ("es", "e"),
    ("ed", "e"),
    ("ing", "e"),
    ("ies", "y"),
)

# Symbol kinds, in replacement order.
SYMBOL_KINDS = ("emoticon", "emoji")


@dataclass(frozen=True)
class Dictionaries:
    """The four raw dictionaries, for callers that do not store them in a ``Dataset``."""

    abbreviation_lines: DataFrame
    symbol_names: DataFrame
    verb_forms: DataFrame
    stop_words: DataFrame


def read_abbreviation_file(file: Location) -> DataFrame:
    """Read an acronym text file as ``(line_no, line)`` rows."""
    lines = with_line_order(read_lines(file))
    line_no = F.row_number().over(Window.partitionBy("file_name").orderBy("place"))
    return lines.select(line_no.cast("bigint").alias("line_no"), "line")


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Load MLlib's default English stop words."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return create_literal_df(spark, [(word,) for word in words], schemas.STOP_WORDS)


def parse_abbreviation_lines(lines: DataFrame) -> DataFrame:
    """Parse the acronym file's ``(line_no, line)`` rows into ``(acronym, expansion, line_no)``.

    Fields are separated by up to three tabs. Only the first comma-separated expansion is kept,
    with spaces removed so that it stays one token. Acronyms are deduplicated by keeping the entry
    with the highest line number.
    """
    fields = F.split(
        F.regexp_replace(F.regexp_replace("line", "\t{3}", "\t"), "\t{2}", "\t"), "\t"
    )
    entries = lines.select(
        F.replace(F.get(fields, 0), F.lit(" ")).alias("acronym"),
        F.replace(F.substring_index(F.get(fields, 1), ",", 1), F.lit(" ")).alias(
            "expansion"
        ),
        "line_no",
    )
    return (
        entries.filter("acronym != '' AND expansion IS NOT NULL")
        .groupBy("acronym")
        .agg(
            F.max_by("expansion", "line_no").alias("expansion"),
            F.max("line_no").alias("line_no"),
        )
    )


def build_lemma_lookup(verb_forms: DataFrame) -> DataFrame:
    """Build a ``(form, lemma)`` lookup table of the forms that differ from their lemma.

    The suffix rules are applied in reverse to the known lemmas, so each token needs one lookup
    instead of eight. Listed forms take precedence over derived ones. Ties are broken by shortest
    lemma, then lexicographic order.
    """
    rules_sql = ", ".join(
        f"('{suffix}' AS ending, '{base}' AS base)" for suffix, base in SUFFIX_RULES
    )
    derived_forms = (
        verb_forms.selectExpr("lemma", f"inline(array({rules_sql}))")
        .filter("endswith(lemma, base)")
        .selectExpr(
            "left(lemma, length(lemma) - length(base)) || ending AS form", "lemma"
        )
    )
    return (
        verb_forms.select("form", "lemma", F.lit(False).alias("derived"))
        .unionByName(derived_forms.withColumn("derived", F.lit(True)))
        .groupBy("form")
        .agg(F.expr("min_by(lemma, (derived, length(lemma), lemma)) AS lemma"))
        .filter("form != lemma")
    )


def build_symbol_replacements(symbol_names: DataFrame) -> DataFrame:
    """Build the ``(kind_no, entry_no, symbol, name)`` replacement table.

    Replacements must be applied in ``(kind_no, entry_no)`` order. Each name is normalized to a
    single token by removing commas and colons and joining its words with ``_``.
    """
    return symbol_names.select(
        F.array_position(F.lit(list(SYMBOL_KINDS)), F.col("kind")).alias("kind_no"),
        "entry_no",
        "symbol",
        F.array_join(split_words(F.translate("name", ",:", "")), "_").alias("name"),
    ).filter("kind_no > 0 AND symbol != ''")


def normalize_stop_words(stop_words: DataFrame) -> DataFrame:
    """Lowercase the stop words to match the tokenizer's output."""
    return stop_words.select(F.lower("word").alias("word"))
