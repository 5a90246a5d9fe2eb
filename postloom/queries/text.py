"""Queries that apply the text cleaning steps to post titles, individually and as a pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.operators import cleaning
from postloom.operators.cleaning import TextCleaner
from postloom.operators.execution import repartition_small_input
from postloom.sources import dictionaries
from postloom.sources.dataset import Dataset
from postloom.sources.scratch import create_scratch_folder
from postloom.sources.tables import write_table


def parse_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the acronym dictionary, keeping each entry's source line number."""
    return dictionaries.parse_abbreviation_lines(
        Dataset(spark, data_dir).abbreviation_lines
    )


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove digits from post titles."""
    stripped_text = text.strip_digits(F.col("descriptions"))
    return Dataset(spark, data_dir).posts.select("id", stripped_text.alias("text"))


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the acronyms in each title and count the replacements."""
    data = Dataset(spark, data_dir)
    expanded_df = TextCleaner(data).expand_abbreviations(
        data.posts, F.col("descriptions"), "text", count="n_replaced"
    )
    return expanded_df.select("id", "text", "n_replaced")


def name_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the emoticons and emoji in each title with their names."""
    data = Dataset(spark, data_dir)
    replaced_text = TextCleaner(data).name_symbols(F.col("descriptions"))
    return repartition_small_input(data.posts).select("id", replaced_text.alias("text"))


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into lowercase word tokens."""
    tokens = text.tokenize(F.col("descriptions"))
    return Dataset(spark, data_dir).posts.select("id", tokens.alias("words"))


def lemmatize_verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title and reduce verbs to their base form."""
    cleaner = TextCleaner(Dataset(spark, data_dir))
    return cleaner.lemmatize(tokenize_text(spark, data_dir), F.col("words"), "words")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each tokenized title and count the removed tokens."""
    cleaner = TextCleaner(Dataset(spark, data_dir))
    filtered_df = cleaner.remove_stop_words(
        tokenize_text(spark, data_dir), F.col("words"), "kept"
    )
    return filtered_df.selectExpr(
        "id", "kept AS words", "size(words) - size(kept) AS n_removed"
    )


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all six cleaning steps to every post, write the result to a table and read it back."""
    data = Dataset(spark, data_dir)
    cleaned_df = (
        TextCleaner(data).clean(data.posts).select("id", "clean_text", "words", "terms")
    )
    return write_table(cleaned_df, create_scratch_folder(spark) / "cleaned_posts")


def abbreviation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each acronym to identify unused or harmful dictionary entries."""
    posts = Dataset(spark, data_dir).posts
    return cleaning.count_abbreviation_usage(
        posts, parse_abbreviations(spark, data_dir)
    )
