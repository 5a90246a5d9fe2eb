"""Access to the input tables, stored in one folder as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from postloom.sources import schemas


class _InputTable:
    """A descriptor that reads the Parquet table named after its attribute with a given schema."""

    def __init__(self, schema: str):
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, data: "Dataset", owner: type) -> DataFrame:
        return data.spark.read.schema(self.schema).parquet(
            f"{data.folder}/{self.name}.parquet"
        )


class Dataset:
    """The input tables. Each is read on access, so unused tables do not need to exist."""

    corpus_lines = _InputTable(schemas.CORPUS_LINES)
    labelled_texts = _InputTable(schemas.LABELLED_TEXTS)
    boards = _InputTable(schemas.BOARDS)
    listing_pulls = _InputTable(schemas.LISTING_PULLS)
    ingest_marks = _InputTable(schemas.INGEST_MARKS)
    posts = _InputTable(schemas.POSTS)
    user_posts = _InputTable(schemas.USER_POSTS)
    user_pulls = _InputTable(schemas.USER_PULLS)
    linked_pages = _InputTable(schemas.LINKED_PAGES)
    embeddings = _InputTable(schemas.EMBEDDINGS)
    abbreviation_lines = _InputTable(schemas.ABBREVIATION_LINES)
    symbol_names = _InputTable(schemas.SYMBOL_NAMES)
    verb_forms = _InputTable(schemas.VERB_FORMS)
    stop_words = _InputTable(schemas.STOP_WORDS)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
