"""Update persisted document frequencies incrementally, without reprocessing earlier texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators import features
from postloom.operators.cleaning import TextCleaner
from postloom.sources.files import Location
from postloom.sources.tables import TableSet


class DocumentFrequencies:
    """Document frequencies, total document count and processed file names, persisted together."""

    def __init__(self, store_dir: Location):
        self._tables = TableSet(
            store_dir,
            {
                "counts": "term string, old_freq bigint, doc_freq bigint",
                "files": "file_name string",
            },
        )

    def start_from(self, documents: DataFrame) -> None:
        """Initialize the counts from ``documents``. Does nothing if already initialized."""
        counts = features.compute_term_doc_freq(documents).withColumn(
            "old_freq", F.lit(0)
        )
        self._tables.replace({"counts": counts, "files": None}, label="start")

    def add_files(self, records: DataFrame, cleaner: TextCleaner) -> None:
        """Merge ``(file_name, descriptions)`` from complete files, skipping processed files."""
        processed_files = self._tables.read("files")
        new_documents = cleaner.clean(
            records.join(processed_files, "file_name", "left_anti")
        )
        counts = (
            self._tables.read("counts")
            .withColumn("old_freq", F.col("doc_freq"))
            .unionByName(
                features.compute_term_doc_freq(new_documents).withColumn(
                    "old_freq", F.lit(0)
                )
            )
            .groupBy("term")
            .agg(
                F.sum("old_freq").alias("old_freq"), F.sum("doc_freq").alias("doc_freq")
            )
        )
        files = processed_files.union(records.select("file_name")).distinct()
        self._tables.replace({"counts": counts, "files": files})

    def weights(self, min_doc_freq: int = features.MIN_DOC_FREQ) -> DataFrame:
        """Return IDF weights as ``(term, old_freq, doc_freq, idf, newly_weighted)``.

        ``old_freq`` is the document frequency before the last merge.
        """
        crossed_threshold = (F.col("old_freq") < min_doc_freq) & (
            F.col("doc_freq") >= min_doc_freq
        )
        weights = features.with_idf(self._tables.read("counts"), "term", min_doc_freq)
        return weights.withColumn("newly_weighted", crossed_threshold)
