"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. The first stage drops null, empty and short
texts, and the second drops duplicate rows. Nulls in other columns pass through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm.decontamination import drop_contaminated
from postloom.llm.quality import fit_rules, keep_good_documents
from postloom.llm.queries import (
    OWNED_BY_SOURCE,
    encode_and_check,
    load_piece_model,
    read_table,
)
from postloom.llm.secret_scan import redact_secrets
from postloom.llm.simhash import drop_near_copies
from postloom.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, incompressible or repetitive documents using rules fitted to this corpus."""
    return keep_good_documents(docs, fit_rules(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the lowest document ID in each cluster."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials, skipping widely copied examples, and recompute ``n_chars``."""
    redacted = redact_secrets(docs, OWNED_BY_SOURCE)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as its best segmentations and verify the decoding round trip."""
    return encode_and_check(docs, load_piece_model())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
