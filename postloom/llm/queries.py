"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``benchmark`` (``item_id``,
``text``), ``labels`` (``doc_id``, ``toxic``) and ``pages`` (``page_id``, ``url``, ``html``). Every
query returns one row per document or page.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm.decontamination import find_leaks
from postloom.llm.frames import repartition_small_result, sanitize_text
from postloom.llm.html_extraction import extract_main_text
from postloom.llm.piece_lattice import PieceModel
from postloom.llm.quality import assess_quality, fit_rules
from postloom.llm.secret_scan import BASE_DETECTORS, OwnershipConfig, scan_secrets
from postloom.llm.segmentation import decode, encode
from postloom.llm.sharding import ShardedTable
from postloom.llm.simhash import group_near_copies
from postloom.llm.substring_dedup import remove_repeated_passages
from postloom.llm.suffix_dedup import remove_repeated_bytes
from postloom.llm.toxicity import learn_lexicon, score_toxicity
from postloom.operators.execution import repartition_small_input
from postloom.sources.scratch import create_scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# ``documents`` has no repository column, so each document is a repository owned by its source.
OWNED_BY_SOURCE = OwnershipConfig(owner="source", repository="doc_id")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if it is too small to be split."""
    return repartition_small_input(
        spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials.

    ``n_assign``, ``n_access`` and ``n_hex`` count the matches of the three base detectors, and
    ``base_sha256`` is the hash of their spans, formatted as comma-separated ``kind:start:end``.
    ``spans`` lists those matches plus any from the other detectors that are classified as live.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    base_findings = F.filter("findings", lambda f: f["kind"].isin(base_kinds))
    reported = F.filter(
        "findings", lambda f: f["kind"].isin(base_kinds) | (f["verdict"] == "live")
    )
    return scan_secrets(
        read_table(spark, data_dir, "documents"), OWNED_BY_SOURCE
    ).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(reported).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
        "findings",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 64 MiB of text and return the shard assignments."""
    table = ShardedTable(create_scratch_folder(spark) / "shards")
    table.write(read_table(spark, data_dir, "documents"))
    return table.read().select(
        "doc_id", "n_bytes", "shard", "depth", "shard_rows", "shard_bytes"
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations; see ``encode_and_check``."""
    return encode_and_check(
        read_table(spark, data_dir, "documents"), load_piece_model()
    )


def encode_and_check(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``encode``, adding ``n_tokens`` and a check that the ids decode to the original text."""
    return encode(documents, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        (decode(F.col("ids"), model) == sanitize_text()).alias("round_trip"),
        "score",
        "ids",
        "alternatives",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and list the benchmark items in each document, verbatim or with changed values."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "contaminated", "leaks")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word windows against earlier documents and report the removed spans.

    ``kept_sha256`` is the hash of the remaining words joined by single spaces.
    """
    documents = read_table(spark, data_dir, "documents")
    single_spaced = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return repartition_small_result(remove_repeated_passages(documents)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
        "spans",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings and report the removed spans and a hash of the remainder."""
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return repartition_small_result(
        remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    ).select("doc_id", "n_bytes", "n_removed", "n_spans", digest, "spans")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the 20% ``held_out`` split."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = learn_lexicon(documents, labels.filter(~held_out))
    return score_toxicity(documents, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "matches"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash of four-word shingles, within a Hamming distance of 4."""
    return repartition_small_result(
        group_near_copies(read_table(spark, data_dir, "documents"))
    ).select("doc_id", "fingerprint", "component_id", "n_members")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, compression ratio and filter result."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    documents = read_table(spark, data_dir, "documents")
    return assess_quality(documents, fit_rules(documents)).select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "ratio"
    )
