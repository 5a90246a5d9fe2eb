"""Build per-category vocabularies from documents with ``category`` and ``terms`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.features import count_terms
from postloom.operators.joins import join_lookup
from postloom.operators.ranking import top_per_key_large_n, top_per_key
from postloom.sources.scratch import materialize

MAX_VOCABULARY_SIZE = 2**18

# About ten full vocabularies. Broadcasting them avoids shuffling every term of every document.
_MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def count_term_usage(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Return term and document frequencies as ``(*group_cols, term, n_uses, n_docs)``."""
    # Explode each document's terms twice: with duplicates for n_uses, then distinct for n_docs.
    exploded_terms = F.posexplode(F.concat("terms", F.array_distinct("terms"))).alias(
        "place", "term"
    )
    return (
        documents.withColumn("n_terms", F.array_size("terms"))
        .select(*group_cols, "n_terms", exploded_terms)
        .groupBy(*group_cols, "term")
        .agg(
            F.expr("count_if(place < n_terms) AS n_uses"),
            F.expr("count_if(place >= n_terms) AS n_docs"),
        )
    )


def build_vocabulary(
    documents: DataFrame, max_size: int = MAX_VOCABULARY_SIZE
) -> DataFrame:
    """Assign ``term_index`` to each category's top ``max_size`` terms by frequency, then term."""
    ranked = rank_terms(materialize(count_term_usage(documents, "category")), max_size)
    return ranked.selectExpr(
        "category", "term", "CAST(term_index AS int)", "n_uses", "n_docs"
    )


def rank_terms(term_counts: DataFrame, max_size: int) -> DataFrame:
    """Index each category's top terms from a materialized ``(category, term, n_uses)`` table."""
    return top_per_key_large_n(
        term_counts, ["category"], [F.desc("n_uses"), "term"], max_size, "term_index"
    )


def get_top_terms(documents: DataFrame, n: int) -> DataFrame:
    """Return each category's top ``n`` terms as ``(category, top_terms)``, without ranking all."""
    occurrences = documents.select("category", F.explode("terms").alias("term"))
    counts = occurrences.groupBy("category", "term").count()
    ranked = top_per_key(counts, ["category"], [F.desc("count"), "term"], n, "rank")
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))
    return ranked.groupBy("category").agg(sorted_terms["term"].alias("top_terms"))


def build_count_vectors(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build sparse count vectors as ``(id, category, vocabulary_size, indices, counts)``.

    Out-of-vocabulary terms are dropped.
    """
    vocabulary = materialize(vocabulary.select("category", "term", "term_index"))
    sizes = vocabulary.groupBy("category").agg(F.count("*").alias("size"))
    (n_bytes,) = vocabulary.selectExpr(
        "sum(octet_length(category || term) + 32)"
    ).head()
    if (n_bytes or 0) <= _MAX_BROADCAST_BYTES:
        vocabulary = F.broadcast(vocabulary)
    entry = F.when(F.col("term_index").isNotNull(), F.struct("term_index", "tf"))
    vectors = (
        count_terms(documents, "id", "category", keep_empty=True)
        .join(vocabulary, ["category", "term"], "left")
        .groupBy("id", "category")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return join_lookup(vectors, sizes, ["category"], "left").selectExpr(
        "id",
        "category",
        "CAST(coalesce(size, 0) AS int) AS vocabulary_size",
        "entries.term_index AS indices",
        "entries.tf AS counts",
    )
