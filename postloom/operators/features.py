"""Term counts and TF-IDF weights, keyed by term or by hash bucket.

A *document* is any row with a ``terms`` array.
"""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.arrays import sparse_indices, sparse_values, tally
from postloom.operators.execution import with_column_no_pushdown
from postloom.operators.joins import join_skewed_lookup
from postloom.operators.ranking import top_per_key_large_n
from postloom.sources.scratch import inline_or_materialize, materialize

N_BUCKETS = 2**18

# Terms or buckets that appear in fewer documents than this get a weight of 0.
MIN_DOC_FREQ = 100


def count_by_category(labelled: DataFrame) -> DataFrame:
    """Return ``(category, n_rows)`` for each non-null category."""
    return (
        labelled.dropna(subset="category")
        .groupBy("category")
        .agg(F.count("*").alias("n_rows"))
    )


def label_index(labelled: DataFrame) -> DataFrame:
    """Return ``(category, n_rows, label)``, indexed from 0 by descending count, then by name."""
    counts = inline_or_materialize(count_by_category(labelled))
    ranked = top_per_key_large_n(
        counts, [], [F.desc("n_rows"), "category"], counts.count(), "label"
    )
    return ranked.select("category", "n_rows", F.col("label").cast("double"))


def hash_terms(documents: DataFrame, output_col: str) -> DataFrame:
    """Add each document's term counts as a sparse ML vector of ``N_BUCKETS`` entries."""
    return HashingTF(
        inputCol="terms", outputCol=output_col, numFeatures=N_BUCKETS
    ).transform(documents)


def with_hashed_counts(documents: DataFrame) -> DataFrame:
    """Add each document's hash ``buckets``, in ascending order, and their term ``counts``."""
    hashed = with_column_no_pushdown(
        hash_terms(documents, "_vector"), "_vector", F.col("_vector")
    )
    return hashed.select(
        *documents.columns,
        sparse_indices(F.col("_vector")).alias("buckets"),
        sparse_values(F.col("_vector")).cast("array<int>").alias("counts"),
    )


def count_terms(
    documents: DataFrame, *keep_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Return ``(*keep_cols, term, tf)`` per document and distinct term, without a shuffle.

    With ``keep_empty``, a document without terms yields one row with a null term.
    """
    counts = documents.select(
        *keep_cols, F.inline_outer(tally(F.col("terms"))).alias("term", "tf")
    )
    return counts if keep_empty else counts.filter("term IS NOT NULL")


def count_buckets(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``(*keep_cols, bucket, tf)`` per document and non-empty bucket, without a shuffle."""
    pairs = F.inline(F.arrays_zip("buckets", "counts")).alias("bucket", "tf")
    return with_hashed_counts(documents).select(*keep_cols, pairs)


def compute_term_doc_freq(documents: DataFrame) -> DataFrame:
    """Return ``(term, doc_freq)``. The row with a null term holds the total document count.

    Including the total avoids a second pass and lets these tables be merged by summing.
    """
    return _compute_doc_freq(documents, F.array_distinct("terms"), "term")


def compute_bucket_doc_freq(documents: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_freq)``. The row with a null bucket holds the total document count."""
    return compute_doc_freq_from_hashed(with_hashed_counts(documents))


def compute_doc_freq_from_hashed(hashed: DataFrame) -> DataFrame:
    """Like ``compute_bucket_doc_freq``, but takes the output of ``with_hashed_counts``."""
    return _compute_doc_freq(hashed, F.col("buckets"), "bucket")


def with_idf(
    frequencies: DataFrame, key_col: str, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Add ``idf`` to a stored frequency table: ``ln((N + 1) / (doc_freq + 1))``, or 0 if rare."""
    n_documents = (
        frequencies.filter(F.col(key_col).isNull()).agg(F.sum("doc_freq")).scalar()
    )
    idf = F.log((n_documents + 1) / (F.col("doc_freq") + 1))
    return frequencies.filter(F.col(key_col).isNotNull()).withColumn(
        "idf", F.when(F.col("doc_freq") >= min_doc_freq, idf).otherwise(0.0)
    )


def compute_term_idf(
    documents: DataFrame, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return ``(term, doc_freq, idf)`` for every term in the documents."""
    return with_idf(materialize(compute_term_doc_freq(documents)), "term", min_doc_freq)


def compute_bucket_idf(
    documents: DataFrame, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return ``(bucket, doc_freq, idf)`` for every non-empty bucket."""
    return with_idf(
        materialize(compute_bucket_doc_freq(documents)), "bucket", min_doc_freq
    )


def apply_term_idf(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Add a TF-IDF ``weight`` to ``count_terms`` output. Frequent terms join without a shuffle."""
    idf_lookup = materialize(weights.filter(f"idf > 0 OR doc_freq >= {MIN_DOC_FREQ}"))
    return _with_weight(
        join_skewed_lookup(counts, idf_lookup, ["term"], "doc_freq", "left"), counts
    )


def apply_bucket_idf(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Add a TF-IDF ``weight`` to ``count_buckets`` output. Broadcasts up to ``N_BUCKETS`` rows."""
    idf_lookup = F.broadcast(weights.filter("idf > 0").select("bucket", "idf"))
    return _with_weight(counts.join(idf_lookup, "bucket", "left"), counts)


def compute_threshold_coverage(
    documents: DataFrame, key_col: str, thresholds: Sequence[int]
) -> DataFrame:
    """Compute hashed feature coverage at each minimum document frequency threshold.

    Each bucket is reduced to its document frequency and each document to its highest bucket
    frequency, so the same two aggregations cover all thresholds.
    """
    hashed = materialize(
        with_hashed_counts(documents.select(key_col, "terms")).drop("counts")
    )
    frequencies = materialize(
        _compute_doc_freq(hashed, F.col("buckets"), "bucket").filter(
            "bucket IS NOT NULL"
        )
    )
    term_counts = (
        hashed.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    bucket_stats = (
        count_buckets(term_counts.withColumn("terms", F.array("term")), "count")
        .groupBy("bucket")
        .agg(F.count("*").alias("n_terms"), F.sum("count").alias("n_uses"))
        .join(frequencies, "bucket")
    )
    # Safe to broadcast: the frequency table has at most N_BUCKETS rows.
    max_freq_per_doc = (
        hashed.select(key_col, F.explode_outer("buckets").alias("bucket"))
        .join(F.broadcast(frequencies), "bucket", "left")
        .groupBy(key_col)
        .agg(F.coalesce(F.max("doc_freq"), F.lit(0)).alias("best_freq"))
    )
    summaries = [F.expr(f"""named_struct(
                'min_doc_freq', {threshold:d},
                'n_buckets', count_if(doc_freq >= {threshold}),
                'n_terms', coalesce(sum(if(doc_freq >= {threshold}, n_terms, 0)), 0),
                'n_shared_buckets', count_if(doc_freq >= {threshold} AND n_terms > 1),
                'n_empty_docs', count_if(best_freq < {threshold}),
                'kept_share', try_divide(sum(if(doc_freq >= {threshold}, n_uses, 0)), sum(n_uses))
            )""") for threshold in thresholds]
    return (
        bucket_stats.unionByName(max_freq_per_doc, allowMissingColumns=True)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
    )


def compute_unknown_term_rates(
    posts: DataFrame, frequencies: DataFrame, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Compute per-category rates of terms that are unseen or rare in the training corpus.

    ``posts`` has ``(id, category, terms)``.
    """
    vocabulary = materialize(
        frequencies.filter("term IS NOT NULL").select("term", "doc_freq")
    )
    posts = materialize(posts.select("id", "category", "terms"))
    occurrences = posts.select("id", "category", F.explode("terms").alias("term"))
    term_stats = (
        occurrences.groupBy("category", "term")
        .agg(F.count("*").alias("n_uses"))
        .join(vocabulary, "term", "left")
        .selectExpr(
            "category",
            "n_uses",
            "if(doc_freq IS NULL, n_uses, 0) AS n_unseen",
            f"if(doc_freq < {min_doc_freq:d}, n_uses, 0) AS n_rare",
        )
    )
    # Count every post in n_blind_posts, then subtract those with a term that meets min_doc_freq.
    frequent_terms = vocabulary.filter(F.col("doc_freq") >= min_doc_freq)
    matched_posts = join_skewed_lookup(
        occurrences, frequent_terms, ["term"], "doc_freq"
    ).select("id", "category")
    post_stats = posts.selectExpr(
        "category", "1 AS n_posts", "1 AS n_blind_posts"
    ).union(matched_posts.distinct().selectExpr("category", "0", "-1"))
    count_cols = "n_posts", "n_uses", "n_unseen", "n_rare", "n_blind_posts"
    return (
        post_stats.unionByName(term_stats, allowMissingColumns=True)
        .groupBy("category")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
        .withColumn("unknown_share", F.expr("try_divide(n_unseen + n_rare, n_uses)"))
    )


def _compute_doc_freq(
    documents: DataFrame, distinct_items: Column, key_col: str
) -> DataFrame:
    items = F.explode(F.array_append(distinct_items, F.lit(None))).alias(key_col)
    return documents.select(items).groupBy(key_col).agg(F.count("*").alias("doc_freq"))


def _with_weight(joined: DataFrame, counts: DataFrame) -> DataFrame:
    weight = F.col("tf") * F.coalesce("idf", F.lit(0.0))
    return joined.select(*counts.columns, weight.alias("weight"))
