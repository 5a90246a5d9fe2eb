"""Topic coherence metrics based on document-level term co-occurrence.

``documents`` is ``(category, terms)``. ``term_lists`` has a ``category``, a short array of distinct
``top_terms``, and any other columns that identify its rows. All lists are scored in one pass.
The metrics follow Mimno et al. (2011) and Roeder et al. (2015), with whole documents as
the co-occurrence window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Avoids log(0) for terms that never co-occur.
EPSILON = 1e-12


def compute_term_pair_npmi(documents: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Compute document counts and NPMI for each list's ordered term pairs, including self-pairs."""
    pairs = term_lists.select(
        "*", F.posexplode("top_terms").alias("a", "term_a")
    ).select("*", F.posexplode("top_terms").alias("b", "term_b"))
    pairs = pairs.withColumns(
        {"term": F.least("term_a", "term_b"), "partner": F.greatest("term_a", "term_b")}
    )
    # Generate only the pairs that appear in a term list, not all pairs in a document. There is
    # one short list per topic, so broadcast them to avoid shuffling the documents.
    required_pairs = pairs.groupBy("category", "term").agg(
        F.collect_set("partner").alias("partners")
    )
    doc_terms = documents.select(
        "category", "terms", F.explode(F.array_distinct("terms")).alias("term")
    )
    cooccurrences = (
        doc_terms.join(F.broadcast(required_pairs), ["category", "term"])
        .withColumn("partner", F.explode(F.array_intersect("partners", "terms")))
        .groupBy("category", "term", "partner")
        .agg(F.count("*").alias("n_both"))
    )
    doc_counts = documents.groupBy("category").agg(F.count("*").alias("n_documents"))
    # A term's self-pair has the highest count, so the maximum is its document frequency.
    n_a, n_b = (
        F.max("n_both").over(Window.partitionBy(*term_lists.columns, p)) for p in "ab"
    )
    return (
        pairs.join(cooccurrences, ["category", "term", "partner"], "left")
        .fillna({"n_both": 0})
        .join(doc_counts, "category")
        .repartition(*term_lists.columns)
        .withColumns({"n_a": n_a, "n_b": n_b})
        .withColumn("q", F.col("n_both") / F.col("n_documents") + EPSILON)
        .withColumn(
            "npmi",
            F.expr(
                "ln(try_divide(q, (n_a / n_documents) * (n_b / n_documents))) / -ln(q)"
            ),
        )
        .drop("term", "partner")
    )


def coherence(documents: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Add ``c_v``, ``c_npmi`` and ``u_mass`` to ``term_lists``. The last two need 2+ terms."""
    key_cols = term_lists.columns
    # Order the window so that floating-point summation is deterministic across runs.
    column_sum = F.sum("npmi").over(
        Window.partitionBy(*key_cols, "b")
        .orderBy("term_a")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    per_term = (
        compute_term_pair_npmi(documents, term_lists)
        .withColumn("total", column_sum)
        .groupBy(*key_cols, "a")
        .agg(
            F.expr("sum(npmi * total) AS product"),
            F.expr("sqrt(sum(npmi * npmi) * sum(total * total)) AS norms"),
            F.expr("sum(npmi) FILTER (WHERE a < b) AS npmi"),
            F.expr(
                "sum(ln(try_divide(q, n_a / n_documents))) FILTER (WHERE a < b) AS log_ratio"
            ),
            F.expr("count_if(a < b) AS n_pairs"),
        )
    )
    return per_term.groupBy(*key_cols).agg(
        F.expr("avg(try_divide(product, norms)) AS c_v"),
        F.expr("try_divide(sum(npmi), sum(n_pairs)) AS c_npmi"),
        F.expr("try_divide(sum(log_ratio), sum(n_pairs)) AS u_mass"),
    )
