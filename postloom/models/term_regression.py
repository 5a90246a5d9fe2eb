"""Fit the classifier to convergence on vocabulary terms instead of hashed features.

Used for model inspection: how regularization affects the loss, and what each term contributes.
Every training task already holds one value per class and weighted term, so the vocabulary is
broadcast too. Documents are then vectorized within their partitions, without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.concurrency import run_concurrently
from postloom.functions.arrays import sparse_indices, sparse_values
from postloom.functions.constants import nested_literal, create_literal_df
from postloom.models.classifier import (
    Penalty,
    class_sizes,
    build_logistic_regression,
    max_penalties_per_pass,
    tasks_per_fit,
    build_training_examples,
)
from postloom.models.joint_regression import fit_jointly
from postloom.models.variational import as_lists, encode
from postloom.operators import features
from postloom.operators.ranking import top_per_key_large_n
from postloom.sources.scratch import materialize, create_scratch_folder

INTERCEPT = "(intercept)"

_MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class _Fit:
    loss: float
    intercepts: np.ndarray
    coefficients: np.ndarray


class TermRegression:
    """Logistic regression on materialized ``(category, terms)``, with per-term TF-IDF features."""

    def __init__(self, documents: DataFrame, min_doc_freq: int = features.MIN_DOC_FREQ):
        self._spark = documents.sparkSession
        self.class_sizes, idf_df = run_concurrently(
            lambda: class_sizes(documents),
            lambda: features.compute_term_idf(documents, min_doc_freq),
        )
        # A term that appears in every document has an IDF of 0, so no remaining feature is constant.
        weighted_terms = idf_df.filter("idf > 0")
        self.n_terms = weighted_terms.count()
        indexed_terms = top_per_key_large_n(
            weighted_terms, [], ["term"], self.n_terms, "index"
        )
        self._terms = materialize(
            indexed_terms.withColumn("index", F.col("index").cast("int"))
        )
        self._encoded = self._encode(documents)
        self._examples = self._encoded.selectExpr(
            "int(label) AS label", "indices", "counts"
        )

    def losses(self, penalties: Sequence[Penalty]) -> DataFrame:
        """Return the minimum regularized mean log loss as ``(reg, l1_share, n_features, loss)``."""
        sizes, fits = list(self.class_sizes.values()), []
        batch_size = max_penalties_per_pass(len(sizes), self.n_terms)
        for start in range(0, len(penalties), batch_size):
            batch = penalties[start : start + batch_size]
            fits += fit_jointly(
                self._examples, range(self.n_terms), sizes, batch, _MAX_ITERATIONS
            )
        return create_literal_df(
            self._spark,
            [
                (*penalty, self.n_terms, fit.loss)
                for penalty, fit in zip(penalties, fits)
            ],
            "reg double, l1_share double, n_features int, loss double",
        )

    def coefficients(self, penalty: Penalty) -> DataFrame:
        """Return standardized coefficients as ``(category, term, feature_sd, coefficient)``."""
        examples = self._store_vectors().coalesce(tasks_per_fit(self.class_sizes))
        pairs = F.arrays_zip(
            sparse_indices(F.col("features")), sparse_values(F.col("features"))
        )
        entries = examples.select(F.inline(pairs).alias("index", "value"))
        fit = self._fit(examples, penalty)
        n_documents = sum(self.class_sizes.values())
        by_term = {
            "index": np.arange(self.n_terms),
            "by_class": as_lists(fit.coefficients.T),
        }
        sum_of_squares = F.expr(
            f"sum(value * value) - pow(sum(value), 2) / {n_documents}"
        )
        stddev = F.sqrt(sum_of_squares / (n_documents - 1)).alias("feature_sd")
        category = F.get(
            nested_literal(list(self.class_sizes), "array<string>"), "label"
        )
        term_coefficients = (
            self._terms.join(entries.groupBy("index").agg(stddev), "index")
            .join(self._spark.createDataFrame(pa.table(by_term)), "index")
            .select(
                "term", "feature_sd", F.posexplode("by_class").alias("label", "raw")
            )
            .select(category, "term", "feature_sd", F.expr("raw * feature_sd"))
        )
        intercepts = [
            (c, INTERCEPT, None, b) for c, b in zip(self.class_sizes, fit.intercepts)
        ]
        schema = "category string, term string, feature_sd double, coefficient double"
        return create_literal_df(self._spark, intercepts, schema).union(
            term_coefficients
        )

    def _encode(self, documents: DataFrame) -> DataFrame:
        """Encode each document as ``(label, indices, counts, weights)``, in term index order."""
        idf_table = (
            self._terms.select("index", "term", "idf").toArrow().sort_by("index")
        )
        term_to_index = {
            term: index for index, term in enumerate(idf_table["term"].to_pylist())
        }
        lookup_bc = self._spark.sparkContext.broadcast(
            (term_to_index, idf_table["idf"].to_numpy())
        )

        def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, idf = lookup_bc.value
            for batch in batches:
                tokens, lengths = encode(batch["text"], vocabulary)
                starts = np.arange(len(batch) + 1) * len(idf)
                cells, counts = np.unique(
                    starts[:-1].repeat(lengths) + tokens, return_counts=True
                )
                offsets, indices = np.searchsorted(cells, starts), cells % len(idf)
                arrays = (
                    indices.astype(np.int32),
                    counts.astype(np.int32),
                    counts * idf[indices],
                )
                columns = [
                    batch["label"],
                    *(pa.ListArray.from_arrays(offsets, a) for a in arrays),
                ]
                yield pa.record_batch(
                    columns, names=["label", "indices", "counts", "weights"]
                )

        texts = documents.selectExpr("category", "terms AS text")
        schema = (
            "label double, indices array<int>, counts array<int>, weights array<double>"
        )
        return build_training_examples(texts, self.class_sizes).mapInArrow(
            vectorize, schema
        )

    def _store_vectors(self) -> DataFrame:
        """Materialize ``(label, features)``, writing features in the sparse ML vector layout."""
        vector_expr = f"""named_struct(
            'type', 0Y, 'size', {self.n_terms}, 'indices', indices, 'values', weights
        ) AS features"""
        path = (create_scratch_folder(self._spark) / "examples").path
        self._encoded.selectExpr("label", vector_expr).write.parquet(path)
        schema = StructType().add("label", "double").add("features", VectorUDT())
        return self._spark.read.schema(schema).parquet(path)

    def _fit(self, examples: DataFrame, penalty: Penalty) -> _Fit:
        priors = [n / sum(self.class_sizes.values()) for n in self.class_sizes.values()]
        entropy = math.fsum(-prior * math.log(prior) for prior in priors)
        intercepts_only = _Fit(
            entropy, np.log(priors), np.zeros((len(priors), self.n_terms))
        )
        if not self.n_terms or len(priors) < 2 or penalty.zeroes_everything:
            return intercepts_only
        estimator = (
            build_logistic_regression(penalty)
            .setMaxIter(_MAX_ITERATIONS)
            .setTol(_TOLERANCE)
        )
        model = estimator.fit(examples)
        fitted = _Fit(
            model.summary.objectiveHistory[-1],
            model.interceptVector.toArray(),
            model.coefficientMatrix.toArray(),
        )
        # If the penalty zeroes every coefficient, the optimizer only approaches the exact solution.
        return fitted if fitted.loss < entropy else intercepts_only
