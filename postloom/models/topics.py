"""Fitted per-category topic models: summaries, persistence and inference."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.arrays import argmax
from postloom.functions.constants import create_literal_df, build_lookup
from postloom.models import variational
from postloom.operators.execution import with_column_no_pushdown
from postloom.operators.validation import collect_compressed
from postloom.sources.files import Location

N_TOP_TERMS = 10

_SAVED_TERMS_SCHEMA = (
    "category string, term_index int, term string, n_uses bigint, weights array<float>"
)


@dataclass(frozen=True)
class TopicSummary:
    """The top terms and metadata needed to evaluate a model's topics."""

    category: str
    k: int
    n_documents: int
    term_lists: list[dict[str, float]]

    def top_terms(self) -> list[dict[str, float]]:
        """Return the top terms in the same format as ``TopicModel.top_terms``."""
        return self.term_lists


@dataclass(frozen=True, eq=False)
class TopicModel:
    """A latent Dirichlet allocation model. ``weights`` is a (topics, terms) pseudo-count matrix.

    Model size depends on the number of topics and the capped vocabulary, not on the corpus size.
    ``n_uses`` holds each term's corpus frequency, and ``n_terms_left_out`` is the number of terms
    that the vocabulary cap excluded in the last training run.
    """

    category: str
    vocabulary: pa.Array
    weights: np.ndarray
    n_documents: int
    n_uses: np.ndarray
    n_terms_left_out: int = 0

    @property
    def k(self) -> int:
        """The number of topics."""
        return len(self.weights)

    def term_positions(self) -> dict[str, int]:
        """Map each term to its vocabulary index."""
        return dict(zip(self.vocabulary.to_numpy(zero_copy_only=False), count()))

    def usage(self) -> pa.Table:
        """Return ``(category, term, n_uses)`` in vocabulary order."""
        categories = pa.repeat(self.category, len(self.vocabulary))
        return pa.table(
            {"category": categories, "term": self.vocabulary, "n_uses": self.n_uses}
        )

    def top_terms(self, n: int = N_TOP_TERMS) -> list[dict[str, float]]:
        """Return each topic's top ``n`` terms with their probabilities, in descending order."""
        return self.summary(variational.get_top_terms(self.weights, n)).top_terms()

    def summary(self, top_terms: list[tuple] | None = None) -> TopicSummary:
        """Build a summary, resolving the indices in ``top_terms`` against this vocabulary.

        Defaults to this model's own top terms.
        """
        term_lists = [
            dict(zip(self.vocabulary.take(indices).to_pylist(), probabilities.tolist()))
            for indices, probabilities in top_terms
            or variational.get_top_terms(self.weights, N_TOP_TERMS)
        ]
        return TopicSummary(
            self.category, len(term_lists), self.n_documents, term_lists
        )


class TopicModels:
    """A collection of topic models keyed by category."""

    def __init__(self, spark: SparkSession, models: Iterable[TopicModel]):
        self.spark = spark
        self.by_category = {model.category: model for model in models}

    def assign(self, documents: DataFrame, category_col: str = "category") -> DataFrame:
        """Score each row's ``terms`` with the model for the category in ``category_col``.

        Adds ``n_known``, the number of in-vocabulary terms; ``weights``, the topic distribution
        (all zeros if no term is known); and ``topic``, the dominant topic. All three are null for
        categories without a model. Scores all categories in one pass, in batch or streaming mode.
        """
        inferred = with_column_no_pushdown(
            documents, "_topics", self._infer(category_col, "terms")
        )
        return inferred.select(*documents.columns, "_topics.*").withColumn(
            "topic", argmax(F.col("weights"))
        )

    def n_topics(self, category: Column) -> Column:
        """Return the number of topics in the category's model, or null if it has no model."""
        return build_lookup(
            {name: model.k for name, model in self.by_category.items()}, "int"
        )(category)

    def top_terms(self, n: int = N_TOP_TERMS) -> DataFrame:
        """Return ``(category, topic, rank, term, weight)`` for each topic's top ``n`` terms."""
        rows = [
            (name, topic, rank, term, weight)
            for name, model in self.by_category.items()
            for topic, terms in enumerate(model.top_terms(n))
            for rank, (term, weight) in enumerate(terms.items(), start=1)
        ]
        schema = "category string, topic int, rank int, term string, weight double"
        return create_literal_df(self.spark, rows, schema)

    def topic_words(self) -> DataFrame:
        """Return ``(category, topic, topic_words)`` with the top terms as a display string."""
        rows = [
            (name, topic, ", ".join(terms))
            for name, model in self.by_category.items()
            for topic, terms in enumerate(model.top_terms())
        ]
        return create_literal_df(
            self.spark, rows, "category string, topic int, topic_words string"
        )

    def save(self, folder: Location) -> None:
        """Save vocabularies and weights to a new folder, as a table with one row per term."""

        def write(target: Location) -> None:
            doc_counts = {
                name: model.n_documents for name, model in self.by_category.items()
            }
            excluded_counts = {
                name: model.n_terms_left_out for name, model in self.by_category.items()
            }
            (target / "models.json").write_json(
                {"n_documents": doc_counts, "left_out": excluded_counts}
            )
            if self.by_category:
                terms = pa.concat_tables(
                    map(_model_to_table, self.by_category.values())
                )
                self.spark.createDataFrame(terms).write.parquet((target / "terms").path)

        folder.publish(write)

    @classmethod
    def load(cls, folder: Location) -> "TopicModels":
        metadata = (folder / "models.json").read_json()
        doc_counts = metadata["n_documents"]
        excluded_counts = metadata.get("left_out", {})
        if not doc_counts:
            return cls(folder.spark, [])
        terms_df = folder.spark.read.schema(_SAVED_TERMS_SCHEMA).parquet(
            (folder / "terms").path
        )
        terms = collect_compressed(terms_df)
        models = (
            _model_from_table(terms, name, n, excluded_counts.get(name, 0))
            for name, n in doc_counts.items()
        )
        return cls(folder.spark, models)

    @cached_property
    def _infer(self) -> Callable[..., Column]:
        """The Arrow UDF used by ``assign``. It scores each batch one category at a time."""
        broadcast_models = self.spark.sparkContext.broadcast(
            {
                m.category: (m.term_positions(), m.weights)
                for m in self.by_category.values()
            }
        )

        @F.arrow_udf("n_known int, weights array<float>")
        def infer(categories: pa.Array, terms: pa.Array) -> pa.Array:
            counts = [pa.array([], pa.int32())]
            distributions = [pa.array([], pa.list_(pa.float32()))]
            result_indices = np.full(len(terms), -1)
            for name, (vocabulary, weights) in broadcast_models.value.items():
                row_indices = pc.indices_nonzero(pc.equal(categories, name))
                tokens, lengths = variational.encode(
                    terms.take(row_indices), vocabulary
                )
                result_indices[row_indices.to_numpy()] = sum(
                    map(len, counts)
                ) + np.arange(len(row_indices))
                counts.append(pa.array(lengths, pa.int32()))
                matrix = variational.infer_topic_distributions(weights, tokens, lengths)
                distributions.append(variational.as_lists(matrix))
            take_indices = pa.array(result_indices, mask=result_indices < 0)
            columns = [
                pa.concat_arrays(chunks).take(take_indices)
                for chunks in (counts, distributions)
            ]
            return pa.StructArray.from_arrays(columns, names=["n_known", "weights"])

        return infer


def _model_to_table(model: TopicModel) -> pa.Table:
    term_indices = pa.array(np.arange(len(model.vocabulary), dtype=np.int32))
    table = model.usage().append_column("term_index", term_indices)
    return table.append_column("weights", variational.as_lists(model.weights.T))


def _model_from_table(
    terms: pa.Table, category: str, n_documents: int, n_excluded: int
) -> TopicModel:
    table = terms.filter(pc.field("category") == category).sort_by("term_index")
    weights = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    # If the model was saved without term counts, estimate them as the weights minus the prior.
    estimated_counts = pa.array(np.rint(weights.sum(axis=1) - 1).astype(np.int64))
    n_uses = pc.coalesce(table["n_uses"], estimated_counts).to_numpy()
    vocabulary = table["term"].combine_chunks()
    return TopicModel(
        category, vocabulary, weights.T.copy(), n_documents, n_uses, n_excluded
    )
