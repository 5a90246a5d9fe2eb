"""The category classifier: hashed TF-IDF features and multinomial logistic regression."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, MatrixUDT, Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.concurrency import run_concurrently
from postloom.functions.constants import nested_literal, build_lookup
from postloom.models.joint_regression import LinearFit, count_correct, fit_jointly
from postloom.operators import features
from postloom.operators.validation import collect_at_most
from postloom.sources.files import Location
from postloom.sources.scratch import create_scratch_folder, scratch_scope

MAX_ITERATIONS = 100

# Capped because every task holds one coefficient per class and feature.
MAX_CLASSES = 1_000

# Slicing costs one operation per selected bucket for every row, so it stops paying off above this.
_MAX_BUCKETS_TO_PICK = features.N_BUCKETS // 8

# Smaller tasks cost more to schedule than to run.
_ROWS_PER_TASK = 8_000

# Maximum total coefficients across the penalties that are fitted in the same pass (64 MB).
_MAX_COEFFICIENTS_PER_PASS = 2**23

# The saved-model schema for this MLlib version. Later versions can load models from earlier ones.
_SAVED_BY_VERSION = "4.1.0"
_SAVED_REGRESSION = (
    StructType()
    .add("numClasses", "integer")
    .add("numFeatures", "integer")
    .add("interceptVector", VectorUDT())
    .add("coefficientMatrix", MatrixUDT())
    .add("isMultinomial", "boolean")
)


class Penalty(NamedTuple):
    """An elastic-net penalty of strength ``reg``, of which ``l1_share`` is L1 and the rest L2."""

    reg: float
    l1_share: float

    @property
    def zeroes_everything(self) -> bool:
        """Whether all coefficients are 0 at the optimum, regardless of the data.

        At 0, a coefficient's gradient is the covariance of a unit-variance feature with a class
        indicator, which cannot exceed 0.5.
        """
        return self.reg * self.l1_share >= 0.5


TUNED_PENALTY = Penalty(reg=0.1, l1_share=0.0)


@dataclass(frozen=True)
class FeatureWeights:
    """Hash buckets with nonzero weight, in ascending order, and their inverse document frequencies.

    Zero-weight buckets cannot affect the model. ``compact`` vectors omit them, which reduces the
    number of coefficients sent to and from every task in each iteration.
    """

    buckets: list[int]
    idf: list[float]
    compact: bool

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the TF-IDF vector column ``features``, unless there are no weighted buckets."""
        if not self.buckets:
            return documents
        hashed_df = features.hash_terms(documents, "_hashed")
        if self.compact:
            slicer = VectorSlicer(
                inputCol="_hashed", outputCol="_counts", indices=self.buckets
            )
            counts_df = slicer.transform(hashed_df)
            idf = self.idf
        else:
            counts_df = hashed_df.withColumnRenamed("_hashed", "_counts")
            idf = Vectors.sparse(features.N_BUCKETS, self.buckets, self.idf).toArray()
        idf_scaler = ElementwiseProduct(
            inputCol="_counts", outputCol="features", scalingVec=Vectors.dense(idf)
        )
        return idf_scaler.transform(counts_df).drop("_hashed", "_counts")


@dataclass(frozen=True)
class CategoryClassifier:
    """A fitted classifier. Always predicts the majority class if ``regression`` is None."""

    class_sizes: dict[str, int]
    weights: FeatureWeights
    min_doc_freq: int
    penalty: Penalty
    regression: LogisticRegressionModel | None

    @property
    def classes(self) -> list[str]:
        """The class names in label order, largest class first."""
        return list(self.class_sizes)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``label_name``, the class predicted from ``terms``, and its ``probability``."""
        return self.label(self.weights.transform(documents)).drop("features")

    def label(self, features_df: DataFrame) -> DataFrame:
        """Like ``predict``, but for rows already featurized by ``weights.transform``."""
        if self.regression is None:
            sizes = self.class_sizes.values()
            scored_df, label = features_df, F.lit(0)
            probability = F.lit(max(sizes) / sum(sizes) if sizes else None).cast(
                "double"
            )
        else:
            scored_df = self.regression.transform(features_df)
            label = F.col("_label").cast("int")
            probability = F.array_max(vector_to_array("_probabilities"))
        label_name = F.get(nested_literal(self.classes, "array<string>"), label)
        labelled_df = scored_df.withColumns(
            {"label_name": label_name, "probability": probability}
        )
        return labelled_df.drop("_scores", "_probabilities", "_label")

    def save(self, folder: Location) -> None:
        """Save the class names, feature weights, settings and regression model to a new folder."""

        def write(target: Location) -> None:
            if self.regression is not None:
                self.regression.save((target / "regression").path)
            metadata = {
                "class_sizes": list(self.class_sizes.items()),
                "weights": asdict(self.weights),
                "min_doc_freq": self.min_doc_freq,
                "penalty": self.penalty._asdict(),
                "has_regression": self.regression is not None,
            }
            (target / "classifier.json").write_json(metadata)

        folder.publish(write)

    @classmethod
    def load(cls, folder: Location) -> "CategoryClassifier":
        metadata = (folder / "classifier.json").read_json()
        regression = None
        if metadata["has_regression"]:
            regression = LogisticRegressionModel.load((folder / "regression").path)
        return cls(
            dict(metadata["class_sizes"]),
            FeatureWeights(**metadata["weights"]),
            metadata["min_doc_freq"],
            Penalty(**metadata["penalty"]),
            regression,
        )


class TrainingSet:
    """Labelled ``(category, terms)`` rows and the counts shared by all models fitted on them.

    The documents are read several times, so they should be materialized or cached. To reuse work
    across training sets, pass their ``features.with_hashed_counts`` output as ``hashed_df`` and
    their ``(bucket, doc_freq)`` rows as ``doc_freq_df``.
    """

    def __init__(
        self,
        documents: DataFrame,
        hashed_df: DataFrame | None = None,
        doc_freq_df: DataFrame | None = None,
    ):
        self._documents = documents.select("category", "terms")
        self._hashed = (
            features.with_hashed_counts(self._documents)
            if hashed_df is None
            else hashed_df
        )
        if doc_freq_df is None:
            doc_freq_df = features.compute_doc_freq_from_hashed(self._hashed).dropna()
        # Safe to collect: there are at most N_BUCKETS document frequencies.
        self.class_sizes, doc_freqs = run_concurrently(
            lambda: class_sizes(self._documents),
            lambda: doc_freq_df.toArrow().sort_by("bucket"),
        )
        self._doc_freq = dict(
            zip(doc_freqs["bucket"].to_pylist(), doc_freqs["doc_freq"].to_pylist())
        )

    def feature_weights(self, min_doc_freq: int) -> FeatureWeights:
        """Compute IDF weights for buckets in at least ``min_doc_freq`` documents, but not all."""
        n_rows = sum(self.class_sizes.values())
        doc_freqs = {
            bucket: n
            for bucket, n in self._doc_freq.items()
            if min_doc_freq <= n < n_rows
        }
        idf = [math.log((n_rows + 1) / (n + 1)) for n in doc_freqs.values()]
        return FeatureWeights(
            list(doc_freqs), idf, compact=len(doc_freqs) <= _MAX_BUCKETS_TO_PICK
        )

    def holds_up_to(self, fit: LinearFit) -> float:
        """Return the highest ``min_doc_freq`` at which a fit on these documents is still optimal.

        Removing buckets whose coefficients are already zero cannot change the fit.
        """
        doc_freqs = (self._doc_freq[bucket] for bucket in fit.used_features())
        return min(doc_freqs, default=math.inf)

    def fit(
        self,
        min_doc_freq: int = features.MIN_DOC_FREQ,
        penalty: Penalty = TUNED_PENALTY,
    ) -> CategoryClassifier:
        """Fit one classifier.

        Without compact vectors, MLlib's estimator would collect eight bytes per class and bucket in
        every iteration, even for zero-weight buckets. In that case ``fit_each`` is used instead,
        as it reaches the same minimum while collecting far less data.
        """
        weights = self.feature_weights(min_doc_freq)
        regression = None
        if (
            weights.buckets
            and len(self.class_sizes) > 1
            and not penalty.zeroes_everything
        ):
            if weights.compact:
                examples = build_training_examples(
                    weights.transform(self._documents), self.class_sizes
                )
                examples = examples.coalesce(tasks_per_fit(self.class_sizes))
                regression = build_logistic_regression(penalty).fit(examples)
            else:
                (fit,) = self.fit_each(min_doc_freq, [penalty], at_once=1)
                regression = _to_mllib_model(
                    self._documents.sparkSession, fit, weights, penalty
                )
        return CategoryClassifier(
            self.class_sizes, weights, min_doc_freq, penalty, regression
        )

    def fit_each(
        self, min_doc_freq: int, penalties: Sequence[Penalty], at_once: int
    ) -> list[LinearFit]:
        """Fit one model per penalty, in batches of ``at_once`` that share passes over the data."""
        buckets = self.feature_weights(min_doc_freq).buckets
        sizes = list(self.class_sizes.values())
        examples = self._counted_examples(self._hashed)
        fits = []
        for start in range(0, len(penalties), at_once):
            batch = penalties[start : start + at_once]
            fits += fit_jointly(examples, buckets, sizes, batch, MAX_ITERATIONS)
        return fits

    def count_correct(
        self, fits: Sequence[LinearFit], hashed_df: DataFrame
    ) -> list[tuple[int, int]]:
        """Return ``(n_rows, n_correct)`` on ``hashed_df`` for each result of ``fit_each``."""
        return count_correct(self._counted_examples(hashed_df), fits)

    def _counted_examples(self, hashed_df: DataFrame) -> DataFrame:
        labelled_df = build_training_examples(hashed_df, self.class_sizes)
        return labelled_df.selectExpr(
            "int(label) AS label", "buckets AS indices", "counts"
        )


def class_sizes(labelled_df: DataFrame) -> dict[str, int]:
    """Return the row count per category, in the order of ``features.label_index``."""
    sizes = collect_at_most(
        features.count_by_category(labelled_df), MAX_CLASSES, "classes"
    )
    sizes = sizes.sort_by([("n_rows", "descending"), ("category", "ascending")])
    return dict(zip(sizes["category"].to_pylist(), sizes["n_rows"].to_pylist()))


def build_training_examples(features_df: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Replace ``category`` and ``terms`` with a numeric ``label``."""
    label = build_lookup({name: idx for idx, name in enumerate(sizes)}, "double")(
        F.col("category")
    )
    return features_df.withColumn("label", label).drop("category", "terms")


def tasks_per_fit(sizes: dict[str, int]) -> int:
    """Return the maximum number of tasks worth scheduling per iteration for these class sizes."""
    return sum(sizes.values()) // _ROWS_PER_TASK + 1


def max_penalties_per_pass(n_classes: int, n_features: int) -> int:
    """Return how many penalties can share one pass within a task's memory budget."""
    return max(_MAX_COEFFICIENTS_PER_PASS // max(n_classes * n_features, 1), 1)


def build_logistic_regression(penalty: Penalty) -> LogisticRegression:
    """Build the estimator, with intercepts and the penalty applied to unit-variance features."""
    return LogisticRegression(
        family="multinomial",
        regParam=penalty.reg,
        elasticNetParam=penalty.l1_share,
        maxIter=MAX_ITERATIONS,
        rawPredictionCol="_scores",
        probabilityCol="_probabilities",
        predictionCol="_label",
    )


@scratch_scope()
def _to_mllib_model(
    spark: SparkSession, fit: LinearFit, weights: FeatureWeights, penalty: Penalty
) -> LogisticRegressionModel:
    """Convert ``fit`` to an MLlib model over the IDF-weighted vectors.

    The only way to build one from coefficients is to write them in MLlib's format and load them.
    The matrix is dense, so scoring cost scales with the row's entries rather than the matrix's.
    """
    n_classes = len(fit.intercepts)
    n_features = features.N_BUCKETS
    coefficients = np.zeros((n_features, n_classes))
    coefficients[weights.buckets] = fit.coefficients / np.array(weights.idf)[:, None]
    matrix = DenseMatrix(n_classes, n_features, coefficients.ravel())
    row = (
        n_classes,
        n_features,
        Vectors.dense(fit.intercepts - fit.intercepts.mean()),
        matrix,
        True,
    )

    folder = create_scratch_folder(spark)
    estimator = build_logistic_regression(penalty)
    model_df = spark.createDataFrame([row], _SAVED_REGRESSION)
    model_df.coalesce(1).write.parquet((folder / "data").path)
    metadata = {
        "class": "org.apache.spark.ml.classification.LogisticRegressionModel",
        "timestamp": 0,
        "sparkVersion": _SAVED_BY_VERSION,
        "uid": estimator.uid,
        "paramMap": {
            param.name: value for param, value in estimator.extractParamMap().items()
        },
        "defaultParamMap": {},
    }
    (folder / "metadata" / "part-00000").write_json(metadata)
    return LogisticRegressionModel.load(folder.path)
