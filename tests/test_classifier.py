import pickle
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix
from postloom.models import joint_regression
from postloom.models.classifier import (
    TUNED_PENALTY,
    CategoryClassifier,
    Penalty,
    TrainingSet,
    build_logistic_regression,
    build_training_examples,
)
from postloom.models.term_regression import TermRegression
from postloom.operators.features import N_BUCKETS
from postloom.plans import classification
from postloom.sources.scratch import materialize
from tests.support import assert_same_rows, executed_plan, make_df, collect_dicts

DOCUMENTS_SCHEMA = "category string, terms array<string>"


@pytest.fixture(scope="module")
def documents(awkward):
    return materialize(
        classification.prepare_labelled_documents(
            awkward.labelled_texts, awkward.cleaner()
        )
    )


@pytest.fixture(scope="module")
def classifier(documents) -> CategoryClassifier:
    return TrainingSet(documents).fit()


def _class_counts(data) -> Counter:
    return Counter({row["category"]: row["n_rows"] for row in data.sql("label_index")})


def test_dropping_zero_weight_buckets_does_not_change_model(documents):
    three_class_df = documents.filter(
        "category IN ('Business', 'Sports', 'World')"
    ).coalesce(1)
    full_model = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="counts"),
            IDF(inputCol="counts", outputCol="features", minDocFreq=100),
            StringIndexer(inputCol="category", outputCol="label"),
            LogisticRegression(regParam=0.1),
        ]
    ).fit(three_class_df)
    scored_df = full_model.transform(three_class_df).select(
        "tag_id", vector_to_array("probability")
    )
    expected = dict(scored_df.collect())

    compact_model = TrainingSet(three_class_df).fit()
    assert (
        compact_model.classes == full_model.stages[2].labels
        and compact_model.regression is not None
    )
    for row in collect_dicts(compact_model.predict(three_class_df)):
        probabilities = expected[row["tag_id"]]
        label_prob = probabilities[compact_model.classes.index(row["label_name"])]
        assert (label_prob, row["probability"]) == pytest.approx(
            [max(probabilities)] * 2, abs=1e-4
        )


def test_corpus_with_many_weighted_buckets_uses_full_feature_space(spark):
    terms_expr = "transform(sequence(1, 2000), n -> concat(id % 20, '_', n)) AS terms"
    df = spark.range(40, numPartitions=1).selectExpr(
        "string(id % 2) AS category", terms_expr
    )
    full_model = TrainingSet(df).fit(min_doc_freq=2)
    assert (
        full_model.regression.numFeatures == N_BUCKETS > len(full_model.weights.buckets)
    )
    assert full_model.predict(df).filter("label_name = category").count() == 40


def test_full_feature_fit_collects_two_bytes_per_class_and_weighted_bucket(
    spark, monkeypatch
):
    terms_expr = "transform(sequence(1, 2000), n -> concat(id % 20, '_', n)) AS terms"
    df = spark.range(40, numPartitions=1).selectExpr(
        "string(id % 4) AS category", terms_expr
    )
    original_collect, result_sizes = RDD.collect, []

    def collect_spy(rdd):
        result = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: pytest.fail("collects all buckets")
    )
    full_model = TrainingSet(df).fit(min_doc_freq=2)
    _, *gradient_sizes = result_sizes
    assert max(gradient_sizes) == pytest.approx(
        2 * 4 * len(full_model.weights.buckets), rel=0.01
    )
    assert isinstance(full_model.regression.coefficientMatrix, DenseMatrix)
    assert full_model.predict(df).filter("label_name = category").count() == 40


@pytest.mark.parametrize(
    "penalty", [TUNED_PENALTY, Penalty(0.1, 0.5)], ids=["L2", "mixed"]
)
def test_saved_full_feature_model_matches_mllib(spark, folder, monkeypatch, penalty):
    term_expr = "string(pmod(hash(id, n), 12) + 4 * least(id % 4, 2))"
    terms_expr = (
        f"slice(transform(sequence(1, 8), n -> {term_expr}), 1, int(id % 9)) AS terms"
    )
    df = spark.range(300, numPartitions=1)
    df = df.selectExpr("id", "string(least(id % 4, 2)) AS category", terms_expr)
    training = TrainingSet(df)
    examples = build_training_examples(
        training.feature_weights(25).transform(df), training.class_sizes
    )
    reference_df = (
        build_logistic_regression(penalty)
        .setTol(1e-12)
        .fit(examples)
        .transform(examples)
    )

    monkeypatch.setattr("postloom.models.classifier._MAX_BUCKETS_TO_PICK", 0)
    training.fit(25, penalty).save(folder / "model")
    full_model = CategoryClassifier.load(folder / "model")
    assert full_model.regression.numFeatures == N_BUCKETS
    actual, expected = (
        np.array(scored_df.select(vector_to_array("_probabilities")).collect())
        for scored_df in (
            full_model.regression.transform(full_model.weights.transform(df)),
            reference_df,
        )
    )
    assert np.ptp(expected, axis=0).min() > 0.1
    assert actual == pytest.approx(expected, abs=1e-5)


def test_save_and_load_preserves_predictions(classifier, documents, folder):
    classifier.save(folder / "model")
    loaded = CategoryClassifier.load(folder / "model")
    assert (loaded.min_doc_freq, loaded.penalty) == (100, TUNED_PENALTY)
    assert_same_rows(loaded.predict(documents), classifier.predict(documents).toArrow())


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [("b", ["x"]), ("b", []), ("a", ["y"]), ("a", ["z"]), ("c", ["x"])],
            ("a", 0.4),
        ),
        ([("only", ["x"])] * 100 + [("only", [])], ("only", 1.0)),
    ],
    ids=["no features", "one class"],
)
def test_degenerate_training_set_falls_back_to_majority_class(rows, expected, folder):
    TrainingSet(make_df(rows, DOCUMENTS_SCHEMA)).fit().save(folder / "model")
    predictions = CategoryClassifier.load(folder / "model").predict(
        make_df(rows, DOCUMENTS_SCHEMA)
    )
    assert_same_rows(
        predictions.select("label_name", "probability"), [expected] * len(rows)
    )


def test_skipped_penalty_zeroes_all_coefficients():
    separable_df = make_df(
        [("a", ["x"])] * 100 + [("b", ["y"])] * 100, DOCUMENTS_SCHEMA
    )
    training = TrainingSet(separable_df)
    features_df = training.feature_weights(100).transform(separable_df)
    examples = build_training_examples(features_df, training.class_sizes)
    for penalty in (Penalty(1.0, 0.5), Penalty(1.0, 0.45)):
        coefficients = (
            build_logistic_regression(penalty).fit(examples).coefficientMatrix.toArray()
        )
        assert coefficients.any() != penalty.zeroes_everything


def test_classifies_single_sentence_and_requires_string_post_ids(
    spark, awkward, classifier
):
    model = awkward.cleaner(), classifier
    assert classification.classify_sentence(spark, "ALLXX, again", *model) == "Sports"
    assert classification.classify_sentence(spark, "", *model) in classifier.classes
    with pytest.raises(ValueError, match="post_id string"):
        classification.classify_posts(
            make_df([], "post_id int, descriptions string"), *model
        )


def test_single_input_file_is_balanced_across_training_tasks(spark, monkeypatch):
    terms_expr = "array(string(id % 6), string(id % 7)) AS terms"
    documents = spark.range(60_000).selectExpr("string(id % 2) AS category", terms_expr)
    training = TrainingSet(documents.coalesce(1))
    block_counts = []
    original_evaluate = joint_regression._evaluate
    (expected,) = training.fit_each(30, [TUNED_PENALTY], 1)

    def evaluate_spy(blocks, *args):
        block_counts[:] = block_counts or blocks.glom().map(len).collect()
        return original_evaluate(blocks, *args)

    monkeypatch.setattr(joint_regression, "_evaluate", evaluate_spy)
    monkeypatch.setattr(joint_regression, "tasks_per_pass", lambda spark, n_rows: 3)
    (actual,) = training.fit_each(30, [TUNED_PENALTY], 1)
    assert len(block_counts) == 3 and max(block_counts) - min(block_counts) <= 1 <= min(
        block_counts
    )
    assert actual.loss == pytest.approx(expected.loss, rel=1e-9)


class DenseRegression:
    """Dense reference implementation of ``TermRegression``, using the SQL-defined features."""

    def __init__(self, data):
        labels = {
            r["tag_id"]: r["category"]
            for r in data.table("labelled_texts")
            if r["category"] is not None
        }
        weights = {
            (r["tag_id"], r["term"]): r["weight"]
            for r in data.sql("corpus_tfidf")
            if r["weight"]
        }
        self.terms = sorted({term for _, term in weights})
        self.classes = sorted(set(labels.values()))
        x = np.array(
            [
                [weights.get((tag_id, term), 0.0) for term in self.terms]
                for tag_id in labels
            ]
        )
        self.deviations = x.std(axis=0, ddof=1)
        self.x = np.column_stack([np.ones(len(x)), x / self.deviations])
        self.y = np.array(
            [[label == name for name in self.classes] for label in labels.values()]
        )

    def probabilities(self, w):
        scores = np.exp(self.x @ w)
        return scores / scores.sum(axis=1, keepdims=True)

    def loss(self, w, reg, l1_ratio) -> float:
        penalty = (
            l1_ratio * np.abs(w[1:]).sum() + (1 - l1_ratio) * (w[1:] ** 2).sum() / 2
        )
        return -np.log(self.probabilities(w)[self.y]).mean() + reg * penalty

    def least_loss(self, reg, l1_ratio) -> float:
        """Return the minimum loss found by accelerated proximal gradient descent."""
        step_size = 2 * len(self.x) / np.linalg.norm(self.x, 2) ** 2
        w = lookahead = np.zeros((self.x.shape[1], len(self.classes)))
        for step in range(1, 1200):
            w_next = lookahead - step_size * self.x.T @ (
                self.probabilities(lookahead) - self.y
            ) / len(self.x)
            thresholded = np.maximum(np.abs(w_next[1:]) - step_size * reg * l1_ratio, 0)
            w_next[1:] = (
                np.sign(w_next[1:])
                * thresholded
                / (1 + step_size * reg * (1 - l1_ratio))
            )
            w, lookahead = w_next, w_next + (step - 1) / (step + 2) * (w_next - w)
        return self.loss(w, reg, l1_ratio)


def test_gradient_task_count_is_capped_at_core_count(spark, documents, monkeypatch):
    regression = TermRegression(documents)
    n_cores = spark.sparkContext.defaultParallelism
    penalties = [TUNED_PENALTY, Penalty(0.1, 0.5)]
    expected = regression.losses(penalties).toArrow()
    task_counts = set()
    original_evaluate = joint_regression._evaluate

    def evaluate_spy(blocks, *args):
        task_counts.add(blocks.getNumPartitions())
        return original_evaluate(blocks, *args)

    monkeypatch.setattr(joint_regression, "_evaluate", evaluate_spy)
    monkeypatch.setattr(joint_regression, "_LEAST_ROWS_PER_TASK", 1)
    monkeypatch.setattr(
        regression, "_examples", regression._examples.repartition(3 * n_cores)
    )
    assert_same_rows(regression.losses(penalties), expected)
    assert task_counts == {n_cores}


def test_documents_are_vectorized_without_key_or_shuffle():
    rows = [
        ("a", ["y", "x", "y"]),
        ("a", ["x", "rare"]),
        ("a", None),
        ("b", ["y"]),
        ("b", []),
    ]
    examples = TermRegression(make_df(rows, DOCUMENTS_SCHEMA), min_doc_freq=2)._examples
    expected = [
        (0, [0, 1], [1, 2]),
        (0, [0], [1]),
        (0, [], []),
        (1, [1], [1]),
        (1, [], []),
    ]
    assert_same_rows(examples, expected)
    assert "Exchange" not in executed_plan(examples)
