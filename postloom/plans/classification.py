"""Train, apply and evaluate the category classifier."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.concurrency import run_concurrently
from postloom.functions.constants import create_literal_df
from postloom.models.classifier import CategoryClassifier, TrainingSet
from postloom.operators import metrics, sampling
from postloom.operators.cleaning import TextCleaner
from postloom.operators.validation import require_columns
from postloom.sources.files import Location
from postloom.sources.scratch import materialize
from postloom.sources.tables import write_table


def prepare_labelled_documents(
    labelled_texts: DataFrame, cleaner: TextCleaner
) -> DataFrame:
    """Clean the texts that have a category and return ``(tag_id, category, terms)``."""
    return cleaner.clean(labelled_texts.filter("category IS NOT NULL")).select(
        "tag_id", "category", "terms"
    )


class ClassifierTraining:
    """Train a classifier on labelled texts and persist it in ``model_dir``."""

    def __init__(
        self, labelled_texts: DataFrame, cleaner: TextCleaner, model_dir: Location
    ):
        self._labelled_texts = labelled_texts
        self._cleaner = cleaner
        self._folder = model_dir

    @cached_property
    def classifier(self) -> CategoryClassifier:
        """Load the saved classifier, training and saving it first if it does not exist."""
        if not self._folder.exists():
            TrainingSet(self._documents).fit().save(self._folder)
        return CategoryClassifier.load(self._folder)

    def scored_training_texts(self) -> DataFrame:
        """Score the training texts with the saved classifier.

        Returns ``(tag_id, category, n_terms, predicted, probability)``.
        """
        return self.classifier.predict(self._documents).selectExpr(
            "tag_id",
            "category",
            "size(terms) AS n_terms",
            "label_name AS predicted",
            "probability",
        )

    @cached_property
    def _documents(self) -> DataFrame:
        return materialize(
            prepare_labelled_documents(self._labelled_texts, self._cleaner)
        )


def classify_texts(
    df: DataFrame,
    cleaner: TextCleaner,
    classifier: CategoryClassifier,
    text_col: str = "descriptions",
) -> DataFrame:
    """Add the cleaner's output, ``n_terms``, ``label_name`` and ``probability`` to ``df``."""
    require_columns(df, **{text_col: "string"})
    return classifier.predict(
        cleaner.clean(df, text_col).withColumn("n_terms", F.size("terms"))
    )


def classify_posts(
    posts: DataFrame, cleaner: TextCleaner, classifier: CategoryClassifier
) -> DataFrame:
    """Apply ``classify_texts`` to posts, requiring ``post_id`` to identify the results."""
    require_columns(posts, post_id="string", descriptions="string")
    return classify_texts(posts, cleaner, classifier)


def classify_sentence(
    spark: SparkSession,
    sentence: str,
    cleaner: TextCleaner,
    classifier: CategoryClassifier,
) -> str:
    """Predict the category of a single sentence."""
    df = create_literal_df(spark, [(sentence,)], "descriptions string")
    return classify_texts(df, cleaner, classifier).head()["label_name"]


def evaluate_holdout(
    labelled_texts: DataFrame, cleaner: TextCleaner, output_dir: Location
) -> DataFrame:
    """Train on 80% of the texts and return per-class metrics on the holdout set.

    Writes the test predictions, confusion matrix and rounded report to ``output_dir``.
    """
    documents = materialize(
        prepare_labelled_documents(labelled_texts, cleaner).withColumn(
            "part", sampling.split("tag_id", sampling.FINAL_TEST_SEED)
        )
    )
    classifier = TrainingSet(documents.filter("part = 'train'")).fit()
    predictions = classifier.predict(documents.filter("part = 'test'")).selectExpr(
        "tag_id", "category AS actual", "label_name AS predicted", "probability"
    )
    counts = metrics.outcome_counts(
        write_table(predictions, output_dir / "predictions")
    )
    class_sizes = documents.groupBy("category").agg(F.count("*").alias("n_rows"))
    report = class_sizes.join(
        metrics.classification_report(counts, class_sizes), "category"
    )
    report, _ = run_concurrently(
        lambda: write_report(report, output_dir / "report"),
        lambda: write_table(
            metrics.confusion_matrix(counts), output_dir / "confusion_matrix"
        ),
    )
    return report


def write_report(report: DataFrame, output_dir: Location) -> DataFrame:
    """Write a classification report rounded to two decimals, and return it unrounded."""
    report = materialize(report)
    write_table(metrics.round_report(report), output_dir)
    return report
