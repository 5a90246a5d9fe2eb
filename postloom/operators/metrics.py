"""Classification metrics computed from ``actual`` and ``predicted`` class columns.

``outcome_counts`` scans the predictions once. All metrics are derived from its result, which has
at most one row per pair of classes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.constants import nested_literal
from postloom.sources.scratch import inline_or_materialize

_RECALL = "try_divide(tp, tp + fn)"
_SPECIFICITY = "try_divide(tn, tn + fp)"

# SQL expressions for the report's metrics. Division by zero returns null.
METRIC_EXPRESSIONS = {
    "recall": _RECALL,
    "specificity": _SPECIFICITY,
    "precision": "try_divide(tp, tp + fp)",
    "negative_predictive_value": "try_divide(tn, tn + fn)",
    "prevalence": "try_divide(tp + fn, n_total)",
    "detection_rate": "try_divide(tp, n_total)",
    "detection_prevalence": "try_divide(tp + fp, n_total)",
    "balanced_accuracy": f"({_RECALL} + {_SPECIFICITY}) / 2",
    "accuracy": "try_divide(n_correct, n_total)",
}


def outcome_counts(predictions: DataFrame) -> DataFrame:
    """Return ``(actual, predicted, n)`` for each observed pair of classes, computed once."""
    return inline_or_materialize(
        predictions.groupBy("actual", "predicted").agg(F.count("*").alias("n"))
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Build a zero-filled confusion matrix over all actual and predicted classes."""
    cells = counts.unionByName(
        counts.selectExpr("predicted AS actual", "predicted", "0L AS n")
    )
    return _fill_missing_cells(cells, cells.agg(F.collect_set("actual")).scalar())


def compute_prediction_distribution(
    counts: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Compute each actual category's distribution over the given predicted ``classes``."""
    return (
        _fill_missing_cells(counts, nested_literal(list(classes), "array<string>"))
        .withColumnRenamed("actual", "category")
        .withColumn("n_category", F.sum("n").over(Window.partitionBy("category")))
        .withColumn("share", F.col("n") / F.col("n_category"))
    )


def classification_report(
    counts: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    """Compute per-class ``tp``, ``fp``, ``fn``, ``tn`` and unrounded ``METRIC_EXPRESSIONS``.

    Every value of ``categories.category`` gets a row, even if never observed or predicted.
    """
    class_counts = counts.selectExpr("""stack(2,
            actual, if(actual = predicted, n, 0), n, 0L,
            predicted, 0L, 0L, n
        ) AS (category, tp, n_actual, n_predicted)""")
    if categories is not None:
        class_counts = class_counts.unionByName(
            categories.select("category"), allowMissingColumns=True
        ).fillna(0)
    totals = F.expr(
        "(sum(n) AS n_total, sum(if(actual = predicted, n, 0)) AS n_correct)"
    )
    return (
        class_counts.groupBy("category")
        .agg(*(F.sum(name).alias(name) for name in ("tp", "n_actual", "n_predicted")))
        .withColumn("totals", counts.agg(totals).scalar())
        .selectExpr(
            "category",
            "tp",
            "n_predicted - tp AS fp",
            "n_actual - tp AS fn",
            "totals.*",
        )
        .withColumn("tn", F.expr("n_total - tp - fp - fn"))
        .withColumns(
            {name: F.expr(formula) for name, formula in METRIC_EXPRESSIONS.items()}
        )
        .drop("n_total", "n_correct")
    )


def round_report(report: DataFrame, decimals: int = 2) -> DataFrame:
    """Round the report's metrics for display."""
    return report.withColumns(
        {name: F.bround(name, decimals) for name in METRIC_EXPRESSIONS}
    )


def _fill_missing_cells(counts: DataFrame, classes: Column) -> DataFrame:
    zeros = counts.select("actual").distinct().withColumn("classes", classes)
    zeros = zeros.selectExpr("actual", "explode(classes) AS predicted", "0L AS n")
    return (
        counts.unionByName(zeros)
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )
