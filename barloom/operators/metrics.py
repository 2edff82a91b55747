"""Compute classification metrics from predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.scores import CONFUSION_COUNT_COLUMNS, METRIC_EXPRESSIONS, scores
from barloom.functions.sql import to_aliased_columns, with_columns

# The (actual, predicted) labels of each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(
    predictions_df: DataFrame,
    keys: Sequence[str],
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per key. ``actual`` and ``predicted`` are 0/1 SQL expressions."""
    count_exprs = {
        cell: f"count_if({actual} = {actual_label} AND {predicted} = {predicted_label})"
        for cell, (actual_label, predicted_label) in CONFUSION_CELLS.items()
    }
    return predictions_df.groupBy(*keys).agg(*to_aliased_columns(count_exprs))


def with_scores(counts_df: DataFrame, *metric_names: str) -> DataFrame:
    """Add the named metrics from :data:`barloom.functions.scores.METRIC_EXPRESSIONS` to confusion counts."""
    return with_columns(counts_df, scores(*metric_names))


def to_performance_records(counts_df: DataFrame) -> DataFrame:
    """Replace confusion counts with the confusion matrix, ROC curve and seven metrics."""
    return with_columns(counts_df, METRIC_EXPRESSIONS).drop(*CONFUSION_COUNT_COLUMNS)


def roc_points(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ROC curve of hard predictions, one row per ``point``, with its AUC."""
    return (
        with_scores(counts_df, "fpr", "tpr", "auc")
        .selectExpr("*", "explode(sequence(0, size(coalesce(fpr, tpr)) - 1)) AS point")
        .select(
            *keys,
            "point",
            *to_aliased_columns({"fpr": "fpr[point]", "tpr": "tpr[point]"}),
            "auc",
        )
    )
