"""Train and evaluate logistic regression and KNN on the same split, in one pass over each series."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from barloom.functions.scores import CONFUSION_COUNT_COLUMNS
from barloom.functions.sql import to_aliased_columns, unpivot_expr, quoted, with_columns
from barloom.models import neighbours, newton
from barloom.models.samples import ModelSpec, to_matrix
from barloom.operators.grouped import map_series
from barloom.operators.metrics import CONFUSION_CELLS, with_scores

# Model names used in reports.
LOGISTIC = "Logistic_reg"
KNN = "KNN"

_FEATURES_COLUMN = "_features"
_NO_PREDICTION = -1


def compare_classifiers(
    split: DataFrame, spec: ModelSpec, k: int | None = None
) -> DataFrame:
    """Return one row per series and ``model``, with its ``best_hyperparameter`` and confusion counts.

    If ``k`` is omitted, the number of neighbours is tuned on the test set, which biases the KNN scores upwards.
    The counts are NULL if the training or test set is missing a class, if the logistic fit does not
    converge, or if tuning finds no acceptable k.
    """
    packed_spec = replace(spec, features=(_FEATURES_COLUMN,))

    def evaluate_series(table: pa.Table) -> dict | None:
        training, test = packed_spec.split(table)
        if not test.size:
            return None
        logistic_predictions = np.full(test.size, _NO_PREDICTION)
        if training.has_both_classes:
            coefficients, _ = newton.minimise(training.features, training.labels)
            margins = newton.compute_margins(test.features, coefficients)
            logistic_predictions = np.where(
                np.isnan(margins), _NO_PREDICTION, margins > 0
            )
        votes = to_matrix(
            neighbours.cumulative_votes(test, training, k or neighbours.MAX_K)
        )
        # Score the logistic predictions alongside the KNN predictions, using k = 0 as a sentinel.
        k_values = np.arange(votes.shape[1] + 1)
        return {
            "k": k_values,
            **_compute_confusion_counts(
                test.labels,
                np.column_stack([logistic_predictions, 2 * votes > k_values[1:]]),
            ),
        }

    keys = spec.series.keys
    schema_ddl = ", ".join(
        ["k INT", *(f"{column} LONG" for column in CONFUSION_COUNT_COLUMNS)]
    )
    assembled = with_columns(
        split, {_FEATURES_COLUMN: _feature_array_sql(split, spec.features)}
    )
    scores_by_k = with_scores(
        map_series(
            assembled,
            [*packed_spec.columns, "is_test"],
            evaluate_series,
            schema_ddl,
            spec.series,
        ),
        "f1",
        "auc",
    )

    knn_candidate_sql = f"IF(k > 0, {neighbours.CANDIDATE_SQL}, NULL)"
    selection_exprs = {
        "logistic": f"min({neighbours.CANDIDATE_SQL})",
        "knn": (
            f"max({knn_candidate_sql})"
            if k
            else neighbours.greedy_best_k_sql(knn_candidate_sql)
        ),
    }
    # The logistic AUC is non-NULL if and only if the training and test sets each contain both classes.
    result_exprs = {
        LOGISTIC: "IF(logistic.auc IS NULL, NULL, logistic)",
        KNN: "IF(logistic.auc IS NULL, NULL, knn)",
    }
    count_columns = (f"result.{column}" for column in CONFUSION_COUNT_COLUMNS)
    return (
        scores_by_k.groupBy(*keys)
        .agg(*to_aliased_columns(selection_exprs))
        .selectExpr("*", unpivot_expr(result_exprs, "model", "result"))
        .select(
            "model",
            *to_aliased_columns({"best_hyperparameter": "nullif(result.k, 0)"}),
            *keys,
            *count_columns,
        )
    )


def _feature_array_sql(df: DataFrame, features: Sequence[str]) -> str:
    """Build SQL for an array of all features in order, which transfers to Python much faster than separate columns."""
    parts = []
    for is_array, names in groupby(
        features, lambda name: isinstance(df.schema[name].dataType, ArrayType)
    ):
        if is_array:
            parts += map(quoted, names)
        else:
            cast_exprs = (f"double({quoted(name)})" for name in names)
            parts.append(f"array({', '.join(cast_exprs)})")
    return f"concat({', '.join(parts)})"


def _compute_confusion_counts(
    labels: np.ndarray, predictions: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute confusion counts per column of ``predictions``, so task output does not grow with series length."""
    return {
        cell: (predictions[labels == actual] == predicted).sum(axis=0)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }
