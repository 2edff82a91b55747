"""Evaluate a log of up/down predictions from external classifiers. The log may contain duplicates."""

from pyspark.sql import DataFrame

from barloom.functions.numeric import finite_or_null
from barloom.functions.scores import TOTAL_PREDICTIONS
from barloom.operators.metrics import confusion_counts, with_scores
from barloom.operators.profiles import summarise
from barloom.operators.significance import (
    FALSE_DISCOVERY_RATE,
    with_p_values,
    with_q_values,
)

# Matches predictions with a known outcome where the classifier neither abstained nor failed.
VALID_PREDICTION_FILTER = "actual IN (0, 1) AND predicted IN (0, 1)"

SUMMARY_METRICS = ("auc", "f1", "accuracy", "precision", "recall", "ks_stat")


def evaluate_predictions(prediction_log: DataFrame) -> DataFrame:
    """Compute confusion counts per model and ticker from the deduplicated valid predictions."""
    predictions = (
        prediction_log.where(VALID_PREDICTION_FILTER)
        .select("call_id", "model", "ticker", "actual", "predicted")
        .distinct()
    )
    return confusion_counts(predictions, ["model", "ticker"])


def scored_calls(prediction_log: DataFrame, *keys: str) -> DataFrame:
    """Return distinct predictions with a known outcome and finite score, with their ``keys``, ignoring ``predicted``."""
    scored = prediction_log.where(
        f"actual IN (0, 1) AND {finite_or_null('score')} IS NOT NULL"
    )
    return scored.select("call_id", *keys, "actual", "score").distinct()


def summarise_models(results: DataFrame) -> DataFrame:
    """Compute the unweighted mean, median and range per model and metric, over the ``tickers`` where it is defined."""
    summary = summarise(
        with_scores(results, *SUMMARY_METRICS), ["model"], SUMMARY_METRICS
    )
    return summary.withColumnRenamed("count", "tickers")


def evaluate_significance(
    results: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Test whether each model beats chance on each ticker, controlling its false discovery rate at ``fdr``."""
    p_values = with_p_values(results).selectExpr(
        "model", "ticker", f"{TOTAL_PREDICTIONS} AS calls", "p_value"
    )
    return with_q_values(p_values, ["model"], ["ticker"], fdr)
