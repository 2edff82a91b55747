"""Classifier metrics, curves and rankings computed from a log of up/down predictions."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.scores import TOTAL_PREDICTIONS, scores
from barloom.functions.sql import to_aliased_columns
from barloom.operators import curves, metrics, ranking, sketches
from barloom.plans.calls import (
    evaluate_predictions,
    evaluate_significance,
    scored_calls,
    summarise_models,
)
from barloom.sources.reports import read_report, write_report
from barloom.sources.tables import read_table
from barloom.workspace import new_work_folder


def confusion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per model and ticker."""
    return metrics.with_scores(
        _results(spark, data_dir), "accuracy", "precision", "recall", "f1"
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve and AUC per model and ticker from hard predictions."""
    return metrics.roc_points(_results(spark, data_dir), ["model", "ticker"])


def ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of predictions against labels. False positives and negatives cancel out."""
    return _results(spark, data_dir).select(
        "model",
        "ticker",
        *to_aliased_columns({"n": TOTAL_PREDICTIONS, **scores("ks_stat", "ks_pvalue")})
    )


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every model and ticker's performance record as a report in a work folder, and read it back."""
    records = metrics.to_performance_records(_results(spark, data_dir))
    path = new_work_folder(spark, "call-report")
    write_report(records, path)
    return read_report(spark, path, records.schema)


def rank_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all results by F1 and AUC, within each model and overall."""
    ranked = ranking.rank_results(_results(spark, data_dir))
    return ranked.select(
        "model",
        "ticker",
        *to_aliased_columns(scores("f1", "auc")),
        *ranking.RANK_COLUMNS
    )


def top_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 results across all models."""
    top_results = ranking.top_results(_results(spark, data_dir), 20)
    return top_results.select(
        "position",
        "model",
        "ticker",
        *to_aliased_columns({"calls": TOTAL_PREDICTIONS, **scores("f1", "auc")})
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and range of each model's metrics across tickers."""
    return summarise_models(_results(spark, data_dir))


def skill_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify tickers where a model is significantly better than chance, correcting for multiple testing."""
    return evaluate_significance(_results(spark, data_dir))


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each model's scores separate rises from non-rises for each ticker."""
    return curves.score_separation(
        _read_scored_predictions(spark, data_dir, "model", "ticker"),
        ["model", "ticker"],
    )


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision curves at every distinct score, for threshold selection."""
    return curves.roc_curve(
        _read_scored_predictions(spark, data_dir, "model"), ["model"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration curve: the observed rate of rises in each of ten score bins."""
    return curves.calibration_curve(
        _read_scored_predictions(spark, data_dir, "model"), ["model"]
    )


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's score-based AUC over the whole log to within 0.002, without building the curve."""
    return sketches.approximate_auc(
        _read_scored_predictions(spark, data_dir, "model"), ["model"]
    )


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_predictions(read_table(spark, data_dir, "direction_calls"))


def _read_scored_predictions(
    spark: SparkSession, data_dir: str, *keys: str
) -> DataFrame:
    return scored_calls(read_table(spark, data_dir, "direction_calls"), *keys)
