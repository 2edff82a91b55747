"""Threshold-free evaluation of predictions. Each row must have an ``actual`` of 0 or 1 and a finite ``score``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from barloom.functions.numeric import percent
from barloom.functions.sql import to_aliased_columns, with_columns
from barloom.operators.slices import assign_range_slices, running_sums

_CLASS_COUNT_EXPRS = {
    "positives": "count_if(actual = 1)",
    "negatives": "count_if(actual = 0)",
}


def roc_curve(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision curves per key, with one row per distinct score as ``threshold``."""
    rate_exprs = {
        "tpr": "try_divide(tp, tp_total)",
        "fpr": "try_divide(fp, fp_total)",
        "precision": percent("tp", "tp + fp"),
    }
    return _threshold_sweep(predictions_df, keys).select(
        *keys,
        col("score").alias("threshold"),
        "tp",
        "fp",
        *to_aliased_columns(rate_exprs),
    )


def score_separation(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure class separation per key with the exact ``score_auc`` and the Kolmogorov-Smirnov ``score_ks``."""
    metric_exprs = {
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "score_auc": "try_divide(sum(negatives * (tp - positives / 2)), double(max(tp_total)) * max(fp_total))",
        "score_ks": "max(abs(try_divide(tp, tp_total) - try_divide(fp, fp_total)))",
    }
    return (
        _threshold_sweep(predictions_df, keys)
        .groupBy(*keys)
        .agg(*to_aliased_columns(metric_exprs))
    )


def calibration_curve(
    predictions_df: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare the observed rise rate with the mean predicted probability, per key and equal-width bin (``band``).

    Bins are numbered from 1, and scores are clipped to [0, 1]. ``brier`` is the mean squared error.
    """
    clipped_df = with_columns(
        predictions_df, {"score": "least(1D, greatest(0D, score))"}
    )
    summary_exprs = {
        "calls": "count(*)",
        "mean_score": "avg(score)",
        "rise_rate": "avg(actual)",
        "brier": "avg(pow(score - actual, 2D))",
    }
    return clipped_df.groupBy(
        *keys,
        *to_aliased_columns(
            {"band": f"least({num_bins}, int(score * {num_bins}) + 1)"}
        ),
    ).agg(*to_aliased_columns(summary_exprs))


def _threshold_sweep(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``tp`` and ``fp`` per key and distinct score, predicting a rise at or above that score.

    Tied scores are aggregated before sorting, and a key with many scores spans several range slices.
    """
    score_counts_df = predictions_df.groupBy(*keys, "score").agg(
        *to_aliased_columns(_CLASS_COUNT_EXPRS)
    )
    score_desc = desc("score")
    sliced_df = assign_range_slices(score_counts_df, [*keys, score_desc])
    return running_sums(
        sliced_df, keys, [score_desc], {"tp": "positives", "fp": "negatives"}
    )
