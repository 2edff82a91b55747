"""Features, splits and classifiers for the tickers on the watchlist."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import logistic, neighbours
from barloom.models.approximate_neighbours import find_approximate_neighbours
from barloom.operators.distribution import repartition_for_compute
from barloom.operators.metrics import with_scores
from barloom.operators.series import DAILY
from barloom.plans import forecasts
from barloom.plans.bars import get_watchlist_bars
from barloom.plans.features import LABEL, NEXT_LABEL, VENDOR_FEATURES
from barloom.plans.point_in_time import (
    build_point_in_time_features,
    measure_lookahead_bias,
)
from barloom.queries.data_folder import DataFolder

PENALTY_STRENGTHS = (0.01, 0.1, 1.0, 10.0, 100.0)

_SPEC = VENDOR_FEATURES.same_day


def watchlist_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete table of 22 features and the up/down label."""
    return DataFolder(spark, data_dir).watchlist_features()


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features as of each day, excluding future prices, late-arriving bars and later corrections."""
    tables = map(
        DataFolder(spark, data_dir).table,
        ("daily_bars", "watchlist", "index_quotes", "rate_quotes"),
    )
    return build_point_in_time_features(*tables)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 60/40 train/test split of each ticker's feature rows."""
    return (
        DataFolder(spark, data_dir)
        .watchlist_split()
        .select(*DAILY.row_key, LABEL, "is_test")
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add next-day labels and hold out the latest 40% of each ticker's feature rows for testing."""
    return forecasts.split_for_forecast(watchlist_features(spark, data_dir)).select(
        *DAILY.row_key, NEXT_LABEL, "is_test"
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic model per ticker and return its weights."""
    models = logistic.fit_logistic(
        DataFolder(spark, data_dir).watchlist_split().where("NOT is_test"), _SPEC
    )
    return logistic.unpivot_model_terms(models).select(
        "ticker", "term", "weight", "train_rows"
    )


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker's test rows with its logistic model."""
    return logistic.predict_test_rows(
        DataFolder(spark, data_dir).watchlist_split(), _SPEC
    )


def logistic_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five regularisation strengths on each ticker's split."""
    counts = logistic.sweep_regularisation(
        DataFolder(spark, data_dir).watchlist_split(), _SPEC, PENALTY_STRENGTHS
    )
    return with_scores(counts, "f1", "auc")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score per-ticker logistic models without each feature group, and without all same-day features (label leakage)."""
    groups = {"nothing": (), **VENDOR_FEATURES.groups}
    return with_scores(
        logistic.run_feature_ablation(
            DataFolder(spark, data_dir).watchlist_split(), _SPEC, groups
        ),
        "f1",
        "auc",
    )


def knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 29 nearest training rows of the same ticker for each test row."""
    return neighbours.find_nearest_neighbours(
        DataFolder(spark, data_dir).watchlist_split(), _SPEC
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker's test rows by majority vote of their five nearest training rows."""
    return neighbours.classify_test_rows(
        DataFolder(spark, data_dir).watchlist_split(), _SPEC
    )


def knn_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's k-NN scores for every k from 1 to 29."""
    return neighbours.sweep_k(DataFolder(spark, data_dir).watchlist_split(), _SPEC)


def select_best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k per ticker by scanning the sweep in ascending order, accepting a k only if both F1 and AUC improve."""
    return neighbours.choose_k(knn_sweep(spark, data_dir))


def knn_validated_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k per ticker by leave-one-out cross-validation and report its accuracy on the held-out test rows."""
    return neighbours.validate_k(DataFolder(spark, data_dir).watchlist_split(), _SPEC)


def approx_knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each test row among all tickers' training rows."""
    return find_approximate_neighbours(
        DataFolder(spark, data_dir).watchlist_split(), _SPEC
    )


def next_day_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both classifiers' next-day forecasts on a chronological holdout."""
    return forecasts.evaluate_forecasts(
        watchlist_features(spark, data_dir), VENDOR_FEATURES
    )


def point_in_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both next-day classifiers on point-in-time and hindsight features and report the AUC difference."""
    return measure_lookahead_bias(
        point_in_time_features(spark, data_dir), watchlist_features(spark, data_dir)
    )


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward evaluation of each ticker's next-day logistic model, retraining and scoring yearly."""
    return forecasts.evaluate_yearly(
        watchlist_features(spark, data_dir), VENDOR_FEATURES
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading on each ticker's next-day forecasts against buy-and-hold, reporting return and drawdown."""
    data = DataFolder(spark, data_dir)
    bars = get_watchlist_bars(data.table("daily_bars"), data.table("watchlist"))
    return forecasts.backtest(
        repartition_for_compute(bars, "ticker"), data.market(), VENDOR_FEATURES
    )
