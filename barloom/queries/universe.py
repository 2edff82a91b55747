"""Coverage, profiles, models and rankings for every listed ticker that has a data file."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.models.block_logistic import fit_pooled_logistic
from barloom.models.logistic import unpivot_model_terms
from barloom.operators import profiles, sketches
from barloom.operators.ranking import rank_results
from barloom.operators.splits import shuffled_split
from barloom.plans import (
    forecasts,
    reconciliation,
    saved_forecasters,
    studies,
    transfers,
    universe,
)
from barloom.plans.features import FILE_FEATURES, LABEL
from barloom.queries.data_folder import DataFolder
from barloom.sources.ticker_files import parse_bars
from barloom.workspace import new_work_folder

FIRST_FORECAST_DAY = date(2019, 1, 1)


def ticker_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine files and lines that yield no bars in a work folder and return them with rejection reasons."""
    files = DataFolder(spark, data_dir).table("ticker_files")
    return transfers.quarantine_rejects(files, new_work_folder(spark, "quarantine"))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the universe study includes each listed symbol and data file, with exclusion reasons."""
    data = DataFolder(spark, data_dir)
    return universe.audit_coverage(
        data.table("ticker_files"), data.listings(), data.market()
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ticker's history between the vendor panel and the ticker files, including unlisted tickers."""
    data = DataFolder(spark, data_dir)
    return reconciliation.reconcile(data.bars(), parse_bars(data.table("ticker_files")))


def universe_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the universe study's short list to a work folder and read it back."""
    ranked = rank_results(
        studies.score_file_features(DataFolder(spark, data_dir).universe_features())
    )
    output_dir = new_work_folder(spark, "short-list")
    studies.publish_short_list(studies.to_ranked_records(ranked), output_dir)
    return studies.read_study_report(
        spark, output_dir, studies.SHORT_LIST_REPORT, with_position=True
    )


def sector_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifiers in each market sector by per-ticker win count and mean F1."""
    data = DataFolder(spark, data_dir)
    return universe.compare_by_sector(
        studies.score_file_features(data.universe_features()), data.listings()
    )


def pooled_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic model on the pooled training rows of all listed tickers and return its weights."""
    train_df = shuffled_split(DataFolder(spark, data_dir).universe_features()).where(
        "NOT is_test"
    )
    model = fit_pooled_logistic(train_df, FILE_FEATURES.names, LABEL)
    return unpivot_model_terms(model).select(
        "term", "weight", "objective", "train_rows"
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a next-day model per ticker, then forecast from its latest bar with the saved model."""
    features = DataFolder(spark, data_dir).universe_features()
    return forecasts.train_and_forecast(
        features, FILE_FEATURES, new_work_folder(spark, "forecasters")
    )


def saved_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save next-day models on pre-2019 data, then forecast every later day with the saved models."""
    data = DataFolder(spark, data_dir)
    work_dir = new_work_folder(spark, "saved-forecasters")
    bars = parse_bars(
        universe.filter_listed_files(data.table("ticker_files"), data.listings())
    )
    inputs = (
        bars,
        data.table("index_quotes"),
        data.table("rate_quotes"),
        FIRST_FORECAST_DAY,
        f"{work_dir}/models",
    )
    store = saved_forecasters.forecast_store(spark, f"{work_dir}/forecasts")
    saved_forecasters.train_forecasters(*inputs)
    saved_forecasters.forecast_new_days(*inputs, store, f"{work_dir}/unmodelled")
    return store.read()


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all features and the label to detect redundancy and leakage."""
    return profiles.compute_correlations(
        DataFolder(spark, data_dir).universe_features(), [*FILE_FEATURES.names, LABEL]
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles per feature to detect outliers that would dominate distances and weights."""
    return sketches.approximate_quantiles(
        DataFolder(spark, data_dir).universe_features(), FILE_FEATURES.names
    )
