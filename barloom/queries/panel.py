"""Auditing, scaling, repairing, enriching and exporting the vendor's panel of daily bars."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from barloom.operators import cleaning, grouped, scaling
from barloom.operators.series import DAILY
from barloom.operators.splits import chronological_split
from barloom.plans import audits, market, transfers
from barloom.plans.bars import ADJUSTED_MEASURES
from barloom.queries.data_folder import DataFolder
from barloom.sources.inventory import list_files
from barloom.sources.ticker_files import describe_files
from barloom.workspace import new_work_folder


def align_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two indices and the interest rate by date, without scaling."""
    data = DataFolder(spark, data_dir)
    return market.aligned_series(data.table("index_quotes"), data.table("rate_quotes"))


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled market index, volatility index and three-month rate for each day."""
    return DataFolder(spark, data_dir).market()


def join_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar's close to the market context by date, forward-filling gaps within each ticker."""
    data = DataFolder(spark, data_dir)
    enriched = market.join_market_and_fill(data.bars(), data.market())
    return enriched.select(
        *DAILY.row_key, "adj_close", *market.MARKET_SERIES, "market_day"
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, restatements and invalid bars for each ticker."""
    return audits.audit_bar_quality(DataFolder(spark, data_dir).table("daily_bars"))


def restated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose up/down label was flipped by vendor corrections after first publication."""
    return audits.find_restated_labels(DataFolder(spark, data_dir).table("daily_bars"))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days within each ticker's history. Row-based indicator windows ignore these gaps."""
    data = DataFolder(spark, data_dir)
    return audits.find_calendar_gaps(
        data.table("daily_bars"), market.get_trading_days(data.table("index_quotes"))
    )


def minmax_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the adjusted measures to [0, 1] over each ticker's history."""
    return scaling.minmax_by_key(DataFolder(spark, data_dir).bars(), ADJUSTED_MEASURES)


def minmax_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the adjusted measures to [0, 1] over the whole panel, so tickers stay comparable."""
    return scaling.minmax_global(DataFolder(spark, data_dir).bars(), ADJUSTED_MEASURES)


def minmax_train_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the adjusted measures with bounds from each ticker's training period, to avoid leaking future prices."""
    split = chronological_split(DataFolder(spark, data_dir).bars())
    scaled = scaling.minmax_by_key(split, ADJUSTED_MEASURES, fit_on="NOT is_test")
    return scaled.select(*DAILY.row_key, "is_test", *ADJUSTED_MEASURES)


def repair_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values and drop bars that are still incomplete."""
    return cleaning.repair_missing(
        DataFolder(spark, data_dir).bars(), ADJUSTED_MEASURES
    )


def grouped_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two pandas transforms per ticker: expanding min-max scaling of the close, and volume smoothing."""
    transforms = {
        "running_scaled": ("adj_close", _expanding_minmax_scale),
        "volume_ewm": ("adj_volume", _ewm_smooth),
    }
    return grouped.grouped_transform(DataFolder(spark, data_dir).bars(), transforms)


def export_ticker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as one CSV file per ticker in a work folder, and describe the written files."""
    work_dir = new_work_folder(spark, "export")
    transfers.export_files(
        DataFolder(spark, data_dir).table("daily_bars"),
        f"{work_dir}/files",
        f"{work_dir}/skipped",
    )
    return describe_files(list_files(spark, f"{work_dir}/files"))


def _expanding_minmax_scale(values: pd.Series) -> pd.Series:
    return (values - values.cummin()) / (values.cummax() - values.cummin())


def _ewm_smooth(values: pd.Series) -> pd.Series:
    return values.ewm(span=12).mean()
