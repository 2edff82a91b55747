"""Clean and deduplicate the price vendor's downloads into one current bar per ticker and date."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from barloom.operators.cleaning import (
    drop_superseded,
    keep_latest_version,
    nonfinite_to_null,
)
from barloom.operators.distribution import split_hot_keys, repartition_for_compute
from barloom.operators.series import DAILY

ADJUSTED_PRICES = ("adj_open", "adj_high", "adj_low", "adj_close")
ADJUSTED_MEASURES = (*ADJUSTED_PRICES, "adj_volume")


class Period(NamedTuple):
    """An inclusive date range."""

    start: date
    end: date

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``date`` is within the period."""
        return df.where(f"date >= DATE '{self.start}' AND date <= DATE '{self.end}'")

    @property
    def days(self) -> int:
        """The number of calendar days in the period, which bounds the row count of a table keyed by date."""
        return (self.end - self.start).days + 1


# Default date range for the study.
STUDY_PERIOD = Period(date(2000, 1, 1), date(2019, 1, 10))


def get_bar_versions(downloads: DataFrame) -> DataFrame:
    """Select the key, adjusted measures and ``fetched_at`` of every bar version, with non-finite values as NULL."""
    return nonfinite_to_null(
        downloads.select(*DAILY.row_key, *ADJUSTED_MEASURES, "fetched_at"),
        ADJUSTED_MEASURES,
    )


def current_bars(downloads: DataFrame) -> DataFrame:
    """Return the latest version of each bar. Its NULLs are not filled from older versions."""
    return keep_latest_version(
        get_bar_versions(downloads), DAILY.row_key, "fetched_at"
    ).drop("fetched_at")


def get_current_bars_partitioned(
    downloads: DataFrame, skewed_tickers: DataFrame
) -> DataFrame:
    """Return the same rows as :func:`current_bars`, partitioned by ticker.

    Only ``skewed_tickers`` are deduplicated up front in an extra shuffle. The others are shuffled once.
    """
    skewed, non_skewed = split_hot_keys(downloads, skewed_tickers, "ticker")
    # Only one version of each bar remains, so a placeholder fetch timestamp is safe.
    deduplicated = current_bars(skewed).selectExpr(
        "*", "TIMESTAMP_NTZ '1970-01-01' AS fetched_at"
    )
    partitioned = repartition_for_compute(
        get_bar_versions(non_skewed).unionByName(deduplicated), "ticker"
    )
    return drop_superseded(partitioned, DAILY.row_key, "fetched_at").drop("fetched_at")


def get_watchlist_bars(
    downloads: DataFrame, watchlist: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the current bars in ``period`` whose ticker exactly matches a ``watchlist`` entry.

    If the watchlist is small enough to broadcast, Spark pushes the semi join down to the scan. Otherwise
    the join runs after the aggregation, which has already removed the ticker skew.
    """
    return current_bars(period.select(downloads)).join(
        watchlist.select("ticker").distinct(), "ticker", "left_semi"
    )
