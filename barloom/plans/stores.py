"""Bar and feature tables, updated incrementally as downloads arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barloom.operators.series import DAILY
from barloom.plans.bars import STUDY_PERIOD, Period, get_bar_versions
from barloom.plans.features import VENDOR_FEATURES, build_watchlist_features
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.tables import SCHEMAS


def bar_store(spark: SparkSession, path: str, num_buckets: int = 0) -> KeyedTable:
    """Return the table of current bars, which keeps the latest version of each bar by ``fetched_at``."""
    return KeyedTable(
        spark,
        path,
        SCHEMAS["daily_bars"],
        DAILY.row_key,
        version="fetched_at",
        buckets=num_buckets,
    )


def upsert_bars(store: KeyedTable, downloads: DataFrame) -> None:
    """Insert new bars and update corrected ones. Downloads can be replayed or arrive out of order."""
    store.upsert(get_bar_versions(downloads))


def feature_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the watchlist feature table. ``refreshed`` flags tickers recomputed since the last full rebuild."""
    return KeyedTable(
        spark, path, f"{VENDOR_FEATURES.schema}, refreshed BOOLEAN", DAILY.keys
    )


def rebuild_feature_store(
    store: KeyedTable,
    downloads: DataFrame,
    watchlist: DataFrame,
    market: DataFrame,
    period: Period = STUDY_PERIOD,
) -> None:
    """Recompute all features and overwrite the feature table."""
    features = build_watchlist_features(downloads, watchlist, market, period)
    store.replace(features.withColumn("refreshed", lit(False)))


def refresh_features(
    store: KeyedTable,
    downloads: DataFrame,
    new_downloads: DataFrame,
    watchlist: DataFrame,
    market: DataFrame,
    period: Period = STUDY_PERIOD,
) -> None:
    """Recompute features for the tickers in ``new_downloads``. ``downloads`` must already include the new rows.

    A new minimum or maximum rescales a ticker's entire history, so all its rows are replaced, and some may
    be deleted. Other tickers are not recomputed.
    """
    affected_tickers = watchlist.join(
        period.select(new_downloads).select("ticker").distinct(), "ticker", "left_semi"
    )
    features = build_watchlist_features(downloads, affected_tickers, market, period)
    store.upsert(features.withColumn("refreshed", lit(True)), removing=affected_tickers)
