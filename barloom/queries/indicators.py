"""Returns, labels, indicators and screens over all daily bars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import indicators, windows
from barloom.operators.labels import rise_label
from barloom.operators.series import DAILY
from barloom.operators.steps import derive_columns
from barloom.plans import screens
from barloom.queries.data_folder import DataFolder


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return, price change, gain and loss from unscaled adjusted closes."""
    return screens.price_changes(DataFolder(spark, data_dir).bars())


def price_rise_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaled close, its return, and the same-day up/down label used to train the classifiers."""
    scaled = screens.with_scaled_close(DataFolder(spark, data_dir).bars()).drop(
        "adj_close"
    )
    price_col = "scaled_close"
    return derive_columns(
        scaled,
        windows.pct_change(price_col, "adj_close_pct_chg"),
        rise_label(price_col, "price_rise"),
    )


def next_day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with the return and direction of the ticker's next trading day."""
    labelled = screens.with_next_move(DataFolder(spark, data_dir).bars())
    return labelled.select(*DAILY.row_key, "next_date", "next_return", "next_rise")


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation, minimum and maximum of the unscaled adjusted close."""
    return derive_columns(
        DataFolder(spark, data_dir).bars().select(*DAILY.row_key, "adj_close"),
        windows.rolling_mean("adj_close", 21, "mean_21"),
        windows.rolling_std("adj_close", 21, "std_21"),
        windows.rolling_min("adj_close", 14, "min_14"),
        windows.rolling_max("adj_close", 14, "max_14"),
    ).drop("adj_close")


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-, 20- and 100-bar simple moving averages of the scaled close."""
    return _compute_indicator_family(spark, data_dir, indicators.sma)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving averages (spans 5, 12 and 26) and MACD line of the scaled close."""
    return _compute_indicator_family(spark, data_dir, indicators.macd)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger bands around the 21-bar moving average of the scaled close."""
    return _compute_indicator_family(spark, data_dir, indicators.bollinger_bands)


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar stochastic oscillator of the scaled close, its signal line and their difference."""
    return _compute_indicator_family(spark, data_dir, indicators.stochastic_oscillator)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index of the scaled close, ranging from 0 to 1."""
    return _compute_indicator_family(spark, data_dir, indicators.rsi)


def indicator_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled close and all thirteen indicators in one wide table."""
    return _compute_all_indicators(spark, data_dir).drop("adj_close")


def indicator_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect moving average, MACD, oscillator and Bollinger band crossovers for each ticker."""
    return screens.detect_crossovers(_compute_all_indicators(spark, data_dir))


def indicator_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate simple indicator rules as next-day forecasters for each ticker."""
    return screens.score_trend_rules(_compute_all_indicators(spark, data_dir))


def daily_rsi_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tickers by relative strength index for each day."""
    return screens.top_tickers_by_rsi(_compute_all_indicators(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: advancing tickers, tickers above their 100-bar SMA, and mean RSI."""
    return screens.compute_market_breadth(_compute_all_indicators(spark, data_dir))


def _compute_indicator_family(
    spark: SparkSession, data_dir: str, family: indicators.IndicatorFamily
) -> DataFrame:
    return screens.panel_indicators(DataFolder(spark, data_dir).bars(), [family]).drop(
        "adj_close", "scaled_close"
    )


def _compute_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.panel_indicators(DataFolder(spark, data_dir).bars())
