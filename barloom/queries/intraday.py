"""Returns, indicators and models over intraday series of any length."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models.logistic import unpivot_model_terms
from barloom.operators.long_series import scaled_returns
from barloom.plans import intraday
from barloom.sources.tables import read_table


def long_series_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaled, gap-filled close of every bar, with its return and direction."""
    return scaled_returns(_read_closes(spark, data_dir), "close")


def long_series_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each ticker's full history."""
    return intraday.exponential_indicators(_read_closes(spark, data_dir))


def long_series_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, Bollinger bands, the stochastic oscillator and RSI over each ticker's full history."""
    return intraday.rolling_indicators(_read_closes(spark, data_dir))


def long_series_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a next-bar logistic model per ticker and return its weights."""
    models = intraday.fit_next_bar_models(_read_closes(spark, data_dir))
    return unpivot_model_terms(models).select(
        "ticker", "term", "weight", "objective", "train_rows"
    )


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.deduplicate_closes(read_table(spark, data_dir, "intraday_bars"))
