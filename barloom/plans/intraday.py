"""Returns, indicators and models for intraday bars, where one ticker's series may be too large for a single executor."""

from pyspark.sql import DataFrame

from barloom.functions.numeric import finite_or_null, increase_indicator
from barloom.functions.sql import with_columns
from barloom.models.block_logistic import fit_logistic_in_blocks
from barloom.operators import indicators
from barloom.operators.cleaning import drop_incomplete
from barloom.operators.long_series import CHUNK_ROWS, apply_in_chunks
from barloom.operators.series import INTRADAY, Series

ROLLING_FAMILIES = (
    indicators.sma,
    indicators.bollinger_bands,
    indicators.stochastic_oscillator,
    indicators.rsi,
)
EXPONENTIAL_COLUMNS = indicators.FAMILY_COLUMNS["macd"]
ROLLING_COLUMNS = tuple(
    name for name in indicators.INDICATORS if name not in EXPONENTIAL_COLUMNS
)

NEXT_BAR_FEATURES = ("macd", "k_indicator", "k_crossover", "rsi")


def deduplicate_closes(intraday_bars: DataFrame) -> DataFrame:
    """Return distinct rows of bar key and close, replacing non-finite closes with NULL."""
    return intraday_bars.selectExpr(
        *INTRADAY.row_key, f"{finite_or_null('close')} AS close"
    ).distinct()


def rolling_indicators(closes: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Compute moving averages, Bollinger bands, the stochastic oscillator and RSI of the scaled close."""

    def add_rolling_indicators(chunks: DataFrame, series: Series) -> DataFrame:
        return indicators.add_indicators(chunks, "close", ROLLING_FAMILIES, series)

    result = apply_in_chunks(
        closes,
        "close",
        add_rolling_indicators,
        max(indicators.SMA_LENGTHS),
        chunk_rows=chunk_rows,
    )
    return result.select(*INTRADAY.row_key, *ROLLING_COLUMNS)


def exponential_indicators(
    closes: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute exponential means and MACD of the scaled close, forward-filled across gaps of any length."""

    def add_macd(chunks: DataFrame, series: Series) -> DataFrame:
        return indicators.add_indicators(chunks, "close", [indicators.macd], series)

    result = apply_in_chunks(
        closes,
        "close",
        add_macd,
        indicators.LOOKBACK,
        carry=EXPONENTIAL_COLUMNS,
        chunk_rows=chunk_rows,
    )
    return result.select(*INTRADAY.row_key, *EXPONENTIAL_COLUMNS)


def fit_next_bar_models(closes: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Fit a logistic model per ticker that predicts the next bar's direction from the current bar's oscillators."""

    def add_lagged_features_and_label(chunks: DataFrame, series: Series) -> DataFrame:
        families = [indicators.macd, indicators.stochastic_oscillator, indicators.rsi]
        lagged_features = {
            feature: series.lag(feature, 1) for feature in NEXT_BAR_FEATURES
        }
        # A bar with non-null oscillators always has a close, so the label needs no forward fill.
        label = increase_indicator("close", series.lag("close", 1))
        return with_columns(
            indicators.add_indicators(chunks, "close", families, series),
            {**lagged_features, "rise": label},
        )

    samples = apply_in_chunks(
        closes,
        "close",
        add_lagged_features_and_label,
        indicators.LOOKBACK + 1,
        chunk_rows=chunk_rows,
    )
    return fit_logistic_in_blocks(
        drop_incomplete(samples, NEXT_BAR_FEATURES), "ticker", NEXT_BAR_FEATURES, "rise"
    )
