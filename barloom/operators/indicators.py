"""The five families of technical indicators.

Each family is a function that takes a price column and a series spec and returns projection steps.
To override its parameters, pass e.g. ``functools.partial(sma, lengths=(50, 200))`` to
:func:`add_indicators`.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame

from barloom.functions import numeric
from barloom.functions.sql import double, quoted
from barloom.operators import windows
from barloom.operators.series import DAILY, Series
from barloom.operators.steps import (
    ProjectionSteps,
    merge_steps,
    derive_columns,
    temp_column_name,
    outputs,
)

IndicatorFamily = Callable[[str, Series], ProjectionSteps]

# Indicator parameters used in the study. Lengths and spans are measured in bars.
SMA_LENGTHS = (5, 20, 100)
EWM_SPANS = (5, 12, 26)
MACD_FAST_SPAN = 12
MACD_SLOW_SPAN = 26
BOLLINGER_LENGTH = 21
BOLLINGER_DEVIATIONS = 1.96
STOCHASTIC_LENGTH = 14
STOCHASTIC_SIGNAL_LENGTH = 3
RSI_LENGTH = 14


def sma(
    price: str, series: Series, lengths: Sequence[int] = SMA_LENGTHS
) -> ProjectionSteps:
    """Compute simple moving averages as ``sma_<length>``."""
    return merge_steps(
        *(
            windows.rolling_mean(price, length, f"sma_{length}", series)
            for length in lengths
        )
    )


def macd(
    price: str,
    series: Series,
    spans: Sequence[int] = EWM_SPANS,
    fast: int = MACD_FAST_SPAN,
    slow: int = MACD_SLOW_SPAN,
) -> ProjectionSteps:
    """Compute exponential moving averages ``ewm_<span>`` and ``macd`` (fast minus slow), without a signal line."""
    ewm_columns = {
        span: temp_column_name("ewm", span) for span in sorted({*spans, fast, slow})
    }
    output_exprs = {
        **{f"ewm_{span}": column for span, column in ewm_columns.items()},
        "macd": f"{ewm_columns[fast]} - {ewm_columns[slow]}",
    }
    return [
        *merge_steps(
            *(
                windows.ewm_where_not_null(price, span, column, series)
                for span, column in ewm_columns.items()
            )
        ),
        {
            name: windows.forward_fill_sql(expr, series)
            for name, expr in output_exprs.items()
        },
    ]


def bollinger_bands(
    price: str,
    series: Series,
    length: int = BOLLINGER_LENGTH,
    deviations: float = BOLLINGER_DEVIATIONS,
) -> ProjectionSteps:
    """Compute ``bb_lower_band`` and ``bb_upper_band``: rolling mean -/+ ``deviations`` sample standard deviations."""
    middle_band = temp_column_name("bb_middle")
    stddev = temp_column_name("bb_deviation")
    half_width = f"{double(deviations)} * {stddev}"
    return [
        *merge_steps(
            windows.rolling_mean(price, length, middle_band, series),
            [{stddev: f"stddev_samp({quoted(price)}) {series.last(length)}"}],
        ),
        {
            "bb_lower_band": f"{middle_band} - {half_width}",
            "bb_upper_band": f"{middle_band} + {half_width}",
        },
    ]


def stochastic_oscillator(
    price: str,
    series: Series,
    length: int = STOCHASTIC_LENGTH,
    signal_length: int = STOCHASTIC_SIGNAL_LENGTH,
) -> ProjectionSteps:
    """Compute ``k_indicator``, its rolling mean ``k_signal`` and their difference ``k_crossover``.

    The indicator scales the price to [0, 1] using its own rolling minimum and maximum; the bars' highs
    and lows are not used. It is NULL if the price is constant over the window.
    """
    price_sql = quoted(price)
    rolling_min = temp_column_name("k_low")
    rolling_max = temp_column_name("k_high")
    indicator = numeric.min_max_scale(price_sql, rolling_min, rolling_max)
    signal = windows.rolling("avg", indicator, signal_length, series)
    return [
        {
            rolling_min: windows.rolling("min", price_sql, length, series),
            rolling_max: f"max({price_sql}) {series.last(length)}",
        },
        {
            "k_indicator": indicator,
            "k_signal": signal,
            "k_crossover": f"{indicator} - {signal}",
        },
    ]


def rsi(price: str, series: Series, length: int = RSI_LENGTH) -> ProjectionSteps:
    """Compute ``rsi`` in [0, 1] as gains / (gains + losses) over the last ``length`` price changes.

    The changes are not smoothed. The result is NULL if the window is flat or has missing values.
    """
    change = temp_column_name("rsi_change")
    window = series.last(length)
    gain_ratio = (
        f"try_divide(sum({numeric.gain(change)}) {window}, sum(abs({change})) {window})"
    )
    return [
        *windows.first_difference(price, change, series),
        {"rsi": f"IF(count({change}) {window} = {length}, {gain_ratio}, NULL)"},
    ]


FAMILIES = (sma, macd, bollinger_bands, stochastic_oscillator, rsi)

# The number of preceding bars that can affect the indicators of a row with a non-NULL price.
LOOKBACK = max(*SMA_LENGTHS, *map(windows.ewm_reach, EWM_SPANS))

# Output columns of each family, in feature table column order.
FAMILY_COLUMNS = {
    family.__name__: outputs(family("price", DAILY)) for family in FAMILIES
}
INDICATORS = tuple(chain(*FAMILY_COLUMNS.values()))


def add_indicators(
    bars: DataFrame,
    price: str,
    families: Iterable[IndicatorFamily] = FAMILIES,
    series: Series = DAILY,
) -> DataFrame:
    """Add the given indicator families, computed from ``price``. They share one shuffle and one sort."""
    return derive_columns(bars, *(family(price, series) for family in families))
