"""Panel-wide indicators, and the signals, screens and baselines derived from them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import numeric
from barloom.functions.sql import double, to_aliased_columns, unpivot_expr, with_columns
from barloom.operators.distribution import repartition_for_compute
from barloom.operators.indicators import (
    FAMILIES,
    LOOKBACK,
    IndicatorFamily,
    add_indicators,
)
from barloom.operators.labels import add_lead_columns, rise_label
from barloom.operators.metrics import confusion_counts, with_scores
from barloom.operators.ranking import top_rows_by_key
from barloom.operators.scaling import minmax_by_key
from barloom.operators.series import DAILY
from barloom.operators.steps import derive_columns
from barloom.operators.windows import first_difference, pct_change

# A signal value must exceed this to count as positive, which filters out rounding noise on flat prices.
NOISE_FLOOR = 1e-6

TREND_SIGNALS = {
    "sma": "sma_20 - sma_100",
    "macd": "macd",
    "stochastic": "k_crossover",
    "rsi": "rsi - 0.5D",
}
BAND_SIGNALS = {
    "upper_band": "scaled_close - bb_upper_band",
    "lower_band": "bb_lower_band - scaled_close",
}


def with_scaled_close(bars: DataFrame) -> DataFrame:
    """Return each bar's key, ``adj_close`` and ``scaled_close`` (the close min-max scaled per ticker)."""
    closes = repartition_for_compute(bars, "ticker").selectExpr(
        *DAILY.row_key, "adj_close", "adj_close AS scaled_close"
    )
    return minmax_by_key(closes, ["scaled_close"])


def panel_indicators(
    bars: DataFrame, families: Iterable[IndicatorFamily] = FAMILIES
) -> DataFrame:
    """Compute the given indicator families on the scaled close, without filling nulls or dropping rows."""
    return add_indicators(with_scaled_close(bars), "scaled_close", families)


def latest_indicators(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest row of :func:`panel_indicators`, with its bar count in ``bars``.

    Scaling uses the full history, but indicators are computed only over the bars that can affect that row.
    """
    numbered = with_columns(
        with_scaled_close(bars), {"bar": f"row_number() {DAILY.ordered}"}
    )
    stats_exprs = {
        "bars": f"count(*) {DAILY.whole}",
        "last_priced": f"max(IF(adj_close IS NULL, 0, bar)) {DAILY.whole}",
    }
    recent = with_columns(numbered, stats_exprs).where(
        f"bar >= last_priced - {LOOKBACK}"
    )
    return (
        add_indicators(recent, "scaled_close")
        .where("bar = bars")
        .drop("bar", "last_priced")
    )


def price_changes(bars: DataFrame) -> DataFrame:
    """Compute each bar's return (``pct_chg``), ``change``, ``gain`` and ``loss`` from unscaled adjusted closes."""
    changes = derive_columns(
        bars,
        pct_change("adj_close", "pct_chg"),
        first_difference("adj_close", "change"),
    )
    gain_loss_exprs = {"gain": numeric.gain("change"), "loss": numeric.loss("change")}
    return changes.select(
        *DAILY.row_key, "pct_chg", "change", *to_aliased_columns(gain_loss_exprs)
    )


def with_next_move(bars: DataFrame) -> DataFrame:
    """Add ``next_date``, ``next_return`` and ``next_rise`` of the unscaled close, and drop each ticker's last bar."""
    returns = derive_columns(
        bars, pct_change("adj_close", "own_return"), rise_label("adj_close", "own_rise")
    )
    with_leads = add_lead_columns(
        returns,
        {"next_date": "date", "next_return": "own_return", "next_rise": "own_rise"},
    )
    return with_leads.drop("own_return", "own_rise")


def detect_crossovers(indicators: DataFrame) -> DataFrame:
    """Return a row for each ``signal`` that changed since the previous bar, with its new state in ``turned_on``."""
    signals = TREND_SIGNALS | BAND_SIGNALS
    states = with_columns(
        indicators,
        {f"{signal}_on": _is_positive_sql(expr) for signal, expr in signals.items()},
    )
    crossovers = {
        f"{name}_turn": f"IF({name}_on != {DAILY.lag(f'{name}_on', 1)}, {name}_on, NULL)"
        for name in signals
    }
    unpivot_sql = unpivot_expr(
        {signal: f"{signal}_turn" for signal in signals}, "signal", "turned_on"
    )
    return (
        with_columns(states, crossovers)
        .selectExpr(*DAILY.row_key, unpivot_sql)
        .where("turned_on IS NOT NULL")
    )


def score_trend_rules(indicators: DataFrame) -> DataFrame:
    """Evaluate the trend signals and an always-up rule as baseline next-day forecasts."""
    rules = {
        "always_up": "true",
        **{rule: _is_positive_sql(expr) for rule, expr in TREND_SIGNALS.items()},
    }
    predictions = with_next_move(indicators).selectExpr(
        "ticker", "next_rise", unpivot_expr(rules, "rule", "up")
    )
    counts = confusion_counts(
        predictions.where("up IS NOT NULL"), ["rule", "ticker"], "next_rise", "int(up)"
    )
    return with_scores(counts, "f1", "auc")


def top_tickers_by_rsi(indicators: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` tickers by RSI for each date. Ties at ten decimal places are broken by ticker."""
    order_by = [F.round("rsi", 10).desc(), "ticker"]
    top_tickers = top_rows_by_key(
        indicators.where("rsi IS NOT NULL"), "date", order_by, top_n
    )
    return top_tickers.select(
        "date", "position", "ticker", "rsi", "macd", "k_indicator"
    )


def compute_market_breadth(indicators: DataFrame) -> DataFrame:
    """Return daily counts of tickers that traded, rose and closed above their 100-bar SMA, plus the mean RSI."""
    agg_exprs = {
        "tickers": "count(*)",
        "risers": "sum(price_rise)",
        "with_sma_100": "count(sma_100)",
        "above_sma_100": f"count_if({_is_positive_sql('scaled_close - sma_100')})",
        "mean_rsi": "avg(rsi)",
    }
    return (
        derive_columns(indicators, rise_label("scaled_close", "price_rise"))
        .groupBy("date")
        .agg(*to_aliased_columns(agg_exprs))
    )


def _is_positive_sql(expr: str) -> str:
    return f"({expr} > {double(NOISE_FLOOR)})"
