"""Market-wide series used as features for every ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, sequence, struct

from barloom.functions.numeric import finite_or_null, from_percent
from barloom.functions.sql import to_aliased_columns, with_columns
from barloom.operators.cleaning import forward_fill
from barloom.operators.distribution import broadcast_if_small
from barloom.operators.scaling import minmax_by_key
from barloom.operators.series import Series
from barloom.plans.bars import STUDY_PERIOD, Period

# Vendor identifiers for the market index, the volatility index and the three-month Treasury rate.
INDEX_SYMBOLS = {"spy_adj_close": "SPY", "vix_adj_close": "^VIX"}
RATE_CODES = {"dtb3": "DTB3"}

MARKET_SERIES = (*INDEX_SYMBOLS, *RATE_CODES)


def aligned_series(
    index_quotes: DataFrame, rate_quotes: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the adjusted index closes and the rate (as a fraction) for every date with an index quote."""
    return _pivot_quotes(_quotes(index_quotes, rate_quotes, period))


def build_scaled_context(
    index_quotes: DataFrame, rate_quotes: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the aligned series, each min-max scaled over its own dates before rate-only dates are dropped.

    The result has at most one row per day of ``period``; that bound determines whether it is broadcast.
    """
    quotes = _quotes(index_quotes, rate_quotes, period).distinct()
    context = _pivot_quotes(
        minmax_by_key(quotes, ["value"], Series(("series",), "date"))
    )
    return broadcast_if_small(context, period.days, row_bytes=64)


def build_unscaled_context(
    index_quotes: DataFrame, rate_quotes: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return :func:`aligned_series`, with a broadcast hint if ``period`` is short enough."""
    return broadcast_if_small(
        aligned_series(index_quotes, rate_quotes, period), period.days, row_bytes=64
    )


def running_bounds(
    index_quotes: DataFrame, rate_quotes: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the running min and max, ``<series>_low`` and ``<series>_high``, for every day from the first quote on."""
    spec = Series(("series",), "date")
    window_exprs = {
        "low": f"min(value) {spec.so_far}",
        "high": f"max(value) {spec.so_far}",
        "last_day": f"coalesce(date_sub({spec.following('date')}, 1), DATE '{period.end}')",
    }
    quotes = (
        _quotes(index_quotes, rate_quotes, period)
        .groupBy(*spec.row_key)
        .agg(F.max("value").alias("value"))
    )
    daily_bounds = with_columns(quotes, window_exprs).withColumn(
        "date", explode(sequence("date", "last_day"))
    )
    pivot_aggs = {
        f"{series}_{bound}": f"max(IF(series = '{series}', {bound}, NULL))"
        for series in MARKET_SERIES
        for bound in ("low", "high")
    }
    return broadcast_if_small(
        daily_bounds.groupBy("date").agg(*to_aliased_columns(pivot_aggs)),
        period.days,
        row_bytes=96,
    )


def series_bounds(
    index_quotes: DataFrame, rate_quotes: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return a single struct with the ``low`` and ``high`` scaling bounds of each series in :func:`aligned_series`."""
    value_exprs = {
        series: f"IF(series = '{series}', value, NULL)" for series in MARKET_SERIES
    }
    bounds_aggs = {
        series: f"struct(min({expr}) AS low, max({expr}) AS high)"
        for series, expr in value_exprs.items()
    }
    return _quotes(index_quotes, rate_quotes, period).agg(
        struct(*to_aliased_columns(bounds_aggs))
    )


def get_trading_days(index_quotes: DataFrame) -> DataFrame:
    """Return all distinct dates with an index quote, regardless of the study period."""
    return (
        _map_series_names(index_quotes, "symbol", INDEX_SYMBOLS, "adj_close")
        .select("date")
        .distinct()
    )


def attach_market(bars: DataFrame, market: DataFrame) -> DataFrame:
    """Left join the market series on ``date``, leaving NULLs for unmatched dates."""
    return bars.join(market, "date", "left")


def join_market_and_fill(bars: DataFrame, market: DataFrame) -> DataFrame:
    """Join the market series, forward-fill them within each ticker, and add a ``market_day`` flag.

    This is not an as-of join: a value from a day on which the ticker has no bar is never used.
    """
    joined = attach_market(bars, market.withColumn("market_day", lit(True))).fillna(
        {"market_day": False}
    )
    return forward_fill(joined, MARKET_SERIES)


def _quotes(
    index_quotes: DataFrame, rate_quotes: DataFrame, period: Period
) -> DataFrame:
    indices = _map_series_names(
        index_quotes, "symbol", INDEX_SYMBOLS, finite_or_null("adj_close")
    )
    rates = _map_series_names(
        rate_quotes, "code", RATE_CODES, from_percent(finite_or_null("value"))
    )
    return period.select(indices.unionByName(rates))


def _map_series_names(
    quotes: DataFrame, column: str, vendor_names: dict[str, str], value_expr: str
) -> DataFrame:
    cases = " ".join(
        f"WHEN '{vendor_name}' THEN '{series}'"
        for series, vendor_name in vendor_names.items()
    )
    filtered = quotes.where(col(column).isin(*vendor_names.values()))
    return filtered.selectExpr(
        f"CASE {column} {cases} END AS series", "date", f"{value_expr} AS value"
    )


def _pivot_quotes(quotes: DataFrame) -> DataFrame:
    """Pivot the series into columns in one aggregation, equivalent to outer joining the indices and left joining the rate."""
    pivot_aggs = {
        series: f"max(IF(series = '{series}', value, NULL))" for series in MARKET_SERIES
    }
    index_quoted = bool_or(col("series").isin(*INDEX_SYMBOLS)).alias("index_quoted")
    return (
        quotes.groupBy("date")
        .agg(*to_aliased_columns(pivot_aggs), index_quoted)
        .where("index_quoted")
        .drop("index_quoted")
    )
