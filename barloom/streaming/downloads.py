"""Live views of the vendor's daily bars, from a stream of downloads with duplicates, late bars and corrections."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from barloom.operators.indicators import INDICATORS
from barloom.operators.scaling import scaling_bounds
from barloom.operators.series import DAILY
from barloom.plans.bars import ADJUSTED_MEASURES, get_bar_versions
from barloom.plans.market import MARKET_SERIES, attach_market
from barloom.plans.screens import latest_indicators
from barloom.plans.stores import bar_store, upsert_bars
from barloom.sources.keyed_table import TICKER_BUCKETS, KeyedTable
from barloom.sources.tables import SCHEMAS
from barloom.streaming.live_table import LiveTable, for_each_batch


def live_bars_with_market(
    downloads: DataFrame, market: DataFrame, state_dir: str
) -> LiveTable:
    """Maintain the latest version of every bar, joined to the market series on the exact date."""
    schema = ", ".join(
        [SCHEMAS["daily_bars"], *(f"{series} DOUBLE" for series in MARKET_SERIES)]
    )
    table = KeyedTable(
        downloads.sparkSession,
        f"{state_dir}/bars",
        schema,
        DAILY.row_key,
        version="fetched_at",
    )
    enriched_df = attach_market(get_bar_versions(downloads), market)
    return LiveTable(for_each_batch(enriched_df, state_dir, table.upsert), table.read)


def live_scaling_bounds(downloads: DataFrame, state_dir: str) -> LiveTable:
    """Maintain the count, min and max per ticker and measure. Bounds can narrow when an extreme is corrected."""
    schema = "ticker STRING, measure STRING, present LONG, min_value DOUBLE, max_value DOUBLE"
    return _build_ticker_live_table(
        downloads,
        state_dir,
        schema,
        lambda bars: scaling_bounds(bars, ADJUSTED_MEASURES, DAILY.keys),
    )


def live_indicators(downloads: DataFrame, state_dir: str) -> LiveTable:
    """Maintain each ticker's bar count (``bars``) and the scaled close and indicators of its latest bar."""
    value_fields = ", ".join(f"{name} DOUBLE" for name in ("scaled_close", *INDICATORS))
    return _build_ticker_live_table(
        downloads,
        state_dir,
        f"ticker STRING, date DATE, bars LONG, {value_fields}",
        latest_indicators,
    )


def _build_ticker_live_table(
    downloads: DataFrame,
    state_dir: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
) -> LiveTable:
    """Build a live table by applying ``transform`` to each ticker's current bars.

    A correction can invalidate any earlier result for a ticker, so all bars are stored. Each batch
    recomputes only the affected tickers, reading just their buckets. The first batch, which includes
    any backlog, affects every ticker, so it skips the extra scan for distinct tickers.
    """
    bars_table = bar_store(downloads.sparkSession, f"{state_dir}/bars", TICKER_BUCKETS)
    results_table = KeyedTable(
        downloads.sparkSession, f"{state_dir}/board", schema, DAILY.keys
    )

    def process_batch(batch_df: DataFrame) -> None:
        affected_tickers_df = (
            None if bars_table.is_new() else batch_df.select("ticker").distinct()
        )
        upsert_bars(bars_table, batch_df)
        results_table.upsert(
            transform(
                bars_table.read(matching=affected_tickers_df).where(
                    "ticker IS NOT NULL"
                )
            )
        )

    return LiveTable(
        for_each_batch(downloads, state_dir, process_batch), results_table.read
    )
