"""Data quality checks on the vendor's panel, for errors that scaling and indicators would otherwise mask."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.sql import format_identifiers, to_aliased_columns, with_columns
from barloom.operators.distribution import broadcast_if_small
from barloom.operators.labels import rise_label
from barloom.operators.series import DAILY
from barloom.operators.steps import derive_columns
from barloom.plans.bars import ADJUSTED_MEASURES, ADJUSTED_PRICES, get_bar_versions

QUALITY_CHECKS = {
    "incomplete_bars": " OR ".join(
        f"{measure} IS NULL" for measure in ADJUSTED_MEASURES
    ),
    "nonpositive_bars": f"least({format_identifiers(ADJUSTED_PRICES)}) <= 0",
    "inverted_bars": "adj_high < adj_low",
}


def audit_bar_quality(downloads: DataFrame) -> DataFrame:
    """Count each ticker's duplicate rows, superseded versions, current bars and quality check failures.

    Counts are rolled up by version, bar and ticker, with partial aggregation before each shuffle.
    """
    version_aggs = {
        "copies": "count(*)",
        **{
            check: f"bool_or({predicate})"
            for check, predicate in QUALITY_CHECKS.items()
        },
    }
    bar_aggs = {
        "copies": "sum(copies)",
        "versions": "count(*)",
        **{check: f"max_by({check}, fetched_at)" for check in QUALITY_CHECKS},
    }
    ticker_aggs = {
        "raw_rows": "sum(copies)",
        "repeated_rows": "sum(copies - versions)",
        "superseded_rows": "sum(versions - 1)",
        "bars": "count(*)",
        "first_date": "min(date)",
        "last_date": "max(date)",
        **{check: f"count_if({check})" for check in QUALITY_CHECKS},
    }
    return (
        get_bar_versions(downloads)
        .groupBy("ticker", "date", "fetched_at")
        .agg(*to_aliased_columns(version_aggs))
        .groupBy("ticker", "date")
        .agg(*to_aliased_columns(bar_aggs))
        .groupBy("ticker")
        .agg(*to_aliased_columns(ticker_aggs))
    )


def find_restated_labels(downloads: DataFrame) -> DataFrame:
    """Return bars whose up/down label differs between the originally published and the current closes."""
    close_aggs = {
        "first_close": "min_by(adj_close, fetched_at)",
        "current_close": "max_by(adj_close, fetched_at)",
    }
    bars = (
        get_bar_versions(downloads)
        .groupBy(*DAILY.row_key)
        .agg(*to_aliased_columns(close_aggs))
    )
    labelled = derive_columns(
        bars,
        rise_label("first_close", "first_rise"),
        rise_label("current_close", "current_rise"),
    )
    return labelled.where("first_rise != current_rise")


def find_calendar_gaps(downloads: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return each ticker's consecutive date pairs that skip trading days, with the number of days missed.

    That number is the difference of two cumulative counts, so the cost is independent of the gap length.
    """
    min_day, max_day = (
        trading_days.selectExpr("min(unix_date(date))", "max(unix_date(date))")
        .fillna(0)
        .first()
    )
    calendar = _build_cumulative_calendar(trading_days, min_day - 1, max_day + 1)
    ticker_dates = downloads.select(*DAILY.row_key).distinct()
    clamped = with_columns(
        ticker_dates,
        {"day": f"greatest({min_day - 1}, least(unix_date(date), {max_day + 1}))"},
    )
    gap_exprs = {
        "last_seen": "date",
        "next_seen": DAILY.following("date"),
        "missed_days": f"int({DAILY.following('traded_so_far - traded')} - traded_so_far)",
    }
    return (
        clamped.join(calendar, "day")
        .select("ticker", *to_aliased_columns(gap_exprs))
        .where("missed_days > 0")
    )


def _build_cumulative_calendar(
    trading_days: DataFrame, min_day: int, max_day: int
) -> DataFrame:
    """Return each epoch ``day`` in the inclusive range, with a 0/1 ``traded`` flag and its running sum ``traded_so_far``."""
    days = trading_days.sparkSession.range(
        min_day, max_day + 1, numPartitions=1
    ).selectExpr("int(id) AS day", "0 AS traded")
    by_day = days.union(trading_days.selectExpr("unix_date(date)", "1")).groupBy("day")
    calendar = with_columns(
        by_day.agg(F.max("traded").alias("traded")),
        {"traded_so_far": "sum(traded) OVER (ORDER BY day)"},
    )
    return broadcast_if_small(calendar, max_day - min_day + 1, row_bytes=48)
