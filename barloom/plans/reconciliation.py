"""Reconcile the vendor's panel against the ticker files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.sql import double, to_aliased_columns, with_columns
from barloom.operators.series import DAILY
from barloom.plans.bars import ADJUSTED_MEASURES
from barloom.sources.ticker_files import MEASURES


@dataclass(frozen=True)
class Tolerance:
    """The maximum allowed difference between file and vendor values: ``absolute + relative * abs(vendor_value)``.

    The defaults allow for prices rounded to cents and volumes rounded to six digits.
    """

    absolute: float = 0.005
    relative: float = 1e-5

    def agree(self, file_value: str, vendor_value: str) -> str:
        """Return a null-safe SQL predicate for equality within tolerance. NULL matches only NULL."""
        within_tolerance = f"abs({file_value} - {vendor_value}) <= {double(self.absolute)} + {double(self.relative)} * abs({vendor_value})"
        return f"coalesce({within_tolerance}, {file_value} <=> {vendor_value})"


def compare_daily_bars(
    vendor_bars: DataFrame, file_bars: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Compare the sources with a full outer join on ticker and date. Each source must be unique on that key.

    ``at_vendor`` and ``in_file`` flag which sources have the bar. For matched rows, ``differs`` is true if any
    measure does not match the vendor's adjusted value, and ``close_gap`` is the absolute difference in closes.
    """
    sources = vendor_bars.selectExpr("*", "true AS at_vendor"), file_bars.selectExpr(
        "*", "true AS in_file"
    )
    measures_match = " AND ".join(map(tolerance.agree, MEASURES, ADJUSTED_MEASURES))
    comparison_exprs = {
        "at_vendor": "at_vendor IS NOT NULL",
        "in_file": "in_file IS NOT NULL",
        "differs": f"coalesce(at_vendor AND in_file AND NOT ({measures_match}), false)",
        "close_gap": "abs(close - adj_close)",
    }
    return DataFrame.join(*sources, list(DAILY.row_key), "full").select(
        *DAILY.row_key, *to_aliased_columns(comparison_exprs)
    )


def reconcile(
    vendor_bars: DataFrame, file_bars: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Summarise each ticker's bar counts, shared, missing and mismatched days, and maximum close difference.

    The sources may cover different date ranges, so a day counts as missing only between a source's first and last bar.
    """

    def within_date_range(source_flag: str) -> str:
        source_date = f"IF({source_flag}, date, NULL)"
        return f"date > min({source_date}) {DAILY.whole} AND date < max({source_date}) {DAILY.whole}"

    range_flags = {
        "within_file": within_date_range("in_file"),
        "within_vendor": within_date_range("at_vendor"),
    }
    summary_aggs = {
        "vendor_bars": "count_if(at_vendor)",
        "file_bars": "count_if(in_file)",
        "shared_days": "count_if(at_vendor AND in_file)",
        "missing_in_file": "count_if(within_file AND NOT in_file)",
        "missing_at_vendor": "count_if(within_vendor AND NOT at_vendor)",
        "differing_days": "count_if(differs)",
        "max_close_gap": "max(close_gap)",
    }
    return (
        with_columns(compare_daily_bars(vendor_bars, file_bars, tolerance), range_flags)
        .groupBy("ticker")
        .agg(*to_aliased_columns(summary_aggs))
    )
