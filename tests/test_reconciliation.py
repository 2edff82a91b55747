"""Tests for reconciling the two price sources. All bars are synthetic."""

import pytest

from barloom.plans.bars import ADJUSTED_MEASURES
from barloom.plans.reconciliation import reconcile
from barloom.sources.ticker_files import BAR_SCHEMA
from tests.frames import day, make_dataframe


def bars(spark, closes: dict[str, dict[int, float | None]]):
    rows = [
        (ticker, day(offset), close)
        for ticker in closes
        for offset, close in closes[ticker].items()
    ]
    return make_dataframe(
        spark,
        BAR_SCHEMA,
        [(ticker, date, 1.0, 1.0, None, close, 1.0) for ticker, date, close in rows],
    )


def test_reconcile_ignores_days_outside_source_range_and_rounding_differences(spark):
    vendor_closes = {0: 5.0, 2: 10.0, 3: 10.0, 4: 5.0, 6: None, 7: None, 8: 1e6}
    file_closes = {2: 10.005, 3: 10.006, 5: 5.0, 6: None, 7: 5.0, 8: 1e6 + 10, 9: 5.0}
    vendor_bars_df = bars(
        spark, {"BOTH": vendor_closes, "SOLD": {0: 1.0}, "BLANK": {0: None}}
    )
    vendor_bars_df = vendor_bars_df.toDF("ticker", "date", *ADJUSTED_MEASURES)
    file_bars_df = bars(
        spark, {"BOTH": file_closes, "both": {0: 1.0}, "BLANK": {0: 1.0}}
    )
    assert sorted(reconcile(vendor_bars_df, file_bars_df).collect()) == [
        ("BLANK", 1, 1, 1, 0, 0, 1, None),
        ("BOTH", 7, 7, 5, 1, 1, 2, pytest.approx(10)),
        ("SOLD", 1, 0, 0, 0, 0, 0, None),
        ("both", 0, 1, 0, 0, 0, 0, None),
    ]
    assert reconcile(vendor_bars_df.limit(0), file_bars_df.limit(0)).collect() == []
