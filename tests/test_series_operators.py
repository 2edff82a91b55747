"""Test scaling, windows, indicators, labels and splits against hand-computed values and pandas."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from barloom.operators import cleaning, indicators, scaling, splits, windows
from barloom.operators.grouped import grouped_transform
from barloom.operators.labels import rise_label
from barloom.operators.series import Series
from barloom.operators.steps import derive_columns
from barloom.plans.market import join_market_and_fill
from tests.comparing import is_close, column, collect_rows
from tests.frames import day, make_dataframe, make_panel


def test_minmax_scales_each_series_independently(spark):
    bars = make_panel(
        spark, A=[20, 10, None, 30, 15], B=[7, 7], C=[-1.7e308, 0, 1.7e308]
    )
    assert column(scaling.minmax_by_key(bars, ["x"]), "x") == [
        0.5,
        0,
        None,
        1,
        0.25,
        None,
        None,
        0,
        0.5,
        1,
    ]


def test_rise_from_zero_has_positive_label_and_null_pct_change(spark):
    bars = make_panel(spark, A=[0.5, 0, 0, 1, 0.25], B=[1, None, 2])
    rows = collect_rows(
        derive_columns(
            bars,
            windows.pct_change("x", "ratio"),
            windows.first_difference("x", "step"),
            rise_label("x", "up"),
        )
    )
    assert column(rows, "ratio") == [None, -1, None, None, -0.75, None, 0, 1]
    assert column(rows, "step") == [None, -0.5, 0, 1, -0.75, None, None, None]
    assert column(rows, "up") == [0, 0, 0, 1, 0, 0, 0, 1]


def test_windows_match_pandas_on_long_series_with_nulls_without_overflow(spark):
    values = pd.Series(np.random.default_rng(0).normal(size=9000))
    values[
        [
            *range(3),
            *range(250, 9000, 313),
            511,
            1024,
            *range(1030, 2700),
            *range(2701, 4100),
        ]
    ] = None
    expected = {
        **{f"ewm_{span}": values.ewm(span=span).mean() for span in (2, 5, 26, 200)},
        **{
            f"mean_{length}": values.rolling(length).mean()
            for length in (1, 3, 21, 130)
        },
        "std": values.rolling(21).std(),
        "low": values.rolling(14).min(),
        "high": values.rolling(14).max(),
    }
    derived_df = derive_columns(
        make_panel(spark, A=[None if math.isnan(value) else value for value in values]),
        *(windows.ewm_mean("x", span, f"ewm_{span}") for span in (2, 5, 26, 200)),
        *(
            windows.rolling_mean("x", length, f"mean_{length}")
            for length in (1, 3, 21, 130)
        ),
        windows.rolling_std("x", 21, "std"),
        windows.rolling_min("x", 14, "low"),
        windows.rolling_max("x", 14, "high"),
    )
    actual = (
        derived_df.toArrow()
        .sort_by("date")
        .drop_columns(["ticker", "date", "x"])
        .to_pandas()
    )
    pd.testing.assert_frame_equal(
        actual, pd.DataFrame(expected), check_like=True, rtol=0, atol=1e-12
    )


def test_indicators_for_rising_falling_and_flat_prices(spark):
    bars = make_panel(spark, A=range(1, 22), B=range(21, 0, -1), C=[0.1] * 21)
    rows = collect_rows(indicators.add_indicators(bars, "x"))
    assert (
        column(rows, "rsi")
        == [None] * 14 + [1] * 7 + [None] * 14 + [0] * 7 + [None] * 21
    )
    assert (
        column(rows, "k_indicator")
        == [None] * 13 + [1] * 8 + [None] * 13 + [0] * 8 + [None] * 21
    )
    assert column(rows, "k_crossover") == ([None] * 15 + [0] * 6) * 2 + [None] * 21
    assert is_close(
        column(rows, "bb_lower_band")[19:21], [None, -1.161480], tolerance=1e-6
    )
    assert is_close(
        column(rows, "bb_upper_band")[20::21],
        [23.161480, 23.161480, 0.1],
        tolerance=1e-6,
    )


def test_add_indicators_supports_custom_families_parameters_and_columns(spark):
    bars = make_panel(spark, A=[1, 2, 6]).toDF("the symbol", "trading day", "Adj Close")
    series = Series(("the symbol",), "trading day")
    result = bars.transform(
        indicators.add_indicators,
        "Adj Close",
        [partial(indicators.sma, lengths=[2])],
        series,
    )
    assert result.columns == [*bars.columns, "sma_2"]
    assert column(result, "sma_2", ["trading day"]) == [None, 1.5, 4]
    all_indicators_df = indicators.add_indicators(bars, "Adj Close", series=series)
    assert all_indicators_df.columns == [*bars.columns, *indicators.INDICATORS]


@pytest.mark.parametrize(
    "build", [windows.rolling_mean, windows.rolling_min, windows.ewm_mean]
)
def test_zero_length_window_is_rejected(build):
    with pytest.raises(ValueError, match="needs"):
        build("x", 0, "y")


def test_repair_missing_forward_fills_within_each_series(spark):
    bars = cleaning.nonfinite_to_null(
        make_panel(spark, A=[None, 1, math.inf, math.nan], B=[-math.inf, 2]), ["x"]
    )
    repaired = collect_rows(cleaning.repair_missing(bars, ["x"]))
    assert column(repaired, "x") == [1, 1, 1, 2]
    assert column(repaired, "filled_values") == [0, 1, 1, 0]


def test_deduplication_keeps_latest_version_even_if_value_is_null(spark):
    versions = make_dataframe(
        spark,
        "id INT, version INT, x DOUBLE",
        [(1, 2, None), (1, 1, 5), (1, 2, None), (2, 1, 7)],
    )
    assert column(
        cleaning.keep_latest_version(versions, ["id"], "version"), "x", ["id"]
    ) == [None, 7]


def test_market_join_ignores_values_from_dates_without_a_bar(spark):
    bars = make_dataframe(
        spark, "ticker STRING, date DATE", [("A", day(1)), ("A", day(3))]
    )
    schema = "date DATE, spy_adj_close DOUBLE, vix_adj_close DOUBLE, dtb3 DOUBLE"
    enriched = collect_rows(
        join_market_and_fill(
            bars,
            make_dataframe(spark, schema, [(day(1), 1, 1, 10), (day(2), 2, 2, 20)]),
        )
    )
    assert column(enriched, "dtb3") == [10, 10]
    assert column(enriched, "market_day") == [True, False]


def test_shuffled_split_has_exact_size_and_is_deterministic_per_seed(spark):
    def collect_test_keys(df, **options) -> set:
        split_rows = collect_rows(splits.shuffled_split(df, **options))
        return {(row["ticker"], row["date"]) for row in split_rows if row["is_test"]}

    bars = make_panel(spark, A=[0] * 4486, B=[0] * 863, C=[0], D=[0] * 35)
    test_keys = collect_test_keys(bars)
    assert [sum(ticker == name for ticker, _ in test_keys) for name in "ABCD"] == [
        1795,
        346,
        1,
        14,
    ]
    assert collect_test_keys(bars.where("ticker = 'B'").repartition(5)) == {
        key for key in test_keys if key[0] == "B"
    }
    assert collect_test_keys(bars, seed=7) != test_keys


def test_chronological_split_size_is_unaffected_by_floating_point_error(spark):
    split_df = splits.chronological_split(
        make_panel(spark, A=[0] * 100), test_share=0.07
    )
    assert column(split_df, "is_test") == [False] * 93 + [True] * 7


def test_grouped_transform_passes_full_ordered_series_to_rule(spark):
    rules = {"reversed": ("x", lambda values: values.to_numpy()[::-1])}
    assert column(
        grouped_transform(make_panel(spark, A=[None, 2, 3], B=[4]), rules), "reversed"
    ) == [3, 2, None, 4]


def test_grouped_transform_raises_if_rule_changes_series_length(spark):
    with pytest.raises(
        PythonException, match="Rule 'short' must keep the length of a series"
    ):
        grouped_transform(
            make_panel(spark, A=[1, None]), {"short": ("x", pd.Series.dropna)}
        ).collect()
