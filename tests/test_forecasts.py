"""Tests for backtesting, data leakage and saved forecasters, using synthetic prices."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from barloom import cli
from barloom.models.logistic import run_feature_ablation
from barloom.operators.metrics import with_scores
from barloom.operators.splits import shuffled_split
from barloom.plans.bars import current_bars
from barloom.plans.features import VENDOR_FEATURES, build_feature_table
from barloom.plans.forecasts import compute_strategy_returns, with_next_log_return
from barloom.plans.saved_forecasters import forecast_store
from barloom.queries.data_folder import DataFolder
from barloom.queries.universe import FIRST_FORECAST_DAY, saved_model_forecasts
from barloom.sources.tables import table_path
from tests import brute_force as plain
from tests.awkward_data import make_daily_rows, make_ticker_csv, random_walk
from tests.comparing import assert_same_rows, collect_rows
from tests.frames import day, make_dataframe, make_panel


def test_returns_include_price_change_across_bad_ticks(spark):
    bars = make_panel(spark, A=[100, 110, 0, -5, None, 55, 66, 0])
    predictions = [
        ("A", day(offset), prediction)
        for offset, prediction in enumerate([1, 0, 0, 0, 1, 0, 1])
    ]
    predictions_df = make_dataframe(
        spark, "ticker STRING, date DATE, prediction INT", predictions
    )
    (result,) = collect_rows(
        compute_strategy_returns(
            predictions_df.join(with_next_log_return(bars, "x"), ["ticker", "date"])
        )
    )
    assert result["holding_return"] == pytest.approx(66 / 100 - 1)
    assert result["strategy_return"] == pytest.approx(1.1 * 0.5 - 1)
    assert result["max_drawdown"] == pytest.approx(0.5)


def test_random_walk_auc_is_at_chance_without_same_day_features(spark, data_dir):
    bars = current_bars(
        make_dataframe(
            spark,
            "daily_bars",
            make_daily_rows("WALK", random_walk(4000, 1), date(2005, 1, 1)),
        )
    )
    split = shuffled_split(
        build_feature_table(bars, DataFolder(spark, data_dir).market(), VENDOR_FEATURES)
    )
    ablation_df = with_scores(
        run_feature_ablation(split, VENDOR_FEATURES.same_day, {"nothing": ()}), "auc"
    )
    auc = {row["left_out"]: row["auc"] for row in collect_rows(ablation_df)}
    assert auc["nothing"] > 0.75 and auc["same_day"] == pytest.approx(0.5, abs=0.03)


def test_saved_model_forecasts(run, sql):
    quotes = (
        sql.result("market_quotes")
        .to_pandas()
        .pivot_table("value", "date", "name", dropna=False)
    )
    index_days = sql.result("market_context")["date"].to_pylist()
    market = plain.min_max_scale(quotes, quotes[quotes.index < FIRST_FORECAST_DAY]).loc[
        index_days
    ]
    expected = []
    for ticker, bars in (
        sql.result("listed_bars")
        .to_pandas()
        .set_index("date")
        .sort_index()
        .groupby("ticker")
    ):
        measures = bars.drop(columns="ticker")
        rows = plain.build_feature_rows(
            plain.min_max_scale(
                measures, measures[measures.index < FIRST_FORECAST_DAY]
            ),
            market,
        )
        training_rows = plain.next_day(rows[rows.date < FIRST_FORECAST_DAY])
        scoring_rows = rows[rows.date >= FIRST_FORECAST_DAY]
        if plain.has_both_classes(training_rows):
            for forecast_date, p in zip(
                scoring_rows.date,
                plain.probabilities(
                    scoring_rows, plain.fit_logistic_weights(training_rows)
                ),
            ):
                expected.append(
                    {
                        "ticker": ticker,
                        "date": forecast_date,
                        "probability": p,
                        "prediction": int(p > 0.5),
                    }
                )
    assert expected
    assert_same_rows(run(saved_model_forecasts), expected, tolerance=1e-7)


def test_rescoring_with_new_days_does_not_change_or_duplicate_forecasts(
    spark, data_dir, tmp_path
):
    ticker_dir = tmp_path / "files"
    closes = [*random_walk(200, 1), 500.0]
    ticker_dir.mkdir()
    (ticker_dir / "OLD.csv").write_text(make_ticker_csv(closes[:190]))
    (ticker_dir / "NEW.csv").write_text(
        "date,open,high,low,close,volume\n2015-05-04,1,1,1,1,1\n"
    )
    (tmp_path / "listing.csv").write_text("Symbol\nOLD\nNEW\n")
    input_args = [f"--ticker-folder={ticker_dir}", f"--models={tmp_path}/models"]
    input_args += [
        f"--{exchange}-listing={tmp_path}/listing.csv" for exchange in ("nyse", "nasd")
    ]
    input_args += [
        f"--{kind}-quotes={table_path(data_dir, f'{kind}_quotes')}"
        for kind in ("index", "rate")
    ]

    def run_scoring() -> list[dict]:
        output_args = [
            f"--forecast-store={tmp_path}/forecasts",
            f"--unmodelled={tmp_path}/unmodelled",
        ]
        cli.main(["score", *input_args, *output_args, "--since=2015-05-01"])
        return collect_rows(
            forecast_store(spark, f"{tmp_path}/forecasts").read().orderBy("date")
        )

    cli.main(["train", *input_args, "--before=2015-05-01"])
    assert pq.read_table(tmp_path / "models")["bounds"].to_pylist()[0]["close"][
        "high"
    ] == max(closes[:181])
    first_run = run_scoring()
    (ticker_dir / "OLD.csv").write_text(make_ticker_csv(closes))
    second_run = run_scoring()
    assert (len(first_run), len(second_run)) == (9, 20) and second_run[:9] == first_run
    assert pd.concat(
        map(pd.read_csv, (tmp_path / "unmodelled").glob("*.csv"))
    ).ticker.tolist() == ["NEW"]
    assert np.isfinite([row["probability"] for row in second_run]).all()
