"""Compare queries with no SQL equivalent against NumPy reference implementations run on SQL-computed features."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from barloom.queries import calls, intraday, panel, universe, watchlist
from tests import brute_force as plain
from tests.comparing import assert_same_rows, collect_rows


def add_f1_and_auc(counts: dict) -> dict:
    return counts | plain.f1_and_auc(**counts)


def assert_minimizes_objective(
    terms_pdf: pd.DataFrame, train_pdf: pd.DataFrame
) -> None:
    """Assert that the fitted weights produce the reported objective and that it matches the reference minimum."""
    weights = (
        terms_pdf.set_index("term")
        .weight[[*plain.feature_names(train_pdf), "intercept"]]
        .to_numpy()
    )
    assert len(terms_pdf) == len(weights)
    assert set(terms_pdf.train_rows) == {len(train_pdf)}
    assert terms_pdf.objective.to_numpy() == pytest.approx(
        plain.objective(train_pdf, weights), rel=1e-10
    )
    min_objective = plain.objective(train_pdf, plain.fit_logistic_weights(train_pdf))
    assert terms_pdf.objective.to_numpy() == pytest.approx(min_objective, rel=1e-7)


def test_grouped_transform(run, sql):
    expected = []
    for ticker, pdf in (
        sql.result("current_bars").to_pandas().sort_values("date").groupby("ticker")
    ):
        closes = pdf.adj_close.to_numpy()
        volumes = pdf.adj_volume.to_numpy()
        for i, day in enumerate(pdf.date):
            closes_to_date, (valid_idx,) = closes[: i + 1], np.nonzero(
                ~np.isnan(volumes[: i + 1])
            )
            close_range = (
                0
                if np.isnan(closes_to_date[-1])
                else np.nanmax(closes_to_date) - np.nanmin(closes_to_date)
            )
            scaled = (
                (closes_to_date[-1] - np.nanmin(closes_to_date)) / close_range
                if close_range
                else None
            )
            ewm = (
                np.average(
                    volumes[valid_idx], weights=(11 / 13) ** (valid_idx[-1] - valid_idx)
                )
                if len(valid_idx)
                else None
            )
            expected.append(
                {
                    "ticker": ticker,
                    "date": day,
                    "running_scaled": scaled,
                    "volume_ewm": ewm,
                }
            )
    assert_same_rows(run(panel.grouped_transform), expected)


def test_logistic_fit(run, sql):
    expected = []
    for ticker, pdf in plain.tickers(sql.result("watchlist_split")):
        train_pdf = pdf[~pdf.is_test]
        if plain.has_both_classes(train_pdf):
            terms = zip(
                [*plain.feature_names(pdf), "intercept"],
                plain.fit_logistic_weights(train_pdf),
            )
            expected += [
                {"ticker": ticker, "term": t, "weight": w, "train_rows": len(train_pdf)}
                for t, w in terms
            ]
    assert_same_rows(run(watchlist.logistic_fit), expected, tolerance=1e-7)


def test_logistic_predict(run, sql):
    test_rows = [
        row
        for row in plain.predict_split(sql.result("watchlist_split"))
        if row["is_test"]
    ]
    predicted_rows = [row for row in test_rows if row["prediction"] is not None]
    expected = plain.select_columns(
        predicted_rows, "ticker", "date", "price_rise", "probability", "prediction"
    )
    assert_same_rows(run(watchlist.logistic_predict), expected, tolerance=1e-7)


def test_logistic_penalty_sweep(run, sql):
    expected = []
    for ticker, pdf in plain.tickers(sql.result("watchlist_split")):
        train_pdf = pdf[~pdf.is_test]
        test_pdf = pdf[pdf.is_test]
        for c in (
            (0.01, 0.1, 1.0, 10.0, 100.0) if plain.has_both_classes(train_pdf) else ()
        ):
            weights = plain.fit_logistic_weights(train_pdf, c)
            fit = {
                "ticker": ticker,
                "c": str(c),
                "objective": plain.objective(train_pdf, weights, c),
            }
            expected.append(
                fit | add_f1_and_auc(plain.logistic_confusion_counts(test_pdf, weights))
            )
    actual = [
        row | {"c": str(row["c"])}
        for row in collect_rows(run(watchlist.logistic_penalty_sweep))
    ]
    assert_same_rows(actual, expected, tolerance=1e-7)


def test_feature_ablation(run, sql):
    patterns = {
        "nothing": "^$",
        "measures": "^adj_[a-z]+$",
        "return": "pct_chg",
        "sma": "^sma",
        "macd": "^ewm|^macd",
        "bollinger_bands": "^bb",
        "stochastic_oscillator": "^k_",
        "rsi": "^rsi",
        "market": "^spy|^vix|^dtb",
    }
    expected = []
    for ticker, pdf in plain.tickers(sql.result("watchlist_split")):
        for feature_group, pattern in (
            patterns.items() if plain.has_both_classes(pdf[~pdf.is_test]) else ()
        ):
            ablated_pdf = pdf.drop(columns=pdf.filter(regex=pattern).columns)
            counts = plain.logistic_confusion_counts(
                ablated_pdf[ablated_pdf.is_test],
                plain.fit_logistic_weights(ablated_pdf[~ablated_pdf.is_test]),
            )
            expected.append(
                {"ticker": ticker, "left_out": feature_group} | add_f1_and_auc(counts)
            )
        lagged_pdf = pdf.assign(**pdf[plain.feature_names(pdf)].shift()).iloc[1:]
        if plain.has_both_classes(lagged_pdf[~lagged_pdf.is_test]):
            counts = plain.logistic_confusion_counts(
                lagged_pdf[lagged_pdf.is_test],
                plain.fit_logistic_weights(lagged_pdf[~lagged_pdf.is_test]),
            )
            expected.append(
                {"ticker": ticker, "left_out": "same_day"} | add_f1_and_auc(counts)
            )
    assert_same_rows(run(watchlist.feature_ablation), expected)


def test_forecast_backtest(run, sql):
    closes = (
        sql.result("current_bars")
        .to_pandas()
        .set_index(["ticker", "date"])
        .sort_index()
        .adj_close
    )
    prices = closes.where(closes > 0).groupby("ticker").ffill().to_dict()
    expected = []
    for ticker, pdf in plain.tickers(sql.result("watchlist_features")):
        train_pdf, test_pdf = plain.split_by_time(plain.next_day(pdf))
        if not plain.has_both_classes(train_pdf):
            continue
        in_position = (
            plain.probabilities(test_pdf, plain.fit_logistic_weights(train_pdf)) > 0.5
        )
        closes = [prices[ticker, day] for day in pdf.date.iloc[len(train_pdf) :]]
        gross_returns = np.array([curr / prev for prev, curr in pairwise(closes)])
        equity_curve = np.cumprod([1, *np.where(in_position, gross_returns, 1)])
        expected.append(
            {
                "ticker": ticker,
                "days": len(test_pdf),
                "days_held": in_position.sum(),
                "entries": sum(
                    curr and not prev for prev, curr in pairwise([False, *in_position])
                ),
                "strategy_return": equity_curve[-1] - 1,
                "holding_return": closes[-1] / closes[0] - 1,
                "max_drawdown": (
                    1 - equity_curve / np.maximum.accumulate(equity_curve)
                ).max(),
            }
        )
    assert_same_rows(run(watchlist.forecast_backtest), expected)


def test_next_day_evaluation(run, sql):
    expected = []
    for ticker, pdf in plain.tickers(sql.result("watchlist_features")):
        if len(pdf) > 1:
            expected += plain.evaluate_ticker(
                ticker, *plain.split_by_time(plain.next_day(pdf)), fixed_k=5
            )
    assert_same_rows(run(watchlist.next_day_evaluation), expected)


def test_walk_forward_evaluation(run, sql):
    expected = []
    for ticker, pdf in plain.tickers(sql.result("watchlist_features")):
        labelled_pdf = plain.next_day(pdf).assign(
            year=[day.year for day in pdf.date.iloc[1:]]
        )
        for year, test_pdf in labelled_pdf.groupby("year"):
            train_pdf = labelled_pdf[labelled_pdf.year < year]
            if plain.has_both_classes(train_pdf):
                counts = plain.logistic_confusion_counts(
                    test_pdf, plain.fit_logistic_weights(train_pdf)
                )
                expected.append(
                    {"ticker": ticker, "year": year, "train_rows": len(train_pdf)}
                    | add_f1_and_auc(counts)
                )
    assert expected
    assert_same_rows(run(watchlist.walk_forward_evaluation), expected)


def test_approximate_neighbours_are_within_distance_tolerance(run, sql):
    vectors_pdf = (
        sql.result("feature_vectors")
        .to_pandas()
        .set_index(["ticker", "date"])
        .sort_index()
    )
    train_pdf = vectors_pdf[~vectors_pdf.is_test]
    test_pdf = vectors_pdf[vectors_pdf.is_test]
    neighbours_pdf = (
        run(watchlist.approx_knn_neighbours)
        .to_pandas()
        .set_index(["ticker", "date", "rank"])
        .sort_index()
    )
    assert list(neighbours_pdf.index) == [
        (*key, rank) for key in test_pdf.index for rank in range(1, 6)
    ]
    assert (
        not neighbours_pdf.reset_index()
        .duplicated(["ticker", "date", "neighbour_ticker", "neighbour_date"])
        .any()
    )

    train_points = np.stack(train_pdf.vector)
    query_points = np.stack(test_pdf.vector)
    neighbour_points = np.stack(
        train_pdf.vector.loc[
            list(zip(neighbours_pdf.neighbour_ticker, neighbours_pdf.neighbour_date))
        ]
    )
    distances = neighbours_pdf.distance.to_numpy().reshape(-1, 5)
    assert np.allclose(
        distances.ravel(),
        np.linalg.norm(neighbour_points - query_points.repeat(5, axis=0), axis=1),
        rtol=0,
        atol=1e-9,
    )
    assert (np.diff(distances) >= 0).all()
    exact_kth_distances = np.array(
        [
            np.partition(np.linalg.norm(train_points - point, axis=1), 4)[4]
            for point in query_points
        ]
    )
    assert (distances <= 1.1 * exact_kth_distances[:, None] + 1e-9).mean() >= 0.95


def test_universe_top20(run, sql):
    top_rows = plain.build_leaderboard(sql.result("listed_split"))[:20]
    assert_same_rows(
        run(universe.universe_top20),
        [{"position": n, **row} for n, row in enumerate(top_rows, start=1)],
    )


def test_sector_comparison(run, sql):
    sectors_by_ticker = defaultdict(set)
    score_pairs_by_sector = defaultdict(list)
    for row in collect_rows(sql.result("listing_rows")):
        sectors_by_ticker[row["symbol"]] |= {row["sector"]} - {None, "", "n/a"}
    records = plain.evaluate_split(sql.result("listed_split"))
    for logistic, knn in zip(records[::2], records[1::2]):
        if knn["f1"] is not None:
            sector = min(sectors_by_ticker[knn["ticker"]], default="n/a")
            score_pairs_by_sector[sector].append(
                ((logistic["f1"], logistic["auc"]), (knn["f1"], knn["auc"]))
            )
    expected = [
        {
            "sector": sector,
            "tickers": len(pairs),
            "logistic_wins": sum(logistic > knn for logistic, knn in pairs),
            "knn_wins": sum(logistic < knn for logistic, knn in pairs),
            "ties": sum(logistic == knn for logistic, knn in pairs),
            "logistic_mean_f1": sum(logistic[0] for logistic, _ in pairs) / len(pairs),
            "knn_mean_f1": sum(knn[0] for _, knn in pairs) / len(pairs),
        }
        for sector, pairs in score_pairs_by_sector.items()
    ]
    assert_same_rows(run(universe.sector_model_comparison), expected)


def test_pooled_model(run, sql):
    pdf = sql.result("listed_split").to_pandas()
    assert_minimizes_objective(
        run(universe.pooled_logistic_fit).to_pandas(),
        pdf.assign(label=pdf.price_rise)[~pdf.is_test],
    )


def test_next_day_forecast(run, sql):
    expected = []
    for ticker, pdf in plain.tickers(sql.result("listed_features")):
        train_pdf = plain.next_day(pdf)
        forecast = {"probability": None, "prediction": None}
        if plain.has_both_classes(train_pdf):
            probability = plain.probabilities(
                pdf, plain.fit_logistic_weights(train_pdf)
            )[-1]
            forecast = {
                "probability": probability,
                "prediction": int(probability > 0.5),
            }
        expected.append(
            {"ticker": ticker, "date": pdf.date.iloc[-1], "train_rows": len(train_pdf)}
            | forecast
        )
    assert_same_rows(run(universe.next_day_forecast), expected, tolerance=1e-7)


def test_feature_quantiles_are_within_rank_error_bound(run, sql):
    features_pdf = sql.result("listed_features").to_pandas()
    quantiles_pdf = run(universe.approx_feature_quantiles).to_pandas().sort_values("p")
    assert len(quantiles_pdf) == 22 * 7
    assert set(quantiles_pdf.n) == {len(features_pdf)}
    for feature, group_pdf in quantiles_pdf.groupby("feature"):
        assert group_pdf.value.is_monotonic_increasing
        for probability, value in zip(group_pdf.p, group_pdf.value):
            assert (features_pdf[feature] < value - 1e-9).sum() <= (
                probability + 0.001
            ) * len(features_pdf) + 1
            assert (features_pdf[feature] <= value + 1e-9).sum() >= (
                probability - 0.001
            ) * len(features_pdf) - 1


def test_approximate_auc_is_within_error_bound(run, sql):
    expected = []
    for model, pdf in sql.result("scored_calls").to_pandas().groupby("model"):
        positives = int(pdf.actual.sum())
        negatives = int((1 - pdf.actual).sum())
        u_statistic = (
            pdf.score.rank()[pdf.actual == 1].sum() - positives * (positives + 1) / 2
        )
        auc = u_statistic / (positives * negatives) if positives and negatives else None
        expected.append(
            {
                "model": model,
                "positives": positives,
                "negatives": negatives,
                "score_auc": auc,
            }
        )
    assert_same_rows(run(calls.approx_score_auc), expected, tolerance=0.002)


def test_next_bar_models(run, sql):
    bars = sql.result("long_series_returns")
    for query_name in ("long_series_macd", "long_series_indicators"):
        bars = bars.join(sql.result(query_name), ["ticker", "bar_time"])
    bars = bars.select(
        [
            "ticker",
            "bar_time",
            "price_rise",
            "macd",
            "k_indicator",
            "k_crossover",
            "rsi",
        ]
    )
    train_by_ticker = {
        ticker: plain.next_day(pdf).dropna()
        for ticker, pdf in plain.tickers(bars, "bar_time")
    }

    models_pdf = run(intraday.long_series_logistic_fit).to_pandas()
    assert set(models_pdf.ticker) == {
        ticker for ticker, pdf in train_by_ticker.items() if plain.has_both_classes(pdf)
    }
    for ticker, terms_pdf in models_pdf.groupby("ticker"):
        assert_minimizes_objective(terms_pdf, train_by_ticker[ticker])
