"""Tests for the classifiers on synthetic data with known results."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from barloom.models import approximate_neighbours as cell_search
from barloom.models import logistic, neighbours, newton
from barloom.models.approximate_neighbours import (
    CellSearchParams,
    find_approximate_neighbours,
)
from barloom.models.block_logistic import fit_logistic_in_blocks
from barloom.models.comparison import compare_classifiers
from barloom.models.samples import ModelSpec
from tests import brute_force as plain
from tests.comparing import collect_rows
from tests.frames import day, make_dataframe

SPEC = ModelSpec(("a", "b"), "label")
SPLIT_SCHEMA = (
    "ticker STRING, date DATE, a DOUBLE, b DOUBLE, label INT, is_test BOOLEAN"
)


def make_noisy_rows(
    ticker: str, num_rows: int, seed: int, noise: float = 1.0
) -> list[tuple]:
    a, b, error = np.random.default_rng(seed).normal(size=(3, num_rows))
    return [
        (
            ticker,
            day(n),
            a[n],
            b[n],
            int(2 * a[n] - b[n] + noise * error[n] > 1),
            n % 3 == 0,
        )
        for n in range(num_rows)
    ]


coordinates = st.sampled_from([0.0, 1.0, 2.0, 1e7, 1e7 + 2**-10, 1e7 + 2**-9])
point_sets = arrays(
    float, st.tuples(st.integers(0, 25), st.just(2)), elements=coordinates
)


@settings(deadline=None, database=None)
@given(point_sets, point_sets, st.integers(1, 8))
def test_nearest_is_exact_with_ties_and_large_coordinates(points, candidates, k):
    squared_distances = np.square(points[:, None] - candidates).sum(axis=2)
    indices, distances = neighbours.nearest(points, candidates, k)
    assert np.array_equal(
        indices, np.argsort(squared_distances, axis=1, kind="stable")[:, :k]
    )
    assert np.allclose(
        distances,
        np.sqrt(np.sort(squared_distances, axis=1)[:, :k]),
        rtol=1e-15,
        atol=0,
    )


@pytest.mark.parametrize("outlier", [1.0, 1e4, -1e4, 1e9])
@pytest.mark.parametrize("c", [0.01, 100.0])
def test_newton_converges_on_separable_data_with_outlier(outlier, c):
    features = np.random.default_rng(3).normal(size=(80, 3))
    labels = (features[:, 0] > 0).astype(int)
    features[0, 0] = outlier
    coefficients, _ = newton.minimise(features, labels, c)
    residuals = (
        1 + np.tanh(newton.compute_margins(features, coefficients) / 2)
    ) / 2 - labels
    assert (
        np.abs(
            [*(coefficients[:-1] + c * features.T @ residuals), residuals.sum()]
        ).max()
        < 1e-7
    )


def test_per_series_model_matches_mllib(spark):
    df = make_dataframe(
        spark, SPLIT_SCHEMA, make_noisy_rows("A", 200, seed=4)
    ).coalesce(1)
    (model,) = collect_rows(logistic.fit_logistic(df, SPEC))
    estimator = LogisticRegression(regParam=1 / 200, standardization=False, tol=1e-10)
    mllib_model = estimator.fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    )
    assert list(model["weights"].values()) == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-5
    )


def test_block_training_converges_with_single_class_blocks(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rows = sorted(
        make_noisy_rows("SORTED", 900, 5), key=lambda row: row[4]
    ) + make_noisy_rows("SHARP", 700, 6, noise=0)
    rows += make_noisy_rows("TINY", 9, 7) + [
        ("ONE CLASS", day(n), n, n, 1, False) for n in range(5)
    ]
    models = collect_rows(
        fit_logistic_in_blocks(
            make_dataframe(spark, SPLIT_SCHEMA, rows).coalesce(3),
            "ticker",
            SPEC.features,
            "label",
        )
    )
    assert sorted(model["ticker"] for model in models) == ["SHARP", "SORTED", "TINY"]
    for model in models:
        train_pdf = pd.DataFrame(
            [row[2:5] for row in rows if row[0] == model["ticker"]],
            columns=["a", "b", "label"],
        )
        assert model["train_rows"] == len(train_pdf)
        weights = np.array([*model["weights"].values()])
        assert model["objective"] == pytest.approx(
            plain.objective(train_pdf, weights), rel=1e-12
        )
        assert model["objective"] == pytest.approx(
            plain.objective(train_pdf, plain.fit_logistic_weights(train_pdf)), rel=1e-8
        )


def test_blocks_are_not_shuffled_by_key_alone(spark, without_broadcasts):
    df = make_dataframe(
        spark, SPLIT_SCHEMA, make_noisy_rows("A", 600, seed=4)
    ).repartition(3)
    (model,) = collect_rows(
        fit_logistic_in_blocks(df, "ticker", SPEC.features, "label")
    )
    assert model["weights"] == pytest.approx(
        collect_rows(logistic.fit_logistic(df, SPEC))[0]["weights"], abs=1e-4
    )
    assert without_broadcasts and not [
        columns for columns in without_broadcasts if "values" in columns
    ]


def make_rows_with_outlier(ticker: str, magnitude: float, label: int) -> list[tuple]:
    return [
        *make_noisy_rows(ticker, 300, seed=1),
        (ticker, day(300), magnitude, 0.0, label, False),
    ]


@pytest.mark.parametrize(
    "fit",
    [
        partial(logistic.fit_logistic, spec=SPEC),
        partial(
            fit_logistic_in_blocks,
            key="ticker",
            features=SPEC.features,
            label=SPEC.label,
        ),
    ],
    ids=["per series", "in blocks"],
)
def test_fit_converges_with_extreme_outlier_and_returns_nulls_on_overflow(
    spark, setting, fit
):
    setting("spark.sql.shuffle.partitions", 1)
    cases = {
        f"{magnitude} {label}": (magnitude, label)
        for magnitude in (1e12, 1e18, 1e30)
        for label in (0, 1)
    }
    rows = [
        row
        for ticker, case in (cases | {"OVERFLOW": (1e200, 1)}).items()
        for row in make_rows_with_outlier(ticker, *case)
    ]
    models = {
        model["ticker"]: model
        for model in collect_rows(
            fit(make_dataframe(spark, SPLIT_SCHEMA, rows).repartition(2))
        )
    }

    # An outlier consistent with the other rows adds no loss. One that contradicts them forces its feature's weight to 0.
    inliers_pdf = pd.DataFrame(
        [row[2:5] for row in make_noisy_rows("", 300, seed=1)],
        columns=["a", "b", "label"],
    )
    for ticker, (_, label) in cases.items():
        equivalent_pdf = inliers_pdf if label else inliers_pdf.assign(a=0.0)
        weights = plain.fit_logistic_weights(equivalent_pdf)
        assert list(models[ticker]["weights"].values()) == pytest.approx(
            weights, abs=1e-4
        )
        assert models[ticker]["objective"] == pytest.approx(
            plain.objective(equivalent_pdf, weights), rel=1e-9
        )
    assert {
        models["OVERFLOW"]["objective"],
        *models["OVERFLOW"]["weights"].values(),
    } == {None}


def test_unconverged_fit_returns_null_predictions(spark):
    split_df = make_dataframe(
        spark, SPLIT_SCHEMA, make_rows_with_outlier("OVERFLOW", 1e200, 1)
    )
    assert {
        (row["probability"], row["prediction"])
        for row in collect_rows(logistic.predict_test_rows(split_df, SPEC))
    } == {(None, None)}
    assert [row["tp"] for row in collect_rows(compare_classifiers(split_df, SPEC))] == [
        None,
        None,
    ]


def test_tied_vote_predicts_zero_and_k_is_capped_at_training_size(spark):
    rows = [
        ("A", day(0), 0, 0, 1, False),
        ("A", day(1), 5, 5, 0, False),
        ("A", day(2), 0, 0, 1, True),
    ]
    (result,) = collect_rows(
        neighbours.classify_test_rows(
            make_dataframe(spark, SPLIT_SCHEMA, [*rows, ("B", day(0), 0, 0, 1, True)]),
            SPEC,
        )
    )
    assert (result["k"], result["up_votes"], result["prediction"]) == (2, 1, 0)


def test_k_is_selected_only_if_f1_and_auc_both_improve(spark):
    sweeps = {
        "A": [(0.6, 0.6), (0.8, 0.55), (0.65, 0.7), (0.7, 0.7)],
        "B": [(0.0, 0.5)],
    }
    rows = [
        (ticker, k, 0, 0, 0, 0, *scores)
        for ticker, sweep in sweeps.items()
        for k, scores in enumerate(sweep, start=1)
    ]
    schema = "ticker STRING, k INT, tn LONG, fp LONG, fn LONG, tp LONG, f1 DOUBLE, auc DOUBLE"
    best_k_rows = collect_rows(
        neighbours.choose_k(make_dataframe(spark, schema, rows[::-1]))
    )
    assert sorted(tuple(row.values()) for row in best_k_rows) == [
        ("A", 3, 0.65, 0.7),
        ("B", None, None, None),
    ]


def test_only_knn_result_is_null_when_no_k_is_selected(spark):
    rows = [
        ("A", day(n), a, 0, label, n > 1)
        for n, (a, label) in enumerate([(0, 0), (9, 1), (0, 1), (9, 0)])
    ]
    results = {
        row["model"]: row
        for row in collect_rows(
            compare_classifiers(make_dataframe(spark, SPLIT_SCHEMA, rows), SPEC)
        )
    }
    assert [results["Logistic_reg"][field] for field in ("tn", "fp", "fn", "tp")] == [
        0,
        1,
        1,
        0,
    ]
    assert {name for name, value in results["KNN"].items() if value is not None} == {
        "model",
        "ticker",
    }


def test_confusion_counts_are_computed_per_series_and_match_k_sweep(spark):
    single_split_rows = [
        (f"ONLY {is_test}", day(n), n, n, n % 2, is_test)
        for is_test in (False, True)
        for n in range(4)
    ]
    split_df = make_dataframe(
        spark, SPLIT_SCHEMA, make_noisy_rows("A", 200, seed=3) + single_split_rows
    )
    comparison_df = compare_classifiers(split_df, SPEC, k=6)
    results = {
        (row["model"], row["ticker"]): row for row in collect_rows(comparison_df)
    }
    (sweep_row,) = collect_rows(neighbours.sweep_k(split_df, SPEC).where("k = 6"))
    assert all(
        results["KNN", "A"][field] == sweep_row[field]
        for field in ("tn", "fp", "fn", "tp")
    )
    assert {ticker for _, ticker in results} == {"A", "ONLY True"} and results[
        "KNN", "ONLY True"
    ]["tp"] is None
    assert (
        "posexplode" not in comparison_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_multilevel_cell_search_has_high_recall_with_duplicate_points(spark):
    rows = make_noisy_rows("A", 2000, seed=8) + [
        ("COPIES", day(n), 0.5, 0.5, 0, n % 3 == 0) for n in range(1000)
    ]
    search_params = CellSearchParams(cell_rows=40, max_branches=8, shard_rows=200)
    neighbours_pdf = (
        find_approximate_neighbours(
            make_dataframe(spark, SPLIT_SCHEMA, rows), SPEC, search=search_params
        )
        .toArrow()
        .to_pandas()
    )
    assert not neighbours_pdf.duplicated(
        ["ticker", "date", "neighbour_ticker", "neighbour_date"]
    ).any()

    train_points, query_points = (
        np.array([row[2:4] for row in rows if row[5] == is_test])
        for is_test in (False, True)
    )
    distances = (
        neighbours_pdf.sort_values(["ticker", "date", "rank"])
        .distance.to_numpy()
        .reshape(len(query_points), 5)
    )
    exact_distances = np.sort(
        np.linalg.norm(query_points[:, None] - train_points, axis=2), axis=1
    )[:, :5]
    assert np.isclose(distances, exact_distances).mean() > 0.99


def test_cell_search_shuffles_only_above_broadcast_limit_with_same_results(
    spark, monkeypatch
):
    duplicate_rows = [("COPIES", day(n), 0.5, 0.5, 0, n == 0) for n in range(30)]
    split_df = make_dataframe(
        spark, SPLIT_SCHEMA, make_noisy_rows("A", 900, seed=9) + duplicate_rows
    )
    search_params = CellSearchParams(cell_rows=20, max_branches=4)
    original_descend = cell_search._descend
    shuffled_levels = []

    def descend_spy(points, max_cells, levels_left, *args):
        shuffled_levels.append(levels_left)
        return original_descend(points, max_cells, levels_left, *args)

    monkeypatch.setattr(cell_search, "_descend", descend_spy)
    broadcast_result = sorted(
        find_approximate_neighbours(split_df, SPEC, search=search_params).collect()
    )
    assert len(broadcast_result) == 301 * 5 and not shuffled_levels
    assert [
        row.neighbour_date for row in broadcast_result if row.ticker == "COPIES"
    ] == [day(n) for n in range(1, 6)]

    monkeypatch.setattr(cell_search, "BROADCAST_LIMIT_BYTES", 100)
    assert (
        sorted(
            find_approximate_neighbours(split_df, SPEC, search=search_params).collect()
        )
        == broadcast_result
    )
    assert shuffled_levels == [2, 1]
