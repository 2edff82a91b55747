"""Test Fisher's exact p-values against integer arithmetic, and q-values against a reference formula."""

import math
import random
from fractions import Fraction
from itertools import product

import pytest

from barloom.operators.significance import with_p_values, with_q_values
from barloom.plans.calls import evaluate_significance
from tests.frames import make_dataframe

CONFUSION_SCHEMA = "tn LONG, fp LONG, fn LONG, tp LONG"


def exact_p_value(tn: int, fp: int, fn: int, tp: int) -> float:
    tail_count = sum(
        math.comb(tp + fn, k) * math.comb(tn + fp, tp + fp - k)
        for k in range(tp, tp + fp + 1)
    )
    return float(Fraction(tail_count, math.comb(tn + fp + fn + tp, tp + fp)))


def test_p_values_match_exact_values_including_extreme_tails(spark):
    rng = random.Random(0)
    matrices = [
        *product(range(4), repeat=4),
        (2000, 0, 0, 2000),
        (0, 1500, 1500, 0),
        (400, 3, 2, 350),
        (10**6, 9, 7, 2),
    ]
    matrices += [
        tuple(rng.randrange(rng.choice([10, 100, 700])) for _ in range(4))
        for _ in range(150)
    ]
    for *counts, p_value in with_p_values(
        make_dataframe(spark, CONFUSION_SCHEMA, matrices)
    ).collect():
        assert 0 <= p_value <= 1 and p_value == pytest.approx(
            exact_p_value(*counts), rel=1e-11, abs=1e-300
        )


def test_p_values_are_accurate_for_billions_of_predictions(spark):
    n = 10**9
    matrices = [
        (n, n, n, n),
        (n + 1, n - 1, n - 1, n + 1),
        (2 * n, n, n, 2 * n),
        (n, 2 * n, 2 * n, n),
    ]
    p_values = {
        row[:4]: row.p_value
        for row in with_p_values(
            make_dataframe(spark, CONFUSION_SCHEMA, matrices)
        ).collect()
    }
    p_balanced, p_just_above, p_correlated, p_anticorrelated = map(
        p_values.get, matrices
    )
    # The distribution is symmetric about the balanced matrix, whose probability follows from Stirling's formula.
    assert p_balanced + p_just_above == pytest.approx(1, abs=1e-11)
    assert p_balanced - p_just_above == pytest.approx(
        math.sqrt(2 / (math.pi * n)), abs=1e-11
    )
    assert (p_correlated, p_anticorrelated) == (0, 1)


def test_q_values_are_independent_of_partition_boundaries(spark, many_partitions):
    rng = random.Random(1)
    sizes = {"large": 400, "small": 7, "single": 1}
    p_values = {
        model: [rng.choice([1.0, 0.02, rng.random() ** 4]) for _ in range(sizes[model])]
        for model in sizes
    }
    rows = [
        (model, str(index), p)
        for model, values in p_values.items()
        for index, p in enumerate(values)
    ]
    p_values_df = make_dataframe(
        spark, "model STRING, ticker STRING, p_value DOUBLE", rows
    )
    results = with_q_values(p_values_df, ["model"], ["ticker"]).collect()
    assert sorted(row[:3] for row in results) == sorted(rows)
    for row in results:
        sorted_p_values = sorted(p_values[row.model])
        expected = min(
            len(sorted_p_values) * p / rank
            for rank, p in enumerate(sorted_p_values, 1)
            if p >= row.p_value
        )
        assert (
            row.q_value == pytest.approx(expected, rel=1e-14)
            and row.p_value <= row.q_value <= 1
        )
        assert row.significant == (expected <= 0.05)
    assert {row.significant for row in results} == {True, False}


def test_evaluate_significance_returns_no_rows_for_empty_input(spark):
    assert (
        evaluate_significance(
            make_dataframe(
                spark, f"model STRING, ticker STRING, {CONFUSION_SCHEMA}", []
            )
        ).collect()
        == []
    )
