"""Tests for evaluation metrics, rankings and curves."""

import math
from fractions import Fraction
from functools import reduce
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import DataFrame

from barloom.functions.kolmogorov import ks_pvalue
from barloom.operators import curves, metrics, profiles, ranking, sketches
from barloom.queries.catalog import QUERIES
from tests import brute_force as plain
from tests.comparing import assert_same_rows, is_close, column, collect_rows
from tests.frames import make_dataframe

RESULT_SCHEMA = "model STRING, ticker STRING, tn LONG, fp LONG, fn LONG, tp LONG"

# Confusion counts (tn, fp, fn, tp) and their expected AUC, F1, accuracy, precision, recall, KS statistic and p-value.
KNOWN_RECORDS = """
692 157 129 817  0.8393564621 0.8510416667 84.0668523677 83.8809034908 86.3636363636 0.0155988858 0.9811722572
693 200 150 752  0.8048693584 0.8112189860 80.5013927577 78.9915966387 83.3702882483 0.0278551532 0.4892861839
152  13  23 158  0.8970701490 0.8977272727 89.5953757225 92.3976608187 87.2928176796 0.0289017341 0.9987517850
152  21  15 158  0.8959537572 0.8977272727 89.5953757225 88.2681564246 91.3294797688 0.0173410405 0.9999999996
121  30  13 182  0.8673289183 0.8943488943 87.5722543353 85.8490566038 93.3333333333 0.0491329480 0.7985843867
128  21  21 176  0.8762307090 0.8934010152 87.8612716763 89.3401015228 89.3401015228 0.0000000000 1.0000000000
"""


def test_metrics_match_known_values(spark):
    cases = [line.split() for line in KNOWN_RECORDS.strip().splitlines()]
    counts_df = make_dataframe(
        spark,
        RESULT_SCHEMA,
        [("m", str(i), *map(int, case[:4])) for i, case in enumerate(cases)],
    )
    for record in collect_rows(metrics.to_performance_records(counts_df)):
        assert is_close(
            [record[name] for name in plain.METRICS],
            [*map(float, cases[int(record["ticker"])][4:])],
        )


def test_null_counts_produce_null_metrics(spark):
    (record,) = collect_rows(
        metrics.to_performance_records(
            make_dataframe(spark, RESULT_SCHEMA, [("m", "A", None, None, None, None)])
        )
    )
    assert record == {"model": "m", "ticker": "A", **dict.fromkeys(plain.RECORD_FIELDS)}


def test_ks_pvalue_is_exact(spark):
    cases = [(n, h) for n in (*range(1, 46), 100, 400) for h in range(n + 1)] + [
        (2500, h) for h in (9, 10, 11, 600)
    ]
    for row in collect_rows(
        make_dataframe(spark, "n LONG, h LONG", cases).selectExpr(
            "*", f"{ks_pvalue('n', 'h')} AS p"
        )
    ):
        assert row["p"] <= 1
        assert math.isclose(
            row["p"], plain.ks_pvalue(row["n"], row["h"]), rel_tol=1e-11
        ), row


def test_ks_pvalue_matches_asymptotic_distribution_for_large_samples(spark):
    cases_df = make_dataframe(
        spark,
        "n LONG, h LONG",
        [(10**12, h) for h in (1, 300_000, 10**6, 3 * 10**6, 10**12)],
    )
    asymptotic_pvalues = [
        2 * sum((-1) ** (j - 1) * math.exp(-((j * z) ** 2)) for j in range(1, 100))
        for z in (0.3, 1, 3)
    ]
    assert is_close(
        column(cases_df.selectExpr("h", f"{ks_pvalue('n', 'h')} AS p"), "p", ["h"]),
        [1, *asymptotic_pvalues, 0],
    )


def test_ranking_compares_exact_fractions_across_partitions(spark, many_partitions):
    large_count = 10**11
    confusion_counts = [counts for counts in product(range(4), repeat=4) if any(counts)]
    confusion_counts += [
        (large_count + 1, 1, 1, large_count),
        (large_count, 1, 1, large_count),
        (large_count + 2, 1, 1, large_count),
        (large_count, 1, 1, large_count + 1),
    ]
    results = [
        (f"model {i % 3}", f"T{i // 2}", *counts)
        for i, counts in enumerate(confusion_counts)
    ]

    def sort_key(result: tuple) -> tuple:
        f1, auc = plain.f1_and_auc(*result[2:]).values()
        return (-f1, auc is None, -(auc or Fraction()), result[1], result[0])

    expected_order = [
        *sorted(results, key=sort_key),
        ("model 0", "A", None, None, None, None),
    ]
    ranked_rows = collect_rows(
        ranking.rank_results(make_dataframe(spark, RESULT_SCHEMA, expected_order[::-1]))
    )
    ranked_rows.sort(key=lambda row: row["model_rank_overall"])
    assert [(row["model"], row["ticker"]) for row in ranked_rows] == [
        result[:2] for result in expected_order
    ]
    assert [row["model_rank_overall"] for row in ranked_rows] == list(
        range(1, len(ranked_rows) + 1)
    )
    for model in ("model 0", "model 1", "model 2"):
        model_ranks = [
            row["model_rank"] for row in ranked_rows if row["model"] == model
        ]
        assert model_ranks == list(range(1, len(model_ranks) + 1))


@pytest.mark.parametrize(
    "name", ["score_separation", "score_roc_curve", "model_summary"]
)
def test_running_sums_accumulate_across_partitions(name, run, sql, many_partitions):
    assert_same_rows(run(QUERIES[name]), sql.result(name))


def test_approximate_auc_is_within_error_bound_across_score_distributions(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=30_000)
    base_scores = rng.normal(size=len(labels)) + labels
    distributions = {
        "narrow": 0.5 + base_scores * 1e-12,
        "wide": np.exp(40 * base_scores),
        "tied": np.sign(base_scores),
        "same": base_scores * 0,
    }
    rows = [
        (name, *pair)
        for name, scores in distributions.items()
        for pair in zip(labels.tolist(), scores.tolist())
    ]
    predictions_df = make_dataframe(
        spark, "shape STRING, actual INT, score DOUBLE", rows
    ).repartition(7)
    exact_auc_df = curves.score_separation(predictions_df, ["shape"]).drop("score_ks")
    assert_same_rows(
        sketches.approximate_auc(predictions_df, ["shape"]),
        exact_auc_df,
        tolerance=0.002,
    )


def test_quantiles_are_within_error_bound_with_skewed_partitions(spark):
    partition_dfs = [
        spark.range(start, end, numPartitions=1)
        for start, end in pairwise([0, 3, 900, 150_000, 200_000])
    ]
    df = reduce(DataFrame.union, partition_dfs).selectExpr(
        "double(id) AS x", "double(NULL) AS absent"
    )
    quantiles = collect_rows(sketches.approximate_quantiles(df, ["x", "absent"]))
    assert {(row["feature"], row["n"]) for row in quantiles} == {("x", 200_000)}
    assert all(abs(row["value"] / 200_000 - row["p"]) <= 0.001 for row in quantiles)


def test_correlations_merge_batches_and_are_stable_with_large_offset(spark):
    a, noise = np.random.default_rng(2).normal(size=(2, 500))
    df = make_dataframe(
        spark,
        "a DOUBLE, b DOUBLE, c DOUBLE",
        [(x + 1e6, x + y, 0.1) for x, y in zip(a, noise)],
    )
    expected = {
        ("a", "b"): np.corrcoef(a, a + noise)[0, 1],
        ("a", "c"): None,
        ("b", "c"): None,
    }
    assert_same_rows(
        profiles.compute_correlations(df.repartitionByRange(5, "a"), ["c", "b", "a"]),
        [
            {"column_a": x, "column_b": y, "correlation": value, "n": 500}
            for (x, y), value in expected.items()
        ],
    )
    empty_input_result_df = profiles.compute_correlations(df.where("a < 0"), ["a", "b"])
    assert collect_rows(empty_input_result_df) == [
        {"column_a": "a", "column_b": "b", "correlation": None, "n": 0}
    ]
