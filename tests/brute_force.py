"""Brute-force reference models and metrics, computed one ticker at a time without using barloom."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

NON_FEATURE_COLUMNS = {
    "ticker",
    "date",
    "bar_time",
    "price_rise",
    "is_test",
    "label",
    "year",
}
METRICS = ("auc", "f1", "accuracy", "precision", "recall", "ks_stat", "ks_pvalue")
RECORD_FIELDS = ("confusion_matrix", "fpr", "tpr", *METRICS)


def tickers(
    table: pa.Table, order_by: str = "date"
) -> Iterator[tuple[str, pd.DataFrame]]:
    """Iterate over each ticker's sorted rows, using the same row's ``price_rise`` as the label."""
    df = table.to_pandas().sort_values(order_by)
    return iter(df.assign(label=df.price_rise).groupby("ticker"))


def min_max_scale(df: pd.DataFrame, fit_df: pd.DataFrame) -> pd.DataFrame:
    return (df - fit_df.min()) / (fit_df.max() - fit_df.min()).replace(0, np.nan)


def build_feature_rows(
    measures: pd.DataFrame, market: pd.DataFrame, price_col: str = "close"
) -> pd.DataFrame:
    """Build labelled, null-free feature rows from one ticker's scaled measures. Both inputs are indexed by date."""

    def rolling(values: pd.Series, length: int) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(
            np.r_[np.full(length - 1, np.nan), values], length
        )

    x, df = measures[price_col], measures.copy()
    df[f"{price_col}_pct_chg"] = x.ffill() / x.ffill().shift() - 1
    df = df.assign(
        **{f"sma_{length}": rolling(x, length).mean(axis=1) for length in (5, 20, 100)}
    )
    df = df.assign(**{f"ewm_{span}": x.ewm(span=span).mean() for span in (5, 12, 26)})
    df["macd"] = df.ewm_12 - df.ewm_26
    middle_band = rolling(x, 21).mean(axis=1)
    half_width = 1.96 * rolling(x, 21).std(axis=1, ddof=1)
    df["bb_lower_band"], df["bb_upper_band"] = (
        middle_band - half_width,
        middle_band + half_width,
    )
    df["k_indicator"] = (x - rolling(x, 14).min(axis=1)) / np.ptp(
        rolling(x, 14), axis=1
    )
    df["k_signal"] = rolling(df.k_indicator, 3).mean(axis=1)
    df["k_crossover"] = df.k_indicator - df.k_signal
    gains = pd.Series(rolling(x.diff().clip(lower=0), 14).sum(axis=1), x.index)
    df["rsi"] = gains / rolling(x.diff().abs(), 14).sum(axis=1)
    price_rise = (x.ffill().diff() > 0).astype(int)
    filled_df = df.join(market).replace([np.inf, -np.inf], np.nan).ffill()
    return (
        filled_df.assign(price_rise=price_rise, label=price_rise).dropna().reset_index()
    )


def next_day(df: pd.DataFrame) -> pd.DataFrame:
    """Label each row with the next row's ``price_rise`` and drop the last row."""
    return df.iloc[:-1].assign(label=df.price_rise.to_numpy()[1:])


def split_by_time(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split time-ordered rows into train and test sets, holding out the latest 40%."""
    train_size = len(df) - math.ceil(2 * len(df) / 5)
    return df.iloc[:train_size], df.iloc[train_size:]


def feature_names(df: pd.DataFrame) -> list[str]:
    return [name for name in df.columns if name not in NON_FEATURE_COLUMNS]


def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.c_[df[feature_names(df)].to_numpy(), np.ones(len(df))]


def has_both_classes(df: pd.DataFrame) -> bool:
    return df.label.nunique() == 2


def objective(df: pd.DataFrame, weights: np.ndarray, c: float = 1.0) -> float:
    margins = build_design_matrix(df) @ weights
    return (
        weights[:-1] @ weights[:-1] / 2
        + c * np.logaddexp(0, np.where(df.label, -margins, margins)).sum()
    )


def probabilities(df: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(build_design_matrix(df) @ weights / 2)) / 2


def fit_logistic_weights(df: pd.DataFrame, c: float = 1.0) -> np.ndarray:
    """Fit by iteratively reweighted least squares until the gradient is near zero, which confirms the minimum."""
    x = build_design_matrix(df)
    y = df.label.to_numpy()
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(200):
        p = probabilities(df, weights)
        gradient = ridge @ weights + c * x.T @ (p - y)
        if np.abs(gradient).max() < 1e-10 * max(c, 1):
            return weights
        step = np.linalg.solve(ridge + c * x.T @ (x * (p * (1 - p))[:, None]), gradient)
        while objective(df, weights - step, c) > objective(df, weights, c) + 1e-6:
            step /= 2
        weights = weights - step
    raise AssertionError("The plain solver did not converge.")


def confusion_counts(actual: pd.Series, predicted: np.ndarray) -> dict[str, int]:
    counts = np.bincount(
        2 * np.asarray(actual, dtype=int) + np.asarray(predicted, dtype=int),
        minlength=4,
    )
    return dict(zip(("tn", "fp", "fn", "tp"), counts.tolist()))


def f1_and_auc(tn: int, fp: int, fn: int, tp: int) -> dict[str, Fraction | None]:
    auc = (
        (Fraction(tp, tp + fn) + Fraction(tn, tn + fp)) / 2
        if tp + fn and tn + fp
        else None
    )
    return {"f1": Fraction(2 * tp, 2 * tp + fp + fn or 1), "auc": auc}


def ks_pvalue(n: int, h: int) -> float:
    if h == 0:
        return 1.0
    return (
        2
        * sum(
            (-1) ** (j - 1) * math.comb(2 * n, n - j * h) for j in range(1, n // h + 1)
        )
        / math.comb(2 * n, n)
    )


def build_metrics_record(tn: int, fp: int, fn: int, tp: int) -> dict:
    n = tn + fp + fn + tp
    predicts_one_class = tp + fp in (0, n)
    fields = {
        "confusion_matrix": [[tn, fp], [fn, tp]],
        "fpr": [0, 1] if predicts_one_class else [0, fp / (fp + tn), 1],
        "tpr": [0, 1] if predicts_one_class else [0, tp / (tp + fn), 1],
        "accuracy": 100 * (tp + tn) / n,
        "precision": 100 * tp / (tp + fp or 1),
        "recall": 100 * tp / (tp + fn),
        "ks_stat": abs(fp - fn) / n,
        "ks_pvalue": ks_pvalue(n, abs(fp - fn)),
        **f1_and_auc(tn, fp, fn, tp),
    }
    return {name: fields[name] for name in RECORD_FIELDS}


def logistic_confusion_counts(
    test_df: pd.DataFrame, weights: np.ndarray
) -> dict[str, int]:
    return confusion_counts(test_df.label, build_design_matrix(test_df) @ weights > 0)


def knn_confusion_counts(
    train_df: pd.DataFrame, test_df: pd.DataFrame
) -> dict[int, dict[str, int]]:
    """Return the confusion counts for each k, using an exhaustive nearest-neighbour search."""
    x_train = build_design_matrix(train_df)
    y_train = train_df.label.to_numpy()
    nearest = [
        np.argsort(((x_train - row) ** 2).sum(axis=1), kind="stable")[:29]
        for row in build_design_matrix(test_df)
    ]
    votes = y_train[np.array(nearest)]
    return {
        k: confusion_counts(test_df.label, votes[:, :k].mean(axis=1) > 0.5)
        for k in range(1, votes.shape[1] + 1)
    }


def evaluate_ticker(
    ticker: str,
    train_df: pd.DataFrame,
    test_df: pd.DataFrame,
    fixed_k: int | None = None,
) -> list[dict]:
    """Return the logistic regression and KNN metrics records for one ticker."""
    logistic_metrics = knn_metrics = dict.fromkeys(RECORD_FIELDS)
    k = None
    if has_both_classes(train_df) and has_both_classes(test_df):
        logistic_metrics = build_metrics_record(
            **logistic_confusion_counts(test_df, fit_logistic_weights(train_df))
        )
        counts_by_k, best_scores = knn_confusion_counts(train_df, test_df), {
            "f1": 0,
            "auc": 0,
        }
        for candidate_k, counts in counts_by_k.items():
            if all(
                score > best_scores[name]
                for name, score in f1_and_auc(**counts).items()
            ):
                k, best_scores = candidate_k, f1_and_auc(**counts)
        k = min(fixed_k, len(train_df)) if fixed_k else k
        knn_metrics = build_metrics_record(**counts_by_k[k]) if k else knn_metrics
    return [
        {
            "model": "Logistic_reg",
            "best_hyperparameter": None,
            "ticker": ticker,
            **logistic_metrics,
        },
        {"model": "KNN", "best_hyperparameter": k, "ticker": ticker, **knn_metrics},
    ]


def evaluate_split(split: pa.Table) -> list[dict]:
    """Evaluate both models for every ticker in a train/test split."""
    return [
        row
        for ticker, df in tickers(split)
        for row in evaluate_ticker(ticker, df[~df.is_test], df[df.is_test])
    ]


def build_leaderboard(split: pa.Table) -> list[dict]:
    """Rank the metrics records per model and overall, and return them in report order."""

    def rank_key(row: dict) -> tuple:
        return (
            row["f1"] is None,
            -(row["f1"] or 0),
            -(row["auc"] or 0),
            row["ticker"],
            row["model"],
        )

    overall = list(enumerate(sorted(evaluate_split(split), key=rank_key), start=1))
    return [
        {**row, "model_rank": rank, "model_rank_overall": overall_rank}
        for model in ("Logistic_reg", "KNN")
        for rank, (overall_rank, row) in enumerate(
            (entry for entry in overall if entry[1]["model"] == model), start=1
        )
    ]


def predict_split(split: pa.Table) -> list[dict]:
    """Return every row of a split with its probability and prediction, both None if its ticker has no model."""
    result = []
    for _, df in tickers(split):
        train_df = df[~df.is_test]
        probs = (
            probabilities(df, fit_logistic_weights(train_df))
            if has_both_classes(train_df)
            else [None] * len(df)
        )
        for row, prob in zip(
            df[["ticker", "date", "price_rise", "is_test"]].to_dict("records"), probs
        ):
            result.append(
                {
                    **row,
                    "probability": prob,
                    "prediction": None if prob is None else int(prob > 0.5),
                }
            )
    return result


def select_columns(rows: list[dict], *names: str) -> list[dict]:
    return [{name: row[name] for name in names} for row in rows]
