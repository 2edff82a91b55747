"""Forecast next-day price direction and evaluate the classifiers on chronological train/test splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from barloom.functions.sql import to_aliased_columns, quoted
from barloom.models.comparison import compare_classifiers
from barloom.models.logistic import (
    fit_logistic,
    load_models,
    predict_test_rows,
    save_models,
    score_logistic,
    evaluate_walk_forward,
)
from barloom.models.neighbours import DEFAULT_K
from barloom.operators.metrics import to_performance_records, with_scores
from barloom.operators.series import DAILY
from barloom.operators.splits import chronological_split
from barloom.operators.steps import derive_columns, temp_column_name
from barloom.operators.windows import forward_fill_sql
from barloom.plans.features import FeatureSet, build_feature_table, label_next_day
from barloom.workspace import materialize


def split_for_forecast(feature_table: DataFrame) -> DataFrame:
    """Add next-day labels and hold out each ticker's latest rows as the test set."""
    return chronological_split(label_next_day(feature_table))


def evaluate_forecasts(
    feature_table: DataFrame, features: FeatureSet, k: int = DEFAULT_K
) -> DataFrame:
    """Return both classifiers' performance records on each ticker's held-out latest rows. ``k`` is not tuned."""
    return to_performance_records(
        compare_classifiers(split_for_forecast(feature_table), features.next_day, k)
    )


def evaluate_yearly(feature_table: DataFrame, features: FeatureSet) -> DataFrame:
    """Run walk-forward validation of a logistic model, testing on each year after training on all earlier years.

    Rows are assigned to the year their outcome became known, to prevent label leakage across year boundaries.
    """
    labelled = label_next_day(feature_table).withColumn("year", year("next_date"))
    return with_scores(
        evaluate_walk_forward(labelled, features.next_day, "year"), "f1", "auc"
    )


def backtest(bars: DataFrame, market: DataFrame, features: FeatureSet) -> DataFrame:
    """Backtest the logistic forecasts on each ticker's held-out days, excluding transaction costs."""
    feature_table = build_feature_table(
        with_next_log_return(bars, features.price), market, features, keep=["growth"]
    )
    return compute_strategy_returns(
        predict_test_rows(
            split_for_forecast(feature_table), features.next_day, keep=["growth"]
        )
    )


def with_next_log_return(bars: DataFrame, price_col: str) -> DataFrame:
    """Add ``growth``, the log return of the unscaled ``price_col`` from the current bar to the next.

    Missing, zero or negative prices are treated as bad ticks and forward-filled, so the return across
    them is attributed to the step that reaches the next valid price.
    """
    valid_price = temp_column_name("valid_price")
    return derive_columns(
        bars,
        [
            {
                valid_price: forward_fill_sql(
                    f"IF({quoted(price_col)} > 0, {quoted(price_col)}, NULL)"
                )
            },
            {
                "growth": f"coalesce(ln({DAILY.following(valid_price)}) - ln({valid_price}), 0D)"
            },
        ],
    )


def compute_strategy_returns(predictions: DataFrame) -> DataFrame:
    """Compute per-ticker returns for going long for one bar on each predicted rise, and for buy-and-hold.

    ``predictions`` holds bars with ``growth`` from :func:`with_next_log_return` and a ``prediction`` column.
    """
    log_wealth = temp_column_name("log_wealth")
    log_peak = temp_column_name("log_peak")
    equity_curve = derive_columns(
        predictions,
        [
            {log_wealth: f"sum(prediction * growth) {DAILY.so_far}"},
            {
                log_peak: f"greatest(0D, max({log_wealth}) {DAILY.so_far})",
                "held_before": DAILY.lag("prediction", 1),
            },
            {"below_peak": f"{log_peak} - {log_wealth}"},
        ],
    )
    summary_aggs = {
        "days": "count(*)",
        "days_held": "sum(prediction)",
        "entries": "count_if(prediction > coalesce(held_before, 0))",
        "strategy_return": "expm1(sum(prediction * growth))",
        "holding_return": "expm1(sum(growth))",
        "max_drawdown": "1 - exp(-max(below_peak))",
    }
    return equity_curve.groupBy("ticker").agg(*to_aliased_columns(summary_aggs))


def train_and_forecast(
    feature_table: DataFrame, features: FeatureSet, models_path: str
) -> DataFrame:
    """Train a next-day model per ticker on every row whose outcome is known, save it, and forecast with it."""
    feature_table = materialize(feature_table)
    save_models(
        fit_logistic(label_next_day(feature_table), features.next_day), models_path
    )
    return forecast_latest(
        feature_table, load_models(feature_table.sparkSession, models_path)
    )


def forecast_latest(feature_table: DataFrame, models: DataFrame) -> DataFrame:
    """Forecast from each ticker's latest row. ``train_rows`` counts the rows before it."""
    latest_aggs = {
        name: f"max_by({quoted(name)}, date)"
        for name in feature_table.columns
        if name != "ticker"
    }
    latest = feature_table.groupBy("ticker").agg(
        *to_aliased_columns({**latest_aggs, "train_rows": "count(*) - 1"})
    )
    forecasts = score_logistic(latest, models)
    return forecasts.select(*DAILY.row_key, "train_rows", "probability", "prediction")
