"""Forecast new days with previously trained models, without retraining."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from barloom.functions.numeric import min_max_scale
from barloom.functions.sql import to_aliased_columns, with_columns
from barloom.models.logistic import (
    fit_logistic,
    load_models,
    save_models,
    score_logistic,
)
from barloom.operators.distribution import broadcast_if_small
from barloom.operators.series import DAILY
from barloom.plans.bars import STUDY_PERIOD, Period
from barloom.plans.features import (
    FILE_FEATURES,
    add_features,
    build_feature_table,
    label_next_day,
)
from barloom.plans.market import (
    MARKET_SERIES,
    aligned_series,
    build_scaled_context,
    series_bounds,
)
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.reports import write_report
from barloom.workspace import materialize


def train_forecasters(
    bars: DataFrame,
    index_quotes: DataFrame,
    rate_quotes: DataFrame,
    cutoff_date: date,
    models_path: str,
    period: Period = STUDY_PERIOD,
) -> None:
    """Train and save a next-day model per ticker, using the bars and quotes dated before ``cutoff_date``.

    Each model's row also stores the cutoff as ``trained_before``, and the ``bounds`` and ``market_bounds``
    used to scale its features, so a model and its scaling parameters always stay in sync.
    """
    train_bars = bars.where(col("date") < cutoff_date)
    train_period = Period(
        period.start, min(period.end, cutoff_date - timedelta(days=1))
    )
    features = build_feature_table(
        train_bars,
        build_scaled_context(index_quotes, rate_quotes, train_period),
        FILE_FEATURES,
    )
    bounds_exprs = {
        name: f"struct(min({name}) AS low, max({name}) AS high)"
        for name in FILE_FEATURES.measures
    }
    models = (
        fit_logistic(label_next_day(features), FILE_FEATURES.next_day)
        .join(
            train_bars.groupBy("ticker").agg(
                struct(*to_aliased_columns(bounds_exprs)).alias("bounds")
            ),
            "ticker",
        )
        .withColumn(
            "market_bounds",
            series_bounds(index_quotes, rate_quotes, train_period).scalar(),
        )
        .withColumn("trained_before", lit(cutoff_date))
    )
    save_models(models, models_path)


def forecast_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of daily forecasts: the ``probability`` and ``prediction`` of a rise on the next bar."""
    return KeyedTable(
        spark,
        path,
        "ticker STRING, date DATE, probability DOUBLE, prediction INT",
        DAILY.row_key,
    )


def forecast_new_days(
    bars: DataFrame,
    index_quotes: DataFrame,
    rate_quotes: DataFrame,
    start_date: date,
    models_path: str,
    store: KeyedTable,
    missing_models_report_path: str,
    period: Period = STUDY_PERIOD,
) -> None:
    """Upsert a forecast for every bar on or after ``start_date``, and report tickers with such bars but no model.

    Features are scaled with the saved bounds without clipping, and use earlier ``bars`` for their lookback.
    A forecast never depends on data dated after its bar, so reruns are idempotent.
    """
    models = load_models(bars.sparkSession, models_path).where("objective IS NOT NULL")
    latest_date = expr(f"max(date) {DAILY.whole}")
    active_bars = materialize(
        bars.withColumn("latest", latest_date)
        .where(col("latest") >= start_date)
        .drop("latest")
    )
    market = broadcast_if_small(
        aligned_series(index_quotes, rate_quotes, period), period.days, row_bytes=64
    )
    scaled = _apply_saved_scaling(active_bars, models, "bounds", FILE_FEATURES.measures)
    features = (
        add_features(scaled, market, FILE_FEATURES)
        .where(col("date") >= start_date)
        .where(FILE_FEATURES.is_complete)
    )
    store.upsert(
        score_logistic(
            _apply_saved_scaling(features, models, "market_bounds", MARKET_SERIES),
            models,
        )
    )
    write_report(
        active_bars.select("ticker").distinct().join(models, "ticker", "left_anti"),
        missing_models_report_path,
    )


def _apply_saved_scaling(
    df: DataFrame, models: DataFrame, bounds_col: str, columns: Sequence[str]
) -> DataFrame:
    scaling_exprs = {
        name: min_max_scale(
            name, f"{bounds_col}.{name}.low", f"{bounds_col}.{name}.high"
        )
        for name in columns
    }
    return with_columns(
        df.join(models.select("ticker", bounds_col), "ticker"), scaling_exprs
    ).drop(bounds_col)
