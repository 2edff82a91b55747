"""Point-in-time features, built only from data available on each date, for backtests without look-ahead bias."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions import numeric
from barloom.functions.scores import CONFUSION_COUNT_COLUMNS
from barloom.functions.sql import format_identifiers, unpivot_expr, with_columns
from barloom.models.comparison import compare_classifiers
from barloom.models.neighbours import DEFAULT_K
from barloom.models.samples import ModelSpec
from barloom.operators.distribution import skew_aware_join, repartition_for_compute
from barloom.operators.indicators import INDICATORS
from barloom.operators.metrics import with_scores
from barloom.operators.running_scale import (
    ExpandingScaler,
    last_true_index,
    compute_latest_indicators,
)
from barloom.operators.series import DAILY, Series
from barloom.operators.splits import chronological_split
from barloom.operators.vintages import VERSIONS_PER_ERA, map_point_in_time
from barloom.plans.bars import STUDY_PERIOD, Period, get_bar_versions
from barloom.plans.features import LABEL, NEXT_LABEL, VENDOR_FEATURES, label_next_day
from barloom.plans.market import (
    MARKET_SERIES,
    attach_market,
    running_bounds,
    build_unscaled_context,
)

_PRICE_COLUMN = VENDOR_FEATURES.price
_INPUT_COLUMNS = (*VENDOR_FEATURES.measures, *MARKET_SERIES)
_SNAPSHOT_FEATURES_SCHEMA = ", ".join(
    f"{name} DOUBLE" for name in (*_INPUT_COLUMNS, *INDICATORS, "previous_price")
)


def build_point_in_time_features(
    downloads: DataFrame,
    watchlist: DataFrame,
    index_quotes: DataFrame,
    rate_quotes: DataFrame,
    period: Period = STUDY_PERIOD,
    versions_per_era: int = VERSIONS_PER_ERA,
) -> DataFrame:
    """Build the watchlist's feature table with each row computed as of the end of its own date.

    Bar versions, scaling bounds, indicators and forward-filled values are all as of that date, so data
    fetched or dated later never changes a row. Late-arriving bars and corrections take effect on their fetch
    date, and may set or retract a minimum or maximum. A bar first fetched after its own date produces no row.
    """
    tickers = watchlist.select("ticker").distinct()
    watchlist_bytes = tickers.selectExpr(
        "coalesce(sum(32 + octet_length(ticker)), 0)"
    ).first()[0]
    available_downloads = period.select(downloads).where(
        f"fetched_at < TIMESTAMP_NTZ '{period.end + timedelta(days=1)}'"
    )
    bar_versions = skew_aware_join(
        get_bar_versions(available_downloads),
        tickers,
        "ticker",
        "date",
        watchlist_bytes,
        "left_semi",
    )
    with_market = partial(
        attach_market, market=build_unscaled_context(index_quotes, rate_quotes, period)
    )

    snapshot_features = map_point_in_time(
        bar_versions,
        _INPUT_COLUMNS,
        _compute_snapshot_features,
        _SNAPSHOT_FEATURES_SCHEMA,
        versions_per_era,
        enrich=with_market,
    )
    derived_exprs = {
        **{
            series: numeric.min_max_scale(series, f"{series}_low", f"{series}_high")
            for series in MARKET_SERIES
        },
        # The minimum price scales to 0, so a return from it is undefined. Forward-fill the drop to it, which is -1.
        VENDOR_FEATURES.price_return: f"coalesce({numeric.relative_change(_PRICE_COLUMN, 'previous_price')}, -1D)",
        LABEL: numeric.increase_indicator(_PRICE_COLUMN, "previous_price"),
    }
    feature_table = with_columns(
        snapshot_features.join(
            running_bounds(index_quotes, rate_quotes, period), "date"
        ),
        derived_exprs,
    )
    return feature_table.where(VENDOR_FEATURES.is_complete).select(
        *DAILY.row_key, *VENDOR_FEATURES.names, LABEL
    )


def measure_lookahead_bias(
    point_in_time_features: DataFrame, hindsight_features: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Measure look-ahead bias from full-history scaling and corrections by comparing the two feature tables.

    Both next-day classifiers are trained and tested on each ``basis``, with the same dates, labels and split,
    so only the features differ. ``auc_gap`` is the hindsight AUC minus the point-in-time AUC per ticker and
    model. Counts and scores are NULL if the training or test set is missing a class.
    """
    vector_expr = f"array({format_identifiers(VENDOR_FEATURES.names)})"
    labelled = label_next_day(hindsight_features).selectExpr(
        *DAILY.row_key, NEXT_LABEL, f"{vector_expr} AS hindsight"
    )
    point_in_time_vectors = point_in_time_features.selectExpr(
        *DAILY.row_key, f"{vector_expr} AS point_in_time"
    )
    # Force a sort-merge join: both sides grow with the ticker count, whatever size Spark estimates for Python UDF output.
    split = chronological_split(
        repartition_for_compute(
            labelled.join(point_in_time_vectors.hint("merge"), list(DAILY.row_key)),
            "ticker",
        )
    )
    samples = with_columns(
        split, {"train_rows": f"count_if(NOT is_test) {DAILY.whole}"}
    )
    basis_unpivot = unpivot_expr(
        {basis: basis for basis in ("point_in_time", "hindsight")}, "basis", "features"
    )

    spec = ModelSpec(
        ("features",), NEXT_LABEL, Series(("ticker", "basis", "train_rows"), "date")
    )
    scored = with_scores(
        compare_classifiers(samples.selectExpr("*", basis_unpivot), spec, k),
        "accuracy",
        "f1",
        "auc",
    )
    auc_gap_expr = " - ".join(
        f"max(IF(basis = '{basis}', auc, NULL)) OVER (PARTITION BY ticker, model)"
        for basis in ("hindsight", "point_in_time")
    )
    columns = (
        "ticker",
        "basis",
        "model",
        "train_rows",
        *CONFUSION_COUNT_COLUMNS,
        "accuracy",
        "f1",
        "auc",
    )
    return scored.selectExpr(*columns, f"{auc_gap_expr} AS auc_gap")


def _compute_snapshot_features(
    history: Mapping[str, np.ndarray], newest: int
) -> dict[str, np.ndarray]:
    """Return scaled measures, indicators and unscaled market series for the last ``newest`` bars, all forward-filled."""
    scalers = {
        measure: ExpandingScaler(history[measure], newest)
        for measure in VENDOR_FEATURES.measures
    }
    last_quote_indices = {
        series: last_true_index(~np.isnan(history[series]))[-newest:]
        for series in MARKET_SERIES
    }
    return {
        **{measure: scaler.value() for measure, scaler in scalers.items()},
        **{
            series: history[series].take(indices, mode="clip")
            for series, indices in last_quote_indices.items()
        },
        **compute_latest_indicators(history[_PRICE_COLUMN], newest),
        "previous_price": scalers[_PRICE_COLUMN].value(back=1),
    }
