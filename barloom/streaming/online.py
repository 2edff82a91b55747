"""Online logistic regression that predicts the next bar's direction from a stream of intraday bars.

Each bar is scored by a model trained only on its ticker's earlier batches and on that ticker's earlier
bars in the same batch. That model is one Newton step from the model at the start of the batch, and the
step needs only running sums of gradient and curvature. Bars therefore need no sequential processing,
and even a high-volume ticker is distributed across the cluster.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, desc, lit

from barloom.functions.numeric import total
from barloom.functions.sql import double, to_aliased_columns, with_columns
from barloom.models.logistic import PROBABILITY_SQL, margins_to_predictions
from barloom.models.samples import to_list_array, to_matrix
from barloom.operators import indicators
from barloom.operators.distribution import skew_aware_join
from barloom.operators.long_series import apply_in_chunks
from barloom.operators.ranking import top_rows_by_key
from barloom.operators.series import INTRADAY, CUMULATIVE_FRAME, Series
from barloom.operators.slices import SLICE_COLUMN, running_sums
from barloom.plans.intraday import deduplicate_closes
from barloom.sources.keyed_table import TICKER_BUCKETS, KeyedTable
from barloom.streaming.live_table import LiveTable, for_each_numbered_batch
from barloom.workspace import materialize

# Oscillators need no scaling, so they are available as soon as a bar arrives. They are centred, with NULL imputed as 0.
FEATURE_EXPRS = {
    "k_indicator": "k_indicator - 0.5D",
    "k_crossover": "k_crossover",
    "rsi": "rsi - 0.5D",
}

_TERMS = (*FEATURE_EXPRS, "1D")
_DAY_EXPR = "date(bar_time)"
_MODEL_BYTES = 1024
_LOOKBACK = indicators.STOCHASTIC_LENGTH + indicators.STOCHASTIC_SIGNAL_LENGTH

# One bar's contribution to the model update. Curvature uses the upper bound of 1/4, so that a step cannot overshoot.
_UPDATE_EXPRS = {
    "new_bars": "taught",
    **{f"gradient_{i}": f"error * {term}" for i, term in enumerate(_TERMS)},
    **{
        f"curvature_{i}_{j}": f"taught * {_TERMS[i]} * {_TERMS[j]} / 4"
        for i, j in combinations_with_replacement(range(len(_TERMS)), 2)
    },
}
_MARGIN_EXPR = total(f"coefficients[{i}] * {term}" for i, term in enumerate(_TERMS))

_INITIAL_MODEL_STATE = {
    "learned_bars": "0L",
    "coefficients": f"array_repeat(0D, {len(_TERMS)})",
    "curvature": f"array({', '.join(map(double, np.eye(len(_TERMS)).ravel()))})",
}


@dataclass(frozen=True)
class _BatchModels:
    """Model state at the start of a batch, one row per ticker in it. ``tickers`` is the ticker count."""

    rows: DataFrame
    tickers: int

    def attach(self, bars: DataFrame, *model_exprs: str) -> DataFrame:
        """Join model columns, given as SQL expressions, to each bar. Bars are never shuffled by ticker alone."""
        sliced_df = with_columns(bars, {SLICE_COLUMN: _DAY_EXPR})
        models_df = self.rows.selectExpr("ticker", *model_exprs)
        return skew_aware_join(
            sliced_df, models_df, "ticker", SLICE_COLUMN, self.tickers * _MODEL_BYTES
        )


def online_models(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of per-ticker model state.

    It holds the coefficients (``FEATURE_EXPRS``, then the intercept), cumulative curvature and ``recent`` closes.
    """
    schema = (
        "ticker STRING, learned_bars LONG, coefficients ARRAY<DOUBLE>, curvature ARRAY<DOUBLE>,"
        " recent ARRAY<STRUCT<bar_time: TIMESTAMP_NTZ, close: DOUBLE>>, batch LONG"
    )
    return KeyedTable(spark, f"{state_dir}/models", schema, INTRADAY.keys)


def live_online_scores(intraday_bars: DataFrame, state_dir: str) -> LiveTable:
    """Maintain one row per distinct bar, with its rise ``probability``, ``prediction`` and ``price_rise`` label.

    A prediction uses only the earlier bars received so far, and a model trained on ``learned_bars``
    labels. The label is NULL if the bar or its predecessor has no close; every other bar is trained on once.
    A bar that arrives after newer bars of its ticker is flagged ``late``, and is scored and trained on as
    usual, using its stored predecessors. Existing scores are not recomputed.
    Duplicate bars and batches replayed after a failure have no effect.
    """
    spark = intraday_bars.sparkSession
    models_table = online_models(spark, state_dir)
    schema = (
        "ticker STRING, bar_time TIMESTAMP_NTZ, probability DOUBLE, prediction INT, price_rise INT,"
        " learned_bars LONG, late BOOLEAN, close DOUBLE, batch LONG"
    )
    scores_table = KeyedTable(
        spark, f"{state_dir}/scores", schema, INTRADAY.row_key, buckets=TICKER_BUCKETS
    )

    def score_and_train(batch_df: DataFrame, batch_id: int) -> None:
        state_df = (
            batch_df.select("ticker")
            .distinct()
            .join(models_table.read(), "ticker", "left")
        )
        default_exprs = {
            name: f"coalesce({name}, {initial})"
            for name, initial in _INITIAL_MODEL_STATE.items()
        }
        state_df = materialize(with_columns(state_df, default_exprs))
        ticker_count, last_batch_id = state_df.selectExpr(
            "count(*)", "max(batch)"
        ).first()
        # Models are written last, so a matching batch ID means that this batch is already committed.
        if last_batch_id == batch_id:
            return
        models = _BatchModels(state_df, ticker_count)
        features_df = materialize(
            _add_features_and_errors(
                _with_lookback_bars(
                    deduplicate_closes(batch_df), models, scores_table, batch_id
                ),
                models,
            )
        )
        scores_table.upsert(
            _score_bars(features_df.where("is_new"), models).withColumn(
                "batch", lit(batch_id).cast("long")
            )
        )
        models_table.upsert(
            _update_models(features_df, models).withColumn(
                "batch", lit(batch_id).cast("long")
            )
        )

    writer = for_each_numbered_batch(intraday_bars, state_dir, score_and_train)
    return LiveTable(writer, lambda: scores_table.read().drop("close", "batch"))


def _with_lookback_bars(
    closes: DataFrame, models: _BatchModels, scores_table: KeyedTable, batch_id: int
) -> DataFrame:
    """Combine a batch's bars with their stored lookback bars, flagging previously unseen bars as ``is_new``.

    The model state holds the lookback for on-time bars, so the scores table is read only for late bars.
    """
    with_latest_time_df = models.attach(closes, "array_max(recent.bar_time) AS newest")
    incoming_df = materialize(
        with_latest_time_df.selectExpr(
            *closes.columns, "coalesce(bar_time <= newest, false) AS late"
        )
    )
    lookback_df = models.rows.selectExpr("ticker", "inline(recent)")
    late_df = incoming_df.where("late")
    if not late_df.isEmpty():
        history_df = (
            scores_table.read_around(late_df)
            .where(f"batch < {batch_id}")
            .select(*closes.columns)
        )
        lookback_df = lookback_df.unionByName(
            _select_lookback_history(late_df, history_df)
        )
    agg_exprs = {
        "close": "max(close)",
        "late": "any(late)",
        "is_new": "count(late) = count(*)",
    }
    return (
        incoming_df.unionByName(lookback_df, allowMissingColumns=True)
        .groupBy(*INTRADAY.row_key)
        .agg(*to_aliased_columns(agg_exprs))
    )


def _select_lookback_history(bars: DataFrame, history: DataFrame) -> DataFrame:
    """Filter ``history`` to the days in ``bars``, plus enough preceding days to cover the feature lookback."""
    day_series = Series(INTRADAY.keys, SLICE_COLUMN)
    sliced_df = with_columns(history, {SLICE_COLUMN: _DAY_EXPR})
    flagged_df = sliced_df.selectExpr("ticker", SLICE_COLUMN, "false AS wanted").union(
        bars.selectExpr("ticker", _DAY_EXPR, "true")
    )
    daily_counts_df = flagged_df.groupBy(*day_series.row_key).agg(
        *to_aliased_columns({"stored": "count_if(NOT wanted)", "wanted": "any(wanted)"})
    )
    cumulative_df = with_columns(
        daily_counts_df, {"through": f"sum(stored) {day_series.so_far}"}
    )
    next_start_expr = f"min(IF(wanted, through - stored, NULL)) {day_series.sorted_by(f'{SLICE_COLUMN} DESC', CUMULATIVE_FRAME)}"
    required_days_df = with_columns(
        cumulative_df, {"bars_between": f"{next_start_expr} - through"}
    ).where(f"bars_between < {_LOOKBACK}")
    return sliced_df.join(
        required_days_df, list(day_series.row_key), "left_semi"
    ).select(*history.columns)


def _add_features_and_errors(bars: DataFrame, models: _BatchModels) -> DataFrame:
    """Add features to every bar, and the label and prediction ``error`` to new bars."""

    def add_features_and_label(chunks: DataFrame, series: Series) -> DataFrame:
        indicator_families = [indicators.stochastic_oscillator, indicators.rsi]
        lagged_exprs = {
            name: f"coalesce({series.lag(expr, 1)}, 0D)"
            for name, expr in FEATURE_EXPRS.items()
        }
        label_expr = f"IF(is_new, int(close > {series.lag('close', 1)}), NULL)"
        return with_columns(
            indicators.add_indicators(chunks, "close", indicator_families, series),
            {**lagged_exprs, "price_rise": label_expr},
        )

    features_df = apply_in_chunks(
        bars, "close", add_features_and_label, _LOOKBACK, scaled=False
    )
    margins_df = with_columns(
        models.attach(features_df, "coefficients"), {"margin": _MARGIN_EXPR}
    )
    training_exprs = {
        "taught": "int(price_rise IS NOT NULL)",
        "error": f"coalesce({PROBABILITY_SQL} - price_rise, 0D)",
    }
    return margins_df.select(
        *bars.columns,
        SLICE_COLUMN,
        *FEATURE_EXPRS,
        "price_rise",
        *to_aliased_columns(training_exprs),
    )


def _score_bars(bars: DataFrame, models: _BatchModels) -> DataFrame:
    """Score each bar with its ticker's model, updated with the earlier bars in the batch."""
    updates_df = running_sums(
        bars, ["ticker"], ["bar_time"], _UPDATE_EXPRS, inclusive=False
    )
    return margins_to_predictions(
        with_columns(
            _apply_newton_step(models.attach(updates_df, *_INITIAL_MODEL_STATE)),
            {"margin": _MARGIN_EXPR},
        )
    )


def _update_models(bars: DataFrame, models: _BatchModels) -> DataFrame:
    """Return the models updated with the whole batch, each with its ticker's most recent bars."""
    updates_df = bars.groupBy("ticker").agg(
        *to_aliased_columns(
            {name: f"sum({expr})" for name, expr in _UPDATE_EXPRS.items()}
        )
    )
    recent_df = (
        top_rows_by_key(bars, "ticker", [desc("bar_time")], _LOOKBACK)
        .groupBy("ticker")
        .agg(
            *to_aliased_columns(
                {"recent": "sort_array(collect_list(struct(bar_time, close)))"}
            )
        )
    )
    return _apply_newton_step(
        updates_df.join(recent_df, "ticker").join(
            models.rows.select("ticker", *_INITIAL_MODEL_STATE), "ticker"
        )
    )


def _apply_newton_step(updates_df: DataFrame) -> DataFrame:
    """Apply one Newton step to each row's model, using that row's gradient and curvature sums."""
    indices = range(len(_TERMS))
    curvature_columns = (
        f"curvature_{min(pair)}_{max(pair)}" for pair in product(indices, repeat=2)
    )
    state_exprs = {
        "learned_bars": "learned_bars + new_bars",
        "gradient": f"array({', '.join(f'gradient_{i}' for i in indices)})",
        "curvature": f"array({', '.join(f'curvature[{i}] + {column}' for i, column in enumerate(curvature_columns))})",
    }
    state_df = with_columns(updates_df, state_exprs)
    newton_step_udf = arrow_udf(_compute_newton_updates, "ARRAY<DOUBLE>")
    return state_df.withColumn(
        "coefficients", newton_step_udf("coefficients", "gradient", "curvature")
    )


def _compute_newton_updates(
    coefficients: pa.Array, gradient: pa.Array, curvature: pa.Array
) -> pa.Array:
    curvature_matrices = to_matrix(curvature).reshape(-1, len(_TERMS), len(_TERMS))
    steps = np.linalg.solve(curvature_matrices, to_matrix(gradient)[..., None])[..., 0]
    return to_list_array(to_matrix(coefficients) - steps)
