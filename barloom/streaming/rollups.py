"""Streaming aggregations over input that may contain duplicates but no corrections.

Spark's state store holds the deduplication keys and running totals, so the cost of a batch depends
only on its own size. Updated aggregates are upserted into a stored table.
"""

from functools import partial

from pyspark.sql import DataFrame

from barloom.functions.sql import to_aliased_columns
from barloom.operators.cleaning import nonfinite_to_null
from barloom.operators.metrics import confusion_counts, with_scores
from barloom.operators.series import DAILY, INTRADAY
from barloom.plans.calls import VALID_PREDICTION_FILTER
from barloom.session import changed_settings
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.ticker_files import BAR_SCHEMA, MEASURES
from barloom.streaming.live_table import LiveTable, for_each_batch

# Deduplication state is unbounded, so keep it off the JVM heap. These settings override the session config.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def live_daily_bars(intraday_bars: DataFrame, state_dir: str) -> LiveTable:
    """Roll intraday bars up into daily bars with a ``bars`` count. Each measure ignores missing values."""
    agg_exprs = {
        "open": "min_by(open, IF(open IS NULL, NULL, bar_time))",
        "high": "max(high)",
        "low": "min(low)",
        "close": "max_by(close, IF(close IS NULL, NULL, bar_time))",
        "volume": "sum(volume)",
        "bars": "count(*)",
    }
    daily_df = (
        nonfinite_to_null(intraday_bars.select(*INTRADAY.row_key, *MEASURES), MEASURES)
        .dropDuplicates(list(INTRADAY.row_key))
        .groupBy("ticker", *to_aliased_columns({"date": "date(bar_time)"}))
        .agg(*to_aliased_columns(agg_exprs))
    )
    table = KeyedTable(
        intraday_bars.sparkSession,
        f"{state_dir}/bars",
        f"{BAR_SCHEMA}, bars LONG",
        DAILY.row_key,
    )
    return _build_live_totals(daily_df, state_dir, table)


def live_monthly_scores(log: DataFrame, state_dir: str) -> LiveTable:
    """Maintain confusion counts and metrics per model and calendar month of prediction, across all tickers."""
    predictions_df = (
        log.where(VALID_PREDICTION_FILTER)
        .selectExpr(
            "call_id",
            "model",
            "trunc(date(called_at), 'month') AS month",
            "actual",
            "predicted",
        )
        .dropDuplicates(["call_id"])
    )
    monthly_df = with_scores(
        confusion_counts(predictions_df, ["model", "month"]), "accuracy", "f1", "auc"
    )
    schema = "model STRING, month DATE, tn LONG, fp LONG, fn LONG, tp LONG, accuracy DOUBLE, f1 DOUBLE, auc DOUBLE"
    table = KeyedTable(
        log.sparkSession, f"{state_dir}/scores", schema, ("model", "month")
    )
    return _build_live_totals(monthly_df, state_dir, table)


def _build_live_totals(
    totals: DataFrame, state_dir: str, table: KeyedTable
) -> LiveTable:
    rocksdb_settings = partial(changed_settings, table.spark, ROCKSDB_STATE_CONFIG)
    return LiveTable(
        for_each_batch(totals, state_dir, table.upsert), table.read, rocksdb_settings
    )
