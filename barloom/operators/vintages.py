"""Point-in-time snapshots (vintages) of daily series as of each date, excluding later revisions."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, sequence, trunc

from barloom.functions.sql import format_identifiers, with_columns
from barloom.operators.cleaning import drop_superseded, keep_latest_version
from barloom.operators.crowding import count_versions, find_skewed_tickers
from barloom.operators.distribution import (
    skew_aware_join,
    split_hot_keys,
    repartition_for_compute,
)
from barloom.operators.grouped import map_series
from barloom.operators.series import DAILY, Series
from barloom.workspace import materialize

# Takes a history (arrays in date order, NaN for NULL) and the number of latest rows to compute results for.
# A row's result must not depend on later rows (no look-ahead).
SnapshotFunction = Callable[[Mapping[str, np.ndarray], int], Mapping[str, np.ndarray]]

VERSIONS_PER_ERA = 250_000

_KNOWN_ON_EXPR = {"known_on": "greatest(date, to_date(fetched_at))"}
_BAR_VERSION_SERIES = Series(DAILY.row_key, "known_on")
_ERA_VERSION_SERIES = Series(("ticker", "era", "date"), "known_on")
_MONTHLY_SERIES = Series(("ticker",), "month")
_ERA_SERIES = Series(("ticker", "era"), "arrival")


def map_point_in_time(
    versions_df: DataFrame,
    columns: Sequence[str],
    snapshot_fn: SnapshotFunction,
    output_schema: str,
    versions_per_era: int = VERSIONS_PER_ERA,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Evaluate ``snapshot_fn`` for each bar available on its own date, using the ticker's history as of that date.

    ``versions_df`` has ``ticker``, ``date``, ``fetched_at`` and the DOUBLE ``columns``. A version is known from
    the later of its bar date and its fetch date. The result has ``ticker``, ``date`` and the fields of the
    DDL string ``output_schema``. Any ``columns`` that depend only on the date may be supplied by ``enrich``,
    which runs just before the final shuffle.

    A task processes one era (time range) of a ticker: its initial snapshot and subsequent changes. Most tickers
    have one era and are shuffled once. Skewed tickers, which are downloaded very often, first have duplicate and
    unchanged versions removed, then are split into eras of whole months with about ``versions_per_era`` versions each.
    """
    versioned_columns = [name for name in columns if name in versions_df.columns]
    dated_df = with_columns(
        versions_df.select(*DAILY.row_key, *versioned_columns, "fetched_at"),
        _KNOWN_ON_EXPR,
    )
    eras_df = _partition_by_era(
        enrich(_assign_eras(dated_df, versioned_columns, versions_per_era)),
        versioned_columns,
    )

    def replay_era(era_table: pa.Table) -> dict[str, pa.Array] | None:
        arrays = {name: era_table[name].to_numpy() for name in columns}
        results = [
            snapshot_fn(
                {name: values[valid_indices] for name, values in arrays.items()},
                num_latest,
            )
            for valid_indices, num_latest in _iter_vintages(
                era_table["date"].to_numpy(), era_table["due"].to_numpy()
            )
        ]
        if not results:
            return None
        output_arrays = {
            name: pa.Array.from_pandas(
                np.concatenate([result[name] for result in results])
            )
            for name in results[0]
        }
        return {"date": era_table["date"].filter(era_table["due"]), **output_arrays}

    return map_series(
        eras_df,
        ["date", "due", *columns],
        replay_era,
        f"date DATE, {output_schema}",
        _ERA_SERIES,
    ).drop("era")


def _assign_eras(
    versions_df: DataFrame, columns: Sequence[str], versions_per_era: int
) -> DataFrame:
    """Assign versions to each ``era`` and flag those that produce output as ``due``. Only skewed tickers are shuffled."""
    counts_df = count_versions(versions_df, trunc("known_on", "month").alias("month"))
    era_starts_df = _compute_era_starts(counts_df, versions_per_era)
    skewed_df, non_skewed_df = split_hot_keys(
        versions_df,
        find_skewed_tickers(counts_df).union(era_starts_df.select("ticker")),
        "ticker",
    )

    output_columns = (*_ERA_VERSION_SERIES.keys, *columns, "fetched_at", "due")
    replicated_df = _replicate_across_eras(
        _extract_changes(skewed_df, columns), era_starts_df
    ).select(*output_columns)
    single_era_df = with_columns(
        non_skewed_df, {"era": "0", "due": "known_on = date"}
    ).select(*output_columns)
    return single_era_df.union(replicated_df)


def _partition_by_era(assigned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Partition by ticker and ``era``, drop superseded and unchanged versions, and add the ``arrival`` sort key."""
    partitioned_df = with_columns(
        repartition_for_compute(assigned_df, *_ERA_SERIES.keys), _KNOWN_ON_EXPR
    )
    daily_df = drop_superseded(
        partitioned_df, (*_ERA_VERSION_SERIES.row_key, "due"), "fetched_at"
    )
    arrival_sql = "shiftleft(bigint(unix_date(known_on)), 32) + unix_date(date)"
    return with_columns(
        _drop_unchanged(daily_df, columns, _ERA_VERSION_SERIES),
        {"arrival": arrival_sql},
    )


def _extract_changes(versions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep each bar's latest version per day if it differs from the previous one, and add its ``replaced_on`` date."""
    daily_df = keep_latest_version(
        versions_df, _BAR_VERSION_SERIES.row_key, "fetched_at"
    )
    changes_df = _drop_unchanged(daily_df, columns, _BAR_VERSION_SERIES)
    return with_columns(
        changes_df, {"replaced_on": _BAR_VERSION_SERIES.following("known_on")}
    )


def _drop_unchanged(
    daily_df: DataFrame, columns: Sequence[str], version_series: Series
) -> DataFrame:
    values_sql = f"struct({format_identifiers(columns)})"
    return with_columns(
        daily_df, {"same": f"{values_sql} <=> {version_series.lag(values_sql, 1)}"}
    ).where("NOT same")


def _compute_era_starts(counts_df: DataFrame, versions_per_era: int) -> DataFrame:
    """For tickers that need multiple eras, return the start dates (``starts``) of all eras after the first."""
    monthly_counts_df = counts_df.groupBy(*_MONTHLY_SERIES.row_key).agg(
        F.sum("versions").alias("versions")
    )
    with_era_df = with_columns(
        monthly_counts_df,
        {"era": f"sum(versions) {_MONTHLY_SERIES.before} DIV {versions_per_era:d}"},
    )
    era_starts_df = (
        with_era_df.where("era > 0")
        .groupBy("ticker", "era")
        .agg(F.min("month").alias("start"))
    )
    return materialize(
        era_starts_df.groupBy("ticker").agg(collect_list("start").alias("starts"))
    )


def _replicate_across_eras(
    changes_df: DataFrame, era_starts_df: DataFrame
) -> DataFrame:
    """Replicate each version to every ``era`` in which it is valid. An on-time version is ``due`` only in the first."""

    def era_index_sql(date_sql: str) -> str:
        return f"coalesce(array_size(filter(starts, start -> {date_sql} IS NULL OR start <= {date_sql})), 0)"

    estimated_bytes = era_starts_df.selectExpr(
        "coalesce(sum(64 + octet_length(ticker) + 4 * size(starts)), 0)"
    ).first()[0]
    era_ranges_df = with_columns(
        skew_aware_join(
            changes_df, era_starts_df, "ticker", "date", estimated_bytes, "left"
        ),
        {
            "first_era": era_index_sql("known_on"),
            "last_era": era_index_sql("date_sub(replaced_on, 1)"),
        },
    )
    exploded_df = era_ranges_df.withColumn(
        "era", explode(sequence("first_era", "last_era"))
    )
    return with_columns(exploded_df, {"due": "known_on = date AND era = first_era"})


def _iter_vintages(
    dates: np.ndarray, due_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """For each run of consecutive due versions, yield the version indices valid at its end (in date order) and its length.

    The history is append-only within a run, so one snapshot covers all of its dates.
    """
    unique_dates, date_indices = np.unique(dates, return_inverse=True)
    latest_indices = np.full(len(unique_dates), -1)
    num_applied = 0
    for start, stop in np.flatnonzero(
        np.diff(due_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        np.maximum.at(
            latest_indices, date_indices[num_applied:stop], np.arange(num_applied, stop)
        )
        num_applied = stop
        yield latest_indices[latest_indices >= 0], stop - start
