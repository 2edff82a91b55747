"""Deduplication of versioned rows and missing-value handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.numeric import finite_or_null, total
from barloom.functions.sql import to_aliased_columns, quoted, with_columns
from barloom.operators.series import DAILY, Series
from barloom.operators.windows import forward_fill_sql


def nonfinite_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with NULL."""
    return with_columns(
        df, {column: finite_or_null(quoted(column)) for column in columns}
    )


def keep_latest_version(
    df: DataFrame, keys: Sequence[str], version_sql: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_sql``, including any NULL values in it.

    Rows with the same key and version must be exact duplicates. Using an aggregate rather than a window
    lets each task deduplicate before the shuffle, however many duplicates a key has.
    """
    latest_exprs = {
        name: f"max_by({quoted(name)}, {version_sql})"
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*keys).agg(*to_aliased_columns(latest_exprs))


def drop_superseded(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Like :func:`keep_latest_version` on ``version_column``, for data already partitioned by a subset of ``keys``.

    Uses a window so that later windows can reuse its sort; the aggregate would add two hash tables per task.
    """
    flagged_df = with_columns(
        df, {"_superseded": Series(tuple(keys), version_column).following("true")}
    )
    value_exprs = {
        name: f"IF({quoted(version_column)} IS NULL, NULL, {quoted(name)})"
        for name in df.columns
        if name not in keys
    }
    return flagged_df.where("_superseded IS NULL").select(
        *keys, *to_aliased_columns(value_exprs)
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], series: Series = DAILY
) -> DataFrame:
    """Replace each NULL with the previous non-NULL value in its series. Leading NULLs are left as is."""
    return with_columns(
        df, {column: forward_fill_sql(quoted(column), series) for column in columns}
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return df.dropna(subset=[quoted(column) for column in columns])


def repair_missing(
    df: DataFrame, columns: Sequence[str], series: Series = DAILY
) -> DataFrame:
    """Forward-fill, drop rows that are still incomplete, and record each row's fill count in ``filled_values``."""
    with_counts_df = with_columns(
        df,
        {
            "filled_values": total(
                f"int({quoted(column)} IS NULL)" for column in columns
            )
        },
    )
    return drop_incomplete(forward_fill(with_counts_df, columns, series), columns)
