"""Min-max scaling. NULLs are preserved and do not affect the bounds; a constant column becomes NULL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from barloom.functions.numeric import min_max_scale
from barloom.functions.sql import to_aliased_columns, quoted, with_columns
from barloom.operators.series import DAILY, Series
from barloom.operators.steps import derive_columns, temp_column_name


def minmax_by_key(
    df: DataFrame,
    columns: Sequence[str],
    series: Series = DAILY,
    fit_on: str | None = None,
) -> DataFrame:
    """Scale ``columns`` to 0..1 within each series.

    If the SQL predicate ``fit_on`` is given, the bounds are fitted on matching rows only, so other
    rows may fall outside 0..1.
    """
    bound_exprs, scaled_exprs = _build_minmax_exprs(columns, fit_on)
    return derive_columns(
        df,
        [
            {name: f"{expr} {series.whole}" for name, expr in bound_exprs.items()},
            scaled_exprs,
        ],
    )


def minmax_global(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` to 0..1 over the whole table. The bounds are computed in one scalar subquery."""
    bound_exprs, scaled_exprs = _build_minmax_exprs(columns)
    with_bounds_df = df.withColumn(
        "_bounds", df.agg(struct(*to_aliased_columns(bound_exprs))).scalar()
    ).select("*", "_bounds.*")
    return with_columns(with_bounds_df, scaled_exprs).drop("_bounds", *bound_exprs)


def scaling_bounds(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the non-NULL count (``present``), ``min_value`` and ``max_value`` per key and ``measure``."""
    stats_structs = (
        struct(
            lit(column).alias("measure"),
            count(column).alias("present"),
            F.min(column).alias("min_value"),
            F.max(column).alias("max_value"),
        )
        for column in columns
    )
    return (
        df.groupBy(*keys)
        .agg(array(*stats_structs).alias("measures"))
        .select(*keys, inline("measures"))
    )


def _build_minmax_exprs(
    columns: Sequence[str], fit_on: str | None = None
) -> tuple[dict[str, str], dict[str, str]]:
    bound_exprs, scaled_exprs = {}, {}
    for column in columns:
        min_column = temp_column_name(column, "low")
        max_column = temp_column_name(column, "high")
        fit_value_sql = (
            f"IF({fit_on}, {quoted(column)}, NULL)" if fit_on else quoted(column)
        )
        bound_exprs |= {
            min_column: f"min({fit_value_sql})",
            max_column: f"max({fit_value_sql})",
        }
        scaled_exprs[column] = min_max_scale(
            quoted(column), quoted(min_column), quoted(max_column)
        )
    return bound_exprs, scaled_exprs
