"""Helpers for building SQL expressions and applying them to DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_identifiers(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def double(value: float) -> str:
    """Format a DOUBLE literal. Without the suffix, Spark would parse ``1.96`` as a DECIMAL."""
    return f"{float(value)!r}D"


def unpivot_expr(
    expressions: Mapping[str, str], name_column: str, value_column: str
) -> str:
    """Build a SQL generator that emits one row per entry of a name-to-SQL mapping."""
    structs = ", ".join(
        f"struct('{name}' AS name, {value} AS value)"
        for name, value in expressions.items()
    )
    return f"inline(array({structs})) AS ({format_identifiers([name_column, value_column])})"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a name-to-SQL mapping to aliased columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a name-to-SQL mapping."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_columns_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Spark inlines a projected expression into every filter that uses it, and may defer evaluation until
    after a downstream ``explode``. Wrapping the expressions in a generator prevents both.
    """
    return df.select("*", inline(array(struct(*to_aliased_columns(expressions)))))
