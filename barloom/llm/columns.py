"""Adding costly columns to rows whose other columns are unknown."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from barloom.functions.sql import quoted


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """A text column with NULL as the empty text, and U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {present.lower() for present in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, value: Column) -> DataFrame:
    """Add the fields of the struct ``value`` as columns, replacing any of their names.

    The struct is computed once per row. A plain projection would be copied into each later filter.
    """
    name = unique_column_name(rows, "_fields")
    packed = rows.withColumn(name, explode(array(value)))
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def filter_by(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """The documents, unchanged, for which ``condition`` holds on what ``operator`` adds to their id and text."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("document"))
    return operator(wrapped).where(condition).select("document.*")
