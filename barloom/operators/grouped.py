"""Grouped-map UDFs over whole series, for logic that cannot be expressed in SQL."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.sql import quoted
from barloom.operators.series import DAILY, Series

# Takes one series and returns a mapping of names to equal-length columns, or None to emit no rows.
SeriesFunction = Callable[[pa.Table], Mapping[str, Any] | None]
SeriesTransform = Callable[[pd.Series], pd.Series]


def to_schema_string(df: DataFrame, *names: str, prefix: str = "") -> str:
    """Build a DDL schema string for the named columns of ``df``."""
    return ", ".join(
        f"{quoted(prefix + name)} {df.schema[name].dataType.simpleString()}"
        for name in names
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_series(
    df: DataFrame,
    columns: Sequence[str],
    func: SeriesFunction,
    output_schema: str,
    series: Series = DAILY,
) -> DataFrame:
    """Call ``func`` once per series, passing its ``columns`` as a sorted Arrow table.

    The result contains the series keys, followed by the fields of the DDL string ``output_schema``.
    """
    keys, order_column = series.keys, series.order
    ddl = f"{to_schema_string(df, *keys)}, {output_schema}"
    schema = arrow_schema(ddl)

    def process_group(table: pa.Table) -> pa.Table:
        result = func(table.sort_by(order_column))
        if result is None:
            return schema.empty_table()
        num_rows = len(next(iter(result.values())))
        return pa.table(
            {**{key: pa.repeat(table[key][0], num_rows) for key in keys}, **result},
            schema=schema,
        )

    input_columns = dict.fromkeys([*series.row_key, *columns])
    return (
        df.selectExpr(*map(quoted, input_columns))
        .groupBy(*keys)
        .applyInArrow(process_group, ddl)
    )


def grouped_transform(
    df: DataFrame,
    transforms: Mapping[str, tuple[str, SeriesTransform]],
    series: Series = DAILY,
) -> DataFrame:
    """Apply user-defined transforms, given as ``{output_column: (input_column, transform)}``, to every series.

    Each transform receives a whole series, sorted and indexed by its ordering column, with NULLs as NaN. It must
    return one number per row. The result contains the row key and one DOUBLE column per transform.
    """
    order_column = series.order

    def apply_transforms(table: pa.Table) -> dict[str, Any]:
        pdf = table.to_pandas(date_as_object=False).set_index(order_column, drop=False)
        result = {order_column: table[order_column]}
        for output_column, (input_column, transform) in transforms.items():
            values = pd.Series(transform(pdf[input_column].copy()), dtype="float64")
            if len(values) != len(pdf):
                raise ValueError(
                    f"Rule '{output_column}' must keep the length of a series, but turned {len(pdf)} values"
                    f" into {len(values)}."
                )
            result[output_column] = pa.Array.from_pandas(values)
        return result

    output_schema = ", ".join(
        [
            to_schema_string(df, order_column),
            *(f"{quoted(output_column)} DOUBLE" for output_column in transforms),
        ]
    )
    return map_series(
        df,
        [input_column for input_column, _ in transforms.values()],
        apply_transforms,
        output_schema,
        series,
    )
