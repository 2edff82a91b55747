"""Helpers for building small test DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barloom.operators.grouped import arrow_schema
from barloom.sources.tables import SCHEMAS


def make_arrow_table(schema: str, rows: Sequence[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    pa_schema = arrow_schema(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(pa_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def day(offset: int) -> date:
    return date(2015, 1, 1) + timedelta(days=offset)


def make_panel(spark: SparkSession, **series: Sequence[float | None]) -> DataFrame:
    """Build a panel with one ticker per keyword argument and its values in ``x`` on consecutive days, newest first."""
    rows = [
        (ticker, day(offset), x)
        for ticker, values in series.items()
        for offset, x in enumerate(values)
    ]
    return make_dataframe(spark, "ticker STRING, date DATE, x DOUBLE", rows[::-1])
