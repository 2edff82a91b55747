"""Schemas and readers for the Parquet input tables, stored in a data folder as ``<name>.parquet``."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.errors import InputError

# The columns that the jobs use. A table may have additional columns.
SCHEMAS = {
    "daily_bars": (
        "ticker STRING, date DATE, adj_open DOUBLE, adj_high DOUBLE, adj_low DOUBLE, adj_close DOUBLE,"
        " adj_volume DOUBLE, fetched_at TIMESTAMP_NTZ"
    ),
    "intraday_bars": (
        "ticker STRING, bar_time TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE,"
        " volume DOUBLE, received_at TIMESTAMP_NTZ"
    ),
    "index_quotes": "symbol STRING, date DATE, adj_close DOUBLE",
    "rate_quotes": "code STRING, date DATE, value DOUBLE",
    "watchlist": "ticker STRING",
    "nyse_listing": "symbol STRING, sector STRING",
    "nasd_listing": "symbol STRING, sector STRING",
    "ticker_files": "file_name STRING, content STRING",
    "direction_calls": (
        "call_id BIGINT, model STRING, ticker STRING, called_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ,"
        " actual INT, predicted INT, score DOUBLE"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data folder using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_validated_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table from ``path`` and fail on missing columns, which a declared schema would fill with NULLs."""
    return require_columns(
        spark.read.parquet,
        path,
        StructType.fromDDL(SCHEMAS[table_name]).names,
        table_name,
    )


def require_columns(
    reader: Callable[[str], DataFrame],
    path: str,
    columns: Sequence[str],
    input_name: str,
) -> DataFrame:
    """Select ``columns`` from ``reader(path)``, ignoring the case of the input's column names.

    Raises :class:`InputError` if the input is missing, is unreadable or lacks a required column.
    """
    try:
        df = reader(path)
    except AnalysisException as error:
        raise InputError(
            f"The {input_name} input at {path} is missing or unreadable."
        ) from error
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise InputError(
            f"The {input_name} input at {path} lacks the required column(s) {', '.join(missing)}."
        )
    return df.select(*columns)
