"""Skew detection for tickers with too many downloaded versions to process in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from barloom.workspace import materialize

_MAX_BARS_PER_YEAR = 366


def count_versions(versions_df: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count ``versions`` per ``ticker``, bar ``year`` and any ``extra_keys``, and materialize the result."""
    grouped = versions_df.groupBy("ticker", year("date").alias("year"), *extra_keys)
    return materialize(grouped.agg(count("*").alias("versions")))


def find_skewed_tickers(counts_df: DataFrame) -> DataFrame:
    """Return each ``ticker`` whose :func:`count_versions` total for any year exceeds the maximum bars per year.

    For all other tickers, the row count across all versions is within the calendar limit of a daily series.
    """
    yearly_counts_df = counts_df.groupBy("ticker", "year").agg(
        F.sum("versions").alias("versions")
    )
    return materialize(
        yearly_counts_df.where(col("versions") > _MAX_BARS_PER_YEAR)
        .select("ticker")
        .distinct()
    )
