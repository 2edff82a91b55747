"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from barloom.llm.columns import column, unique_column_name
from barloom.operators import distribution


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, *salt_by: str
) -> DataFrame:
    """Left-join ``lookup``, which must be unique on ``key``, salting the join key to mitigate skew.

    Each key's rows are distributed across shuffle partitions by a hash of the ``salt_by`` columns. Lookup
    rows are replicated only for the salt values that occur with their key, so rare keys add no overhead.
    ``df`` is read twice.
    """
    salt_col = unique_column_name(df, "_salt")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        salt_col, pmod(xxhash64(*map(column, salt_by)), lit(num_partitions))
    )
    salted_lookup = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency_col: str,
    row_bytes: int,
) -> DataFrame:
    """Inner-join a materialized ``lookup`` whose ``frequency_col`` holds each key's row count in ``df``.

    The whole lookup is broadcast if it fits the limit at ``row_bytes`` per row. Otherwise only hot keys are
    broadcast: those more frequent than the total frequency divided by the broadcast row limit, a threshold
    that guarantees they fit. The remaining keys use a shuffle join, and ``df`` is read twice.
    """
    max_broadcast_rows = max(distribution.BROADCAST_LIMIT_BYTES // row_bytes, 1)
    keys = list(keys)
    num_lookup_rows, total_frequency = lookup.agg(
        count("*"), F.sum(frequency_col)
    ).first()
    if num_lookup_rows <= max_broadcast_rows:
        return df.join(broadcast(lookup), keys)
    is_hot_key = col(frequency_col) > total_frequency / max_broadcast_rows
    hot_lookup = lookup.where(is_hot_key)
    non_skewed = df.join(broadcast(hot_lookup.select(*keys)), keys, "left_anti")
    return df.join(broadcast(hot_lookup), keys).unionByName(
        non_skewed.join(lookup.where(~is_hot_key), keys)
    )
