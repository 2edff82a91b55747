"""Broadcast, skew-handling and partitioning helpers that are safe at any data size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

BROADCAST_LIMIT_BYTES = 32 << 20

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``df``, known to have at most ``rows`` rows, fits within the broadcast limit.

    A larger DataFrame is returned unchanged, so the join falls back to a shuffle.
    """
    return broadcast(df) if rows * row_bytes <= BROADCAST_LIMIT_BYTES else df


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_column: str,
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed on ``key``, to a lookup table with one row per key.

    The lookup table is broadcast if ``lookup_bytes``, an upper bound on its size, is within the limit. Otherwise
    each lookup row is replicated for every ``salt_column`` value of its key, and ``rows`` is shuffled on both.
    ``how`` must be an inner or left join type.
    """
    if lookup_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup_df), key, how)
    return rows.join(
        rows.select(key, salt_column).distinct().join(lookup_df, key),
        [key, salt_column],
        how,
    )


def split_hot_keys(
    rows: DataFrame, hot: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into skewed rows whose string ``key`` is in ``hot`` and the rest.

    If ``hot`` is too large to broadcast, all rows are treated as skewed.
    """
    hot_bytes = hot.agg(F.sum(32 + octet_length(key))).first()[0] or 0
    if hot_bytes > BROADCAST_LIMIT_BYTES:
        return rows, rows.where("false")
    return rows.join(broadcast(hot), key, "left_semi"), rows.join(
        broadcast(hot), key, "left_anti"
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before work that is compute-heavy relative to its data size.

    AQE coalesces small partitions. When the session has at most two shuffle partitions per core,
    that would only leave cores idle, so the partition count is set explicitly.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if num_partitions <= 2 * rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the ``explain("cost")`` size estimate without running a job. For tables, it is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()
