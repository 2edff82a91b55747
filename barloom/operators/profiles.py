"""Exact summary statistics and pairwise correlations for DataFrame columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.sql import to_aliased_columns, quoted, with_columns
from barloom.operators.slices import assign_range_slices, running_sums


def summarise(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute the ``count``, mean, exact median, min and max of non-NULL values per key and ``metric``.

    Spark's built-in ``median`` collects all of a group's values in one task. To avoid that, the median
    is computed from cumulative counts over range-partitioned slices of the values.
    """
    group_keys = [*keys, "metric"]
    value_counts_df = (
        df.unpivot(list(keys), list(columns), "metric", "value")
        .groupBy(*group_keys, "value")
        .agg(F.count("value").alias("copies"))
    )
    cumulative_df = running_sums(
        assign_range_slices(value_counts_df, [*group_keys, "value"]),
        group_keys,
        ["value"],
        {"reached": "copies"},
    )
    lower_median_sql = "min(value) FILTER (WHERE 2 * reached >= reached_total)"
    upper_median_sql = "min(value) FILTER (WHERE 2 * reached > reached_total)"
    summary_aggs = {
        "count": "sum(copies)",
        "mean_value": "try_divide(sum(value * copies), sum(copies))",
        "median_value": f"({lower_median_sql} + {upper_median_sql}) / 2",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    return cumulative_df.groupBy(*group_keys).agg(*to_aliased_columns(summary_aggs))


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of every pair of NULL-free ``columns`` over all ``n`` rows.

    Each partition computes centred moments for all pairs by matrix multiplication, and Spark combines them.
    Correlations with a constant column are NULL.
    """
    sorted_columns = sorted(columns)
    a_indices, b_indices = np.triu_indices(len(sorted_columns), k=1)

    def pooled_comoment_sql(x: str, y: str) -> str:
        return f"sum({x}{y} + n * ({x} - mean_{x}) * ({y} - mean_{y}))"

    mean_exprs = {
        f"mean_{x}": f"sum(n * {x}) OVER (PARTITION BY pair) / sum(n) OVER (PARTITION BY pair)"
        for x in "ab"
    }
    has_variance_sql = (
        "(sum(aa) > 0 OR min(a) < max(a)) AND (sum(bb) > 0 OR min(b) < max(b))"
    )
    correlation_sql = f"try_divide({pooled_comoment_sql('a', 'b')}, sqrt({pooled_comoment_sql('a', 'a')}) * sqrt({pooled_comoment_sql('b', 'b')}))"
    correlations_df = (
        with_columns(
            _compute_partition_moments(
                df.selectExpr(*map(quoted, sorted_columns)), a_indices, b_indices
            ),
            mean_exprs,
        )
        .groupBy("pair")
        .agg(
            *to_aliased_columns(
                {
                    "correlation": f"IF({has_variance_sql}, greatest(-1D, least(1D, {correlation_sql})), NULL)",
                    "rows": "sum(n)",
                }
            )
        )
    )
    pairs_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "pair": np.arange(len(a_indices)),
                "column_a": np.take(sorted_columns, a_indices),
                "column_b": np.take(sorted_columns, b_indices),
            }
        )
    )
    return pairs_df.join(correlations_df, "pair", "left").selectExpr(
        "column_a", "column_b", "correlation", "coalesce(rows, 0) AS n"
    )


def _compute_partition_moments(
    df: DataFrame, a_indices: np.ndarray, b_indices: np.ndarray
) -> DataFrame:
    """Compute the row count ``n``, means ``a`` and ``b``, and centred sums of products per partition and column ``pair``."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift, count, sums, products = None, 0, 0.0, 0.0
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy() for column in batch.columns]
            ).astype(float)
            # Shift by the first row to avoid catastrophic cancellation and give constant columns exactly zero variance.
            shift = values[0] if shift is None else shift
            shifted = values - shift
            count = count + len(values)
            sums = sums + shifted.sum(axis=0)
            products = products + shifted.T @ shifted
        if count:
            means = shift + sums / count
            comoments = products - np.outer(sums, sums) / count
            yield pa.record_batch(
                {
                    "pair": np.arange(len(a_indices)),
                    "n": np.full(len(a_indices), count),
                    "a": means[a_indices],
                    "b": means[b_indices],
                    "aa": comoments[a_indices, a_indices],
                    "bb": comoments[b_indices, b_indices],
                    "ab": comoments[a_indices, b_indices],
                }
            )

    return df.mapInArrow(
        compute_moments,
        "pair LONG, n LONG, a DOUBLE, b DOUBLE, aa DOUBLE, bb DOUBLE, ab DOUBLE",
    )
