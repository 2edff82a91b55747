"""Running sums, running minima and row numbers over data too large to sort in a single task.

Rows are range-partitioned into consecutive slices. A window function runs within each slice, and
the contribution of preceding slices comes from a summary with one row per slice.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import least, row_number, spark_partition_id

from barloom.workspace import materialize

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def assign_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition ``df`` and add a ``SLICE_COLUMN`` ID that is non-decreasing in ``order``.

    Boundaries adapt to the data, so slices are roughly equal in size even when the values are skewed.
    Spark picks the boundaries by sampling, so the result is materialised to keep them stable across passes.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def running_sums(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_exprs: Mapping[str, str],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Compute running sums of ``value_exprs``, a mapping of name to SQL, by ``order`` within each non-NULL key.

    Adds ``<name>``, the running sum (including the current row if ``inclusive``), and ``<name>_total``, the
    total per key. Accepts any ``SLICE_COLUMN`` that is non-decreasing in ``order``.
    """
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    preceding_slices_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frame_end = 0 if inclusive else -1
    within_slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )

    sum_exprs = {name: F.sum(F.expr(expr)) for name, expr in value_exprs.items()}
    summary_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
        .withColumns(
            {
                f"_{name}_before": F.sum(name).over(preceding_slices_window)
                for name in sum_exprs
            }
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(all_slices_window) for name in sum_exprs}
        )
        .drop(*sum_exprs)
    )
    return (
        sliced_df.withColumns(
            {name: expr.over(within_slice_window) for name, expr in sum_exprs.items()}
        )
        .join(summary_df.hint("merge"), [*keys, SLICE_COLUMN])
        .withColumns(
            {
                name: F.expr(f"coalesce({name}, 0) + coalesce(_{name}_before, 0)")
                for name in sum_exprs
            }
        )
        .drop(*(f"_{name}_before" for name in sum_exprs))
    )


def running_min(
    sliced_df: DataFrame, keys: Sequence[str], order: SortOrder, column: str
) -> DataFrame:
    """Replace ``column`` with its inclusive running minimum by ``order`` within each non-NULL key."""
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_min_df = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        F.min(column).alias("_least")
    )
    summary_df = slice_min_df.withColumn(
        "_least", F.min("_least").over(preceding_slices_window)
    )
    joined_df = sliced_df.withColumn(
        column, F.min(column).over(within_slice_window)
    ).join(summary_df.hint("merge"), [*keys, SLICE_COLUMN])
    return joined_df.withColumn(column, least(column, "_least")).drop("_least")


def add_global_row_number(
    sliced_df: DataFrame, order: SortOrder, output_column: str
) -> DataFrame:
    """Add a 1-based global row number by ``order``. Only one count per slice is collected to the driver."""
    slice_sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=0,
    )
    slice_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE_COLUMN}]"
    )
    return sliced_df.withColumn(
        output_column,
        slice_offset
        + row_number().over(Window.partitionBy(SLICE_COLUMN).orderBy(*order)),
    )
