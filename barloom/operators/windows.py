"""Rolling-window statistics, as projection steps for :func:`barloom.operators.steps.derive_columns`.

Window frames are row-based, not date-based, and end at the current row. A rolling statistic is NULL
unless its window is full and contains no NULLs.
"""

import math

from barloom.functions import numeric
from barloom.functions.sql import double, quoted
from barloom.operators.series import DAILY, Series
from barloom.operators.steps import ProjectionSteps, temp_column_name

# Rolling means over long windows are computed from partial sums of this many rows.
_PARTIAL_SUM_ROWS = 20
# Weights below this fraction of the latest value's weight are lost to double-precision rounding.
_NEGLIGIBLE_WEIGHT = 1e-16


def rolling(agg_func: str, value_expr: str, length: int, series: Series = DAILY) -> str:
    """Return SQL for ``agg_func`` over the last ``length`` rows, requiring a non-null ``value_expr`` in each."""
    window = series.last(length)
    return f"IF(count({value_expr}) {window} = {length}, {agg_func}({value_expr}) {window}, NULL)"


def forward_fill_sql(value_expr: str, series: Series = DAILY) -> str:
    """Return SQL for the last non-null ``value_expr`` up to and including the current row."""
    return f"last({value_expr}, true) {series.so_far}"


def first_difference(
    column: str, alias: str, series: Series = DAILY
) -> ProjectionSteps:
    """Subtract the previous row's value from the current one; NULL if either is missing."""
    return [{alias: f"{quoted(column)} - {series.lag(quoted(column), 1)}"}]


def forward_filled_pair(column: str, series: Series) -> tuple[dict[str, str], str, str]:
    """Return a step that adds the forward-filled current and previous values, plus their quoted column names."""
    current = temp_column_name(column, "padded")
    previous = temp_column_name(column, "padded_before")
    step = {
        current: forward_fill_sql(quoted(column), series),
        previous: f"last({quoted(column)}, true) {series.before}",
    }
    return step, quoted(current), quoted(previous)


def pct_change(column: str, alias: str, series: Series = DAILY) -> ProjectionSteps:
    """Compute the fractional change from the previous row. NULLs are forward-filled first, so they yield 0."""
    step, current, previous = forward_filled_pair(column, series)
    return [step, {alias: numeric.relative_change(current, previous)}]


def rolling_mean(
    column: str, length: int, alias: str, series: Series = DAILY
) -> ProjectionSteps:
    """Compute the mean of the last ``length`` values.

    Spark re-aggregates a sliding frame for every row, so long windows add up lagged partial sums instead.
    """
    if length < 2 * _PARTIAL_SUM_ROWS:
        return [{alias: f"{rolling('sum', quoted(column), length, series)} / {length}"}]
    partial_sums, lagged_sums = {}, []
    for offset in range(0, length, _PARTIAL_SUM_ROWS):
        num_rows = min(_PARTIAL_SUM_ROWS, length - offset)
        partial_sum = temp_column_name(column, "sum", num_rows)
        partial_sums[partial_sum] = rolling("sum", quoted(column), num_rows, series)
        lagged_sums.append(series.lag(quoted(partial_sum), offset))
    return [partial_sums, {alias: f"{numeric.total(lagged_sums)} / {length}"}]


def rolling_std(
    column: str, length: int, alias: str, series: Series = DAILY
) -> ProjectionSteps:
    """Compute the sample standard deviation of the last ``length`` values."""
    return [{alias: rolling("stddev_samp", quoted(column), length, series)}]


def rolling_min(
    column: str, length: int, alias: str, series: Series = DAILY
) -> ProjectionSteps:
    """Compute the minimum of the last ``length`` values."""
    return [{alias: rolling("min", quoted(column), length, series)}]


def rolling_max(
    column: str, length: int, alias: str, series: Series = DAILY
) -> ProjectionSteps:
    """Compute the maximum of the last ``length`` values."""
    return [{alias: rolling("max", quoted(column), length, series)}]


def ewm_reach(span: float) -> int:
    """Return the effective lookback, in rows, of an exponentially weighted mean with the given ``span``."""
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT, ewm_decay(span)))


def ewm_mean(
    column: str, span: float, alias: str, series: Series = DAILY
) -> ProjectionSteps:
    """Compute the exponentially weighted mean of all values up to the current row.

    The value at lag i has weight ``((span - 1) / (span + 1)) ** i``, normalised by the sum of the
    weights used. A NULL row still counts towards the lag and repeats the previous mean.
    """
    mean_col = temp_column_name(alias, "where_present")
    return [
        *ewm_where_not_null(column, span, mean_col, series),
        {alias: forward_fill_sql(quoted(mean_col), series)},
    ]


def ewm_where_not_null(
    column: str, span: float, alias: str, series: Series = DAILY
) -> ProjectionSteps:
    """Compute :func:`ewm_mean` where ``column`` is non-null, leaving the other rows NULL.

    SQL windows cannot express a recurrence, but exponentially increasing weights turn the mean into a
    ratio of two running sums. To avoid overflow, the weights reset for each block of rows. A block is
    longer than the effective lookback, so only the previous block's totals need to be carried over.
    """
    value, decay = quoted(column), ewm_decay(span)
    # Round up to a power of eight so that similar spans share a block size, and therefore a sort.
    block_rows = 8 ** math.ceil(math.log(ewm_reach(span), 8))
    row_idx = temp_column_name("row")
    block = temp_column_name("block", block_rows)
    weight = temp_column_name(alias, "weight")
    weighted_sum = temp_column_name(alias, "weighted_sum")
    weight_sum = temp_column_name(alias, "weight_sum")
    block_window = Series((*series.keys, block), series.order).so_far

    def add_previous_block_total(running_sum: str) -> str:
        block_total = f"IF({row_idx} % {block_rows} = {block_rows - 1}, {quoted(running_sum)}, NULL)"
        previous_total = f"coalesce(last({block_total}, true) {series.before}, 0D)"
        return f"{quoted(running_sum)} + {double(decay**block_rows)} * {previous_total}"

    mean_expr = f"try_divide({add_previous_block_total(weighted_sum)}, {add_previous_block_total(weight_sum)})"
    return [
        {row_idx: f"row_number() {series.ordered} - 1"},
        {
            block: f"{row_idx} DIV {block_rows}",
            weight: f"IF({value} IS NULL, 0D, exp({double(-math.log(decay))} * ({row_idx} % {block_rows})))",
        },
        {
            weighted_sum: f"sum({quoted(weight)} * coalesce({value}, 0D)) {block_window}",
            weight_sum: f"sum({quoted(weight)}) {block_window}",
        },
        {alias: f"IF({value} IS NULL, NULL, {mean_expr})"},
    ]


def ewm_decay(span: float) -> float:
    """Return the per-row decay factor for the given ``span``."""
    if span <= 1:
        raise ValueError(f"An exponential mean needs a span above 1, not {span}.")
    return (span - 1) / (span + 1)
