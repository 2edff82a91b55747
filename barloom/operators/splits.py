"""Train/test splits. Both strategies add ``is_test`` and round the number of test rows up."""

from fractions import Fraction

from pyspark.sql import DataFrame

from barloom.functions.sql import quoted, with_columns
from barloom.operators.series import DAILY, UNBOUNDED_FRAME, Series

# The test fraction and random seed used in the study.
TEST_FRACTION = 0.4
SEED = 123


def shuffled_split(
    rows: DataFrame,
    series: Series = DAILY,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out a random fraction of each series.

    Rows are ordered by the MD5 hash of ``seed|key|order``, so the split is deterministic and does
    not depend on partitioning, task retries or other series.
    """
    row_key_sql = ", ".join(f"string({quoted(name)})" for name in series.row_key)
    hash_sql = f"md5(concat_ws('|', '{seed:d}', {row_key_sql}))"
    return _hold_out_first(
        rows, series, f"{hash_sql}, {quoted(series.order)}", test_share
    )


def chronological_split(
    rows: DataFrame, series: Series = DAILY, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Hold out the most recent fraction of each series, so that test rows always follow training rows."""
    return _hold_out_first(rows, series, f"{quoted(series.order)} DESC", test_share)


def _hold_out_first(
    rows: DataFrame, series: Series, order_sql: str, test_share: float
) -> DataFrame:
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")
    fraction = Fraction(test_share).limit_denominator()
    row_index_sql = f"(row_number() {series.sorted_by(order_sql)} - 1L)"
    row_count_sql = f"count(*) {series.sorted_by(order_sql, UNBOUNDED_FRAME)}"
    return with_columns(
        rows,
        {
            "is_test": f"{row_index_sql} * {fraction.denominator} < {row_count_sql} * {fraction.numerator}"
        },
    )
