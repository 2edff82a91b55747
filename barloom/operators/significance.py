"""Significance tests with correction for multiple comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from barloom.functions.fisher import fisher_pvalue
from barloom.functions.scores import CONFUSION_COUNT_COLUMNS
from barloom.functions.sql import with_columns, with_columns_once
from barloom.operators.slices import assign_range_slices, running_min, running_sums

FALSE_DISCOVERY_RATE = 0.05


def with_p_values(counts_df: DataFrame) -> DataFrame:
    """Add ``p_value`` to confusion counts, using a one-sided Fisher's exact test for better-than-random predictions."""
    return with_columns_once(
        counts_df, {"p_value": fisher_pvalue(*CONFUSION_COUNT_COLUMNS)}
    )


def with_q_values(
    tests_df: DataFrame,
    family_keys: Sequence[str],
    test_keys: Sequence[str],
    fdr: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Add ``q_value`` and ``significant`` to rows that have a ``p_value`` (Benjamini and Hochberg, 1995).

    Each family of tests is corrected independently, controlling its false discovery rate at ``fdr``.
    ``family_keys`` must be non-NULL and, together with ``test_keys``, uniquely identify a row. Tied p-values
    share a q-value. Families are range-partitioned into slices, so any size and any number of ties are supported.
    """
    order = [desc("p_value"), *test_keys]
    ranked_df = running_sums(
        assign_range_slices(tests_df, [*family_keys, *order]),
        family_keys,
        order,
        {"_tests": "1L"},
    )
    adjusted_df = with_columns(
        ranked_df, {"q_value": "p_value * (_tests_total / (_tests_total - _tests + 1))"}
    )
    q_values_df = running_min(adjusted_df, family_keys, order, "q_value")
    return q_values_df.select(
        *tests_df.columns, "q_value", (col("q_value") <= fdr).alias("significant")
    )
