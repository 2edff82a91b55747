"""Ranking and top-N selection of results (confusion counts per ``model`` and ``ticker``).

Results are ordered by F1, then AUC, both descending with NULLs last. Ticker and model
break ties, so ranks are unique.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from barloom.functions.scores import RANKING_KEY
from barloom.functions.sql import with_columns
from barloom.operators.slices import (
    SLICE_COLUMN,
    SortOrder,
    assign_range_slices,
    add_global_row_number,
    running_sums,
)

RANK_COLUMNS = ("model_rank", "model_rank_overall")


def rank_results(results_df: DataFrame) -> DataFrame:
    """Add each result's per-model and overall rank, avoiding a single-partition sort."""
    order = _ranking_order()
    sliced_df = assign_range_slices(
        with_columns(results_df, {"_merit": RANKING_KEY}), order
    )
    ranked_df = running_sums(
        add_global_row_number(sliced_df, order, "model_rank_overall"),
        ["model"],
        order,
        {"model_rank": "1"},
    )
    return with_columns(
        ranked_df, {column: f"int({column})" for column in RANK_COLUMNS}
    ).drop("_merit", SLICE_COLUMN, "model_rank_total")


def top_results(results_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` results across all models, with their ``position``."""
    return top_rows(
        with_columns(results_df, {"_merit": RANKING_KEY}), _ranking_order(), limit
    ).drop("_merit")


def top_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with their ``position``. Each task emits only its local top N."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def top_rows_by_key(df: DataFrame, key: str, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per key, with their ``position``. Spark prunes the rest before the shuffle."""
    position = row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("position", position).where(f"position <= {limit:d}")


def _ranking_order() -> SortOrder:
    return [desc("_merit"), "ticker", "model"]
