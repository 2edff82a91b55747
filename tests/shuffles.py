"""Helpers for reading shuffle metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, *columns: str) -> list[int]:
    """Execute ``df`` and return, for each of ``columns``, the total rows written by shuffles containing that column."""
    df.collect()
    shuffles = list(_iter_shuffles(df._jdf.queryExecution().executedPlan()))
    return [
        sum(
            rows_written
            for field_names, rows_written in shuffles
            if column in field_names
        )
        for column in columns
    ]


def _iter_shuffles(node) -> Iterator[tuple[list[str], int]]:
    if node.nodeName() == "Exchange":
        yield list(node.schema().fieldNames()), node.metrics().apply(
            "shuffleRecordsWritten"
        ).value()
    elif node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    for child_index in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(child_index))
