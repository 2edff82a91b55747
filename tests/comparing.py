"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.queries.sql import load_statement
from barloom.sources.tables import SCHEMAS, table_path


class SqlTables:
    """DuckDB views over a data directory, with results cached per SQL statement."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        self._results = {}
        for name in SCHEMAS:
            self._connection.read_parquet(table_path(data_dir, name)).create_view(name)

    def run(self, sql: str) -> pa.Table:
        if sql not in self._results:
            self._results[sql] = self._connection.sql(sql).to_arrow_table()
        return self._results[sql]

    def result(self, name: str) -> pa.Table:
        return self.run(load_statement(name))


def collect_rows(result: DataFrame | pa.Table | Sequence[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def column(
    df: DataFrame, name: str, order_by: Sequence[str] = ("ticker", "date")
) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns."""
    return [
        row[name]
        for row in sorted(
            collect_rows(df), key=lambda row: [row[key] for key in order_by]
        )
    ]


def is_close(actual: object, expected: object, tolerance: float = 1e-9) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table | Sequence[dict],
    expected: DataFrame | pa.Table | Sequence[dict],
    tolerance=1e-9,
) -> None:
    """Assert that both results have the same columns and the same rows within ``tolerance``, ignoring row order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    assert list(actual[0]) == list(expected[0])
    key_cols = [
        name
        for name in actual[0]
        if not any(isinstance(row[name], float | list) for row in actual + expected)
    ]

    def sort_key(row: dict) -> list:
        return [(row[name] is None, row[name]) for name in key_cols]

    for got, wanted in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        diffs = {
            name: (got[name], wanted[name])
            for name in got
            if not is_close(got[name], wanted[name], tolerance)
        }
        assert not diffs, f"(got, wanted) {diffs} in {wanted}"
