"""Tests that each query with a same-named file in ``barloom/queries/sql`` returns the same rows as that SQL."""

from pathlib import Path

import pytest

from barloom.queries import sql as statements
from barloom.queries.catalog import QUERIES
from tests.comparing import assert_same_rows

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if Path(statements.__file__).with_name(f"{name}.sql").exists()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, run, sql):
    expected = sql.result(name)
    assert expected.num_rows
    assert_same_rows(run(QUERIES[name]), expected)
