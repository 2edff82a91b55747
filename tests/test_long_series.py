"""Tests that splitting a series into chunks does not change any computed value."""

import pytest

from barloom.plans import intraday
from barloom.sources.tables import read_table
from tests.comparing import assert_same_rows


@pytest.fixture
def closes(spark, data_dir, many_partitions):
    return intraday.deduplicate_closes(read_table(spark, data_dir, "intraday_bars"))


def test_rolling_indicators_with_chunks_shorter_than_window(closes, sql):
    assert_same_rows(
        intraday.rolling_indicators(closes, chunk_rows=37),
        sql.result("long_series_indicators"),
    )


@pytest.mark.parametrize(
    "chunk_rows",
    [150, 37],
    ids=["outage begins within a chunk", "outage begins with a chunk"],
)
def test_ewm_state_propagates_across_multi_chunk_outage(closes, sql, chunk_rows):
    indicators_df = intraday.exponential_indicators(closes, chunk_rows)
    assert_same_rows(indicators_df, sql.result("long_series_macd"), tolerance=1e-12)
