"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest

from barloom.operators.distribution import broadcast_if_small
from barloom.plans.audits import find_calendar_gaps
from barloom.plans.universe import listed_features
from barloom.queries.catalog import QUERIES
from barloom.queries.data_folder import DataFolder
from barloom.sources.inventory import list_files
from barloom.workspace import get_shared_folder
from tests.awkward_data import make_ticker_csv
from tests.comparing import assert_same_rows
from tests.frames import day, make_dataframe

BAR_AND_LIST_SHUFFLE_KEYS = ["ticker", "ticker, date", "ticker"]


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def get_ticker_shuffle_keys(plan: str) -> list[str]:
    """Return the partition keys of each shuffle by ticker, from the top of the plan down."""
    shuffles = re.findall(r"- Exchange hashpartitioning\((ticker.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in shuffles]


def test_features_avoid_python_udfs_and_shuffle_bars_twice(
    spark, data_dir, plan_of, setting
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    plan = plan_of(QUERIES["watchlist_features"](spark, data_dir))
    assert get_ticker_shuffle_keys(plan) == BAR_AND_LIST_SHUFFLE_KEYS
    assert "partial_max_by" in plan
    assert "GreaterThanOrEqual(date,2000-01-01)" in plan
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_training_does_not_reshuffle_features(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["logistic_predict"](spark, data_dir))
    assert get_ticker_shuffle_keys(plan) == BAR_AND_LIST_SHUFFLE_KEYS


def test_indicator_scan_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["indicator_chain"](spark, data_dir))
    assert (
        "ReadSchema: struct<ticker:string,date:date,adj_close:double,fetched_at:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize("threshold", ["10MB", -1], ids=["short lists", "long lists"])
def test_ticker_list_join_does_not_reshuffle_bars_or_files(
    spark, data_dir, plan_of, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    data = DataFolder(spark, data_dir)
    assert (
        get_ticker_shuffle_keys(plan_of(data.watchlist_features()))
        == BAR_AND_LIST_SHUFFLE_KEYS
    )
    assert get_ticker_shuffle_keys(plan_of(data.universe_features())) == [
        "ticker",
        "ticker",
    ]


def test_lines_read_from_folder_are_not_shuffled(spark, data_dir, plan_of, tmp_path):
    (tmp_path / "A.csv").write_text(make_ticker_csv([1.0, 2.0]))
    data = DataFolder(spark, data_dir)
    plan = plan_of(
        listed_features(
            list_files(spark, str(tmp_path)), data.listings(), data.market()
        )
    )
    assert get_ticker_shuffle_keys(plan[: plan.index("Generate posexplode")]) == []


def test_coverage_scans_file_content_once(spark, data_dir, plan_of):
    assert (
        plan_of(QUERIES["universe_coverage"](spark, data_dir)).count("content:string>")
        == 1
    )


def test_backtest_scans_bars_once(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["forecast_backtest"](spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[ticker#\d+,date#", plan)) == 1


def test_calendar_gaps_are_counted_without_exploding_dates(spark, plan_of):
    bar_dates_df = make_dataframe(
        spark,
        "ticker STRING, date DATE",
        [("A", day(offset)) for offset in (-900, -800, 2, 3, 5, 800, 900)],
    )
    trading_days_df = make_dataframe(
        spark, "date DATE", [(day(offset),) for offset in (0, 1, 2, 5, 6, 7, 8)]
    )
    gaps_df = find_calendar_gaps(bar_dates_df, trading_days_df)
    assert "Generate" not in plan_of(gaps_df)
    assert sorted(map(tuple, gaps_df.collect())) == [
        ("A", day(-800), day(2), 2),
        ("A", day(5), day(800), 3),
    ]
    assert find_calendar_gaps(bar_dates_df, trading_days_df.where("false")).isEmpty()


@pytest.mark.parametrize("name", ["long_series_returns", "long_series_macd"])
def test_long_series_queries_scan_once_and_avoid_full_series_sort(
    name, spark, data_dir, plan_of
):
    df = QUERIES[name](spark, data_dir)
    df.toArrow()
    plan = plan_of(df)
    assert plan.count("FileScan") == 1
    assert not re.search(r"Sort \[ticker#\d+ ASC NULLS FIRST, bar_time", plan)


def test_checkpointed_result_survives_loss_of_shuffle_output_and_cache(
    spark, data_dir, sql, many_partitions
):
    ranks_df = QUERIES["rank_reports"](spark, data_dir)
    ranks_df.toArrow()
    java_context = spark.sparkContext._jsc
    java_context.env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.env().executorId()
    )
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(ranks_df, sql.result("rank_reports"))


def test_only_small_dataframes_are_broadcast(spark, plan_of, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(10)
    assert "Broadcast" in plan_of(
        df.join(broadcast_if_small(df, 10, row_bytes=8), "id")
    )
    assert "Broadcast" not in plan_of(
        df.join(broadcast_if_small(df, 10**9, row_bytes=8), "id")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_shared_folder(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
