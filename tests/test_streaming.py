"""Streaming tests covering out-of-order data, restarts, and batch replay after a simulated crash."""

import hashlib
import os
import time
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.models.logistic import fit_logistic, load_models, save_models
from barloom.plans.features import VENDOR_FEATURES
from barloom.queries.data_folder import DataFolder
from barloom.sources.tables import SCHEMAS, table_path
from barloom.streaming import downloads, files, online, rollups, scoring
from barloom.streaming.live_table import FILES_PER_BATCH, LiveTable, stream_parquet
from barloom.workspace import materialize, get_shared_folder
from tests import brute_force as plain
from tests.awkward_data import make_daily_rows, make_ticker_csv
from tests.comparing import assert_same_rows, collect_rows
from tests.frames import make_arrow_table, make_dataframe


class StreamHarness:
    """Manage the landing and state directories for a streaming test."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.landing = root / "landing"
        self.state = str(root / "state")
        self.landing.mkdir()

    def stream(self, schema: str):
        return stream_parquet(
            self.spark, str(self.landing), SCHEMAS.get(schema, schema)
        )

    def deliver(self, live_table: LiveTable, rows: pa.Table) -> list[dict]:
        """Write rows to the landing directory, process them, and return the output table's rows."""
        pq.write_table(
            rows, self.landing / f"{len(list(self.landing.iterdir()))}.parquet"
        )
        live_table.catch_up()
        return collect_rows(live_table.read())

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
        last_commit = max(Path(self.state, "checkpoint", "commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def replay_newest_first(
    feed: StreamHarness, live_table: LiveTable, data_dir: str
) -> list[dict]:
    rows = pq.read_table(table_path(data_dir, "daily_bars")).sort_by(
        [("fetched_at", "descending")]
    )
    feed.deliver(live_table, rows[:2000])
    return feed.deliver(live_table, rows[1500:])


def replay_files(
    feed: StreamHarness, table_factory: Callable[[str], LiveTable], data_dir: str
) -> list[dict]:
    """Ingest the ticker files in two batches, the second with modification times decades older than the first."""
    ticker_files = (
        pq.read_table(table_path(data_dir, "ticker_files"))
        .sort_by("file_name")
        .to_pylist()
    )
    live_table = table_factory(str(feed.landing))
    for batch, mtime in (
        (ticker_files[3:20], 1.5e9),
        (ticker_files[:3] + ticker_files[20:], 1e8),
    ):
        for file in batch:
            (feed.landing / file["file_name"]).write_bytes(file["content"].encode())
            os.utime(feed.landing / file["file_name"], (mtime, mtime))
        live_table.catch_up()
    return collect_rows(live_table.read())


def test_bars_with_market(spark, feed, data_dir, sql):
    live_table = downloads.live_bars_with_market(
        feed.stream("daily_bars"), DataFolder(spark, data_dir).market(), feed.state
    )
    expected = sql.result("current_bars").join(sql.result("market_context"), "date")
    assert_same_rows(replay_newest_first(feed, live_table, data_dir), expected)


def test_latest_indicators(feed, data_dir, sql):
    latest_by_ticker = {}
    for row in collect_rows(sql.result("indicator_chain").sort_by("date")):
        bar_count = latest_by_ticker.get(row["ticker"], {"bars": 0})["bars"] + 1
        latest_by_ticker[row["ticker"]] = {
            "ticker": None,
            "date": None,
            "bars": bar_count,
        } | row
    live_table = downloads.live_indicators(feed.stream("daily_bars"), feed.state)
    assert_same_rows(
        replay_newest_first(feed, live_table, data_dir), latest_by_ticker.values()
    )


def test_scaling_bounds_are_recomputed_after_corrections(feed):
    def extract_close_bounds(rows: list[dict]) -> set[tuple]:
        return {
            tuple(row.values()) for row in rows if row.pop("measure") == "adj_close"
        }

    live_table = downloads.live_scaling_bounds(feed.stream("daily_bars"), feed.state)
    initial_bars = make_arrow_table(
        "daily_bars",
        make_daily_rows("A", [99.0, 1.0, 5.0]) + make_daily_rows("B", [None]),
    )
    assert extract_close_bounds(feed.deliver(live_table, initial_bars)) == {
        ("A", 3, 1, 99),
        ("B", 0, None, None),
    }
    feed.forget_last_commit()
    corrections = make_arrow_table(
        "daily_bars", make_daily_rows("A", [6.0, None], delay_days=900)
    )
    assert extract_close_bounds(feed.deliver(live_table, corrections)) == {
        ("A", 2, 5, 6),
        ("B", 0, None, None),
    }


def test_backlog_is_read_once(feed):
    live_table = downloads.live_scaling_bounds(feed.stream("daily_bars"), feed.state)
    pq.write_table(
        make_arrow_table("daily_bars", make_daily_rows("A", [1.0, 2.0, 3.0])),
        feed.landing / "backlog.parquet",
    )
    query = live_table.start(availableNow=True)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_empty_input_duplicates_and_null_keys_are_handled_consistently_across_batches(
    spark, tmp_path_factory
):
    rows = (
        make_daily_rows("A", [1.0, 2.0]) * 2
        + make_daily_rows(None, [3.0])
        + make_daily_rows("", [4.0])
    )
    rows += [
        make_daily_rows("A", [5.0])[0] | {"date": None},
        make_daily_rows("B", [6.0])[0] | {"fetched_at": None},
    ]
    for batches in ([rows, []], [[], rows]):
        feed = StreamHarness(spark, tmp_path_factory.mktemp("feed"))
        live_table = downloads.live_scaling_bounds(
            feed.stream("daily_bars"), feed.state
        )
        for batch in batches:
            bounds = feed.deliver(live_table, make_arrow_table("daily_bars", batch))
        close_bounds = [
            tuple(row.values()) for row in bounds if row.pop("measure") == "adj_close"
        ]
        assert sorted(close_bounds) == [("", 1, 4, 4), ("A", 3, 1, 5)]


def test_daily_rollup_includes_late_bars_and_drops_duplicates(feed):
    def make_bars(*hours_and_prices: tuple) -> pa.Table:
        rows = [
            ("A", datetime(2019, 1, 1) + timedelta(hours=hour), *[price] * 5)
            for hour, price in hours_and_prices
        ]
        return make_arrow_table("intraday_bars", rows)

    live_table = rollups.live_daily_bars(feed.stream("intraday_bars"), feed.state)
    feed.deliver(
        live_table,
        make_bars((10, 5.0), (12, 3.0), (13, float("nan")), (24 * 400, None)),
    )
    feed.forget_last_commit()
    daily_bars = sorted(
        feed.deliver(live_table, make_bars((9, 4.0), (8, None), (12, 3.0))),
        key=lambda row: row["date"],
    )
    assert [list(row.values())[2:] for row in daily_bars] == [
        [4, 5, 3, 3, 12, 5],
        [None, None, None, None, None, 1],
    ]


def test_monthly_scores_deduplicate_calls_and_group_by_event_month(feed):
    def make_calls(*rows: tuple) -> pa.Table:
        records = [
            (call_id, "m", "A", datetime(2018, month, 28), None, *outcome)
            for call_id, month, *outcome in rows
        ]
        return make_arrow_table("direction_calls", records)

    live_table = rollups.live_monthly_scores(feed.stream("direction_calls"), feed.state)
    feed.deliver(live_table, make_calls((1, 1, 1, 1), (2, 12, 0, 0), (3, 6, 1, -1)))
    scores = sorted(
        feed.deliver(live_table, make_calls((1, 1, 1, 1), (4, 1, 0, 1))),
        key=lambda row: row["month"],
    )
    assert [str(row["month"]) for row in scores] == ["2018-01-01", "2018-12-01"]
    assert [list(row.values())[2:] for row in scores] == [
        [0, 1, 0, 1, 50, 2 / 3, 0.5],
        [1, 0, 0, 0, 100, 0, None],
    ]
    assert "RocksDB" not in feed.spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    state_suffixes = {
        path.suffix for path in Path(feed.state, "checkpoint", "state").rglob("*")
    }
    assert ".changelog" in state_suffixes and ".delta" not in state_suffixes


def test_files_are_loaded_once_regardless_of_age_or_name(spark, feed, data_dir, sql):
    listings = DataFolder(spark, data_dir).listings()
    loaded_bars = replay_files(
        feed,
        lambda folder: files.live_file_bars(folder, listings, feed.state),
        data_dir,
    )
    assert_same_rows(loaded_bars, sql.result("listed_bars"))


def test_running_stream_ingests_special_file_names_without_other_new_files(spark, feed):
    listings = make_dataframe(spark, "symbol STRING", [("A",), ("_B",), ("C:D",)])
    live_table = files.live_file_bars(str(feed.landing), listings, feed.state)
    query = live_table.start(processingTime="200 milliseconds")
    expected_tickers = []
    try:
        for tickers in (["A"], ["_B", "C:D"]):
            for ticker in tickers:
                (staging_file := feed.landing.parent / "draft").write_text(
                    make_ticker_csv([1.0])
                )
                staging_file.rename(feed.landing / f"{ticker}.csv")
            expected_tickers, deadline = (
                sorted(expected_tickers + tickers),
                time.monotonic() + 90,
            )
            while (
                sorted(row["ticker"] for row in collect_rows(live_table.read()))
                != expected_tickers
            ):
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.5)
    finally:
        query.stop()


def test_idle_trigger_persists_nothing_and_hashed_file_name_resolves_to_ticker(
    spark, feed
):
    live_table = files.live_file_bars(
        str(feed.landing),
        make_dataframe(spark, "symbol STRING", [("_B",), ("C/D",)]),
        feed.state,
    )
    for name in ("_B.csv", hashlib.sha256(b"C/D.csv").hexdigest() + ".substitute"):
        (feed.landing / name).write_text(make_ticker_csv([1.0]))
    query = live_table.start(processingTime="100 milliseconds")

    def list_shared_paths_after_batch(batch_id: int) -> set[Path]:
        deadline = time.monotonic() + 120
        while not query.lastProgress or query.lastProgress.batchId < batch_id:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.1)
        return set(Path(get_shared_folder(spark).removeprefix("file:")).rglob("*"))

    try:
        assert list_shared_paths_after_batch(0) >= list_shared_paths_after_batch(3)
    finally:
        query.stop()
    assert sorted(row["ticker"] for row in collect_rows(live_table.read())) == [
        "C/D",
        "_B",
    ]


def test_leaderboard_ranks_across_batches(spark, feed, data_dir, sql):
    data = DataFolder(spark, data_dir)
    inputs = (data.listings(), data.market(), feed.state)
    leaderboard = replay_files(
        feed, lambda folder: files.live_leaderboard(folder, *inputs), data_dir
    )
    assert_same_rows(leaderboard, plain.build_leaderboard(sql.result("listed_split")))

    paths_before = set(Path(feed.state, "leaderboard").iterdir())
    (feed.landing / "UNLISTED.csv").write_text(make_ticker_csv([1.0]))
    files.live_leaderboard(str(feed.landing), *inputs).catch_up()
    assert set(Path(feed.state, "leaderboard").iterdir()) == paths_before


def test_leaderboard_processes_entire_backlog_in_one_batch(spark, feed):
    for i in range(FILES_PER_BATCH + 1):
        (feed.landing / f"{i}.txt").write_text("-")
    listings = make_dataframe(spark, "symbol STRING", [("A",)])
    market = make_dataframe(spark, "date DATE", [])
    query = files.live_leaderboard(
        str(feed.landing), listings, market, feed.state
    ).start(availableNow=True)
    query.awaitTermination()
    (source_log,) = Path(feed.state, "checkpoint", "sources", "0").glob("[0-9]*")
    assert source_log.read_text().count(".txt") == FILES_PER_BATCH + 1


def test_file_name_partitions_do_not_exceed_default_parallelism(
    spark, feed, setting, monkeypatch
):
    setting("spark.sql.files.maxPartitionBytes", "512k")
    parallelism = spark.sparkContext.defaultParallelism
    partition_counts = []

    def record_partition_count(file_names_df):
        partition_counts.append(file_names_df.rdd.getNumPartitions())
        return materialize(file_names_df)

    monkeypatch.setattr(files, "materialize", record_partition_count)
    tickers = [f"T{i}" for i in range(5 * parallelism)]
    for ticker in tickers:
        (feed.landing / f"{ticker}.csv").write_text(make_ticker_csv([1.0]))
    live_table = files.live_file_bars(
        str(feed.landing),
        make_dataframe(spark, "symbol STRING", list(zip(tickers))),
        feed.state,
    )
    live_table.catch_up()
    assert sorted(row["ticker"] for row in collect_rows(live_table.read())) == sorted(
        tickers
    )
    assert 0 < max(partition_counts) <= parallelism


def test_saved_models_score_each_row_once(spark, feed, sql, tmp_path):
    split = sql.result("watchlist_split")
    train_df = spark.createDataFrame(split).where("NOT is_test")
    save_models(fit_logistic(train_df, VENDOR_FEATURES.same_day), f"{tmp_path}/models")
    models = load_models(spark, f"{tmp_path}/models")
    live_table = scoring.live_predictions(
        feed.stream(VENDOR_FEATURES.schema), models, feed.state
    )
    feed.deliver(live_table, split[:500])
    feed.forget_last_commit()
    expected = plain.select_columns(
        plain.predict_split(split), "ticker", "date", "probability", "prediction"
    )
    assert_same_rows(feed.deliver(live_table, split[500:]), expected, tolerance=1e-7)


def expected_online_probabilities(
    closes: np.ndarray, batch_starts: set[int]
) -> list[float]:
    """Compute the online model's expected probability for each bar of a single ticker."""
    prices = pd.Series(closes)
    k = (prices - prices.rolling(14).min()) / (
        prices.rolling(14).max() - prices.rolling(14).min()
    )
    rsi = (
        prices.diff().clip(lower=0).rolling(14).sum()
        / prices.diff().abs().rolling(14).sum()
    )
    lagged_features = (
        pd.DataFrame(
            {"k": k - 0.5, "crossover": k - k.rolling(3).mean(), "rsi": rsi - 0.5}
        )
        .shift()
        .fillna(0)
    )

    weights = np.zeros(4)
    hessian_bound = np.eye(4)
    probabilities = []
    for i, features in enumerate(lagged_features.assign(intercept=1.0).to_numpy()):
        if i in batch_starts:
            batch_start_weights = weights
            gradient = np.zeros(4)
        probabilities.append(1 / (1 + np.exp(-features @ weights)))
        if i and not np.isnan(closes[i] - closes[i - 1]):
            gradient += (
                1 / (1 + np.exp(-features @ batch_start_weights))
                - (closes[i] > closes[i - 1])
            ) * features
            hessian_bound += np.outer(features, features) / 4
            weights = batch_start_weights - np.linalg.solve(hessian_bound, gradient)
    return probabilities


def make_intraday_bars(interval_minutes: int, closes: np.ndarray) -> pa.Table:
    times = [
        datetime(2019, 1, 1) + timedelta(minutes=interval_minutes * i)
        for i in range(len(closes))
    ]
    return make_arrow_table(
        "intraday_bars",
        [{"ticker": "A", "bar_time": t, "close": c} for t, c in zip(times, closes)],
    )


def test_online_models_score_each_bar_before_training_on_it(feed):
    # Mean-reverting prices tend to fall after a high, which gives the model a signal to learn.
    closes = 50 + np.random.default_rng(9).normal(size=900)
    closes[[200, 600]] = np.nan
    bars = make_intraday_bars(10, closes)
    live_table = online.live_online_scores(feed.stream("intraday_bars"), feed.state)

    feed.deliver(live_table, bars[1:400])
    feed.forget_last_commit()
    late_duplicate_and_new_bars = pa.concat_tables([bars[:1], bars[390:]])
    late_score, *scores = sorted(
        feed.deliver(live_table, late_duplicate_and_new_bars),
        key=lambda row: row["bar_time"],
    )

    assert (late_score["late"], late_score["price_rise"]) == (True, None)
    assert not any(row["late"] for row in scores)
    assert [row["probability"] for row in scores] == pytest.approx(
        expected_online_probabilities(closes[1:], {0, 399})
    )
    assert np.mean([row["prediction"] == row["price_rise"] for row in scores]) > 0.68


def test_late_bars_use_stored_history_for_scoring_and_training(
    feed, without_broadcasts
):
    closes = 50 + np.random.default_rng(9).normal(size=1000)
    bars = make_intraday_bars(500, closes)
    live_table = online.live_online_scores(feed.stream("intraday_bars"), feed.state)
    feed.deliver(live_table, bars[999:])
    feed.deliver(live_table, bars[:600])
    # Simulate a crash between writing the scores and writing the models.
    feed.forget_last_commit()
    max(Path(feed.state, "models").glob("*/_SUCCESS")).unlink()
    *scores, latest_score = sorted(
        feed.deliver(live_table, bars[600:]), key=lambda row: row["bar_time"]
    )

    assert (
        latest_score["late"],
        latest_score["price_rise"],
        latest_score["learned_bars"],
    ) == (False, None, 0)
    assert all(row["late"] for row in scores)
    assert [row["probability"] for row in scores] == pytest.approx(
        expected_online_probabilities(closes[:999], {0, 600})
    )
    assert [
        model["learned_bars"]
        for model in collect_rows(online.online_models(feed.spark, feed.state).read())
    ] == [998]
    assert without_broadcasts and not [
        columns for columns in without_broadcasts if "bar_time" in columns
    ]
