"""End-to-end tests for the batch jobs, from input files to reports and stores."""

import csv
from pathlib import Path

import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
import pytest

from barloom import cli
from barloom.plans import resumable, stores, studies
from barloom.queries.data_folder import DataFolder
from barloom.sources.tables import table_path
from tests import brute_force as plain
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def leaderboard(sql):
    return plain.build_leaderboard(sql.result("listed_split"))


@pytest.fixture(scope="module")
def inputs(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return paths to the study inputs as users supply them: Parquet tables, CSV lists and a ticker file folder."""
    lists_dir = tmp_path_factory.mktemp("lists")
    ticker_folder = tmp_path_factory.mktemp("files")
    paths = {
        name: table_path(data_dir, name)
        for name in ("daily_bars", "index_quotes", "rate_quotes")
    }
    for name in ("watchlist", "nyse_listing", "nasd_listing"):
        paths[name] = f"{lists_dir}/{name}.csv"
        arrow_csv.write_csv(pq.read_table(table_path(data_dir, name)), paths[name])
    for file in pq.read_table(table_path(data_dir, "ticker_files")).to_pylist():
        (ticker_folder / file["file_name"]).write_bytes(file["content"].encode())
    return paths | {"ticker_folder": str(ticker_folder)}


def run_cli(*words: str, **paths: object) -> None:
    cli.main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={path}" for name, path in paths.items()),
        ]
    )


def test_study_command_writes_all_three_reports(
    spark, inputs, sql, leaderboard, tmp_path
):
    run_cli("study", **inputs, output=tmp_path)
    expected = {
        studies.WATCHLIST_REPORT: plain.evaluate_split(sql.result("watchlist_split")),
        studies.UNIVERSE_REPORT: leaderboard,
        studies.SHORT_LIST_REPORT: leaderboard[:20],
    }
    for name, records in expected.items():
        assert_same_rows(studies.read_study_report(spark, str(tmp_path), name), records)

    (part_file,) = Path(tmp_path, studies.WATCHLIST_REPORT).glob("part-*")
    header, *rows = csv.reader(part_file.read_text(encoding="utf-8").splitlines())
    assert ",".join(header) == (
        "model,best_hyperparameter,ticker,Confusion_Matrix,fpr,tpr,AUC,F1,Accuracy,Precision,Recall,KS_Stat,KS_pvalue"
    )
    assert rows == sorted(rows, key=lambda row: (row[0] == "KNN", row[2]))


def test_study_command_validates_all_inputs_before_writing(spark, inputs, tmp_path):
    with pytest.raises(
        SystemExit, match="listing input .* lacks the required column.* symbol"
    ):
        run_cli(
            "study", **inputs | {"nasd_listing": inputs["watchlist"]}, output=tmp_path
        )
    assert not list(tmp_path.iterdir())


def test_query_command_writes_result(spark, data_dir, sql, tmp_path):
    for _ in range(2):
        run_cli(
            "query", "align_market_series", data=data_dir, output=tmp_path / "result"
        )
    assert_same_rows(
        pq.read_table(tmp_path / "result"), sql.result("align_market_series")
    )


def test_maintenance_commands_store_bars_then_features(spark, inputs, sql, tmp_path):
    paths = {
        name: inputs[name] for name in ("watchlist", "index_quotes", "rate_quotes")
    }
    paths |= {"bar_store": f"{tmp_path}/bars", "feature_store": f"{tmp_path}/features"}
    with pytest.raises(SystemExit, match="bars does not exist"):
        run_cli("features", **paths)
    run_cli("merge", daily_bars=inputs["daily_bars"], bar_store=paths["bar_store"])
    run_cli("features", **paths)
    features_df = stores.feature_store(spark, paths["feature_store"]).read()
    assert_same_rows(features_df.drop("refreshed"), sql.result("watchlist_features"))


def test_stream_command_processes_available_files_and_stops(
    spark, inputs, sql, tmp_path
):
    paths = {name: inputs[name] for name in ("nyse_listing", "nasd_listing")}
    paths |= {
        "landing": inputs["ticker_folder"],
        "state": tmp_path / "state",
        "output": tmp_path / "bars",
    }
    run_cli("stream", "files", "--once", **paths)
    assert_same_rows(pq.read_table(paths["output"]), sql.result("listed_bars"))


LISTING_INPUT_NAMES = "ticker_folder nyse_listing nasd_listing index_quotes rate_quotes"


@pytest.mark.parametrize(
    ("words", "reads", "writes"),
    [
        ("load", "ticker_folder", "output"),
        ("export", "daily_bars", "skipped ticker_folder"),
        ("forecast", LISTING_INPUT_NAMES, "models output"),
        ("universe --waves=1", LISTING_INPUT_NAMES, "state output"),
        ("own-files", "ticker_folder watchlist index_quotes rate_quotes", "output"),
    ],
)
def test_command_is_idempotent(spark, inputs, tmp_path, words, reads, writes):
    paths = {name: inputs[name] for name in reads.split()} | {
        name: tmp_path / name for name in writes.split()
    }
    output_dir = tmp_path / writes.split()[-1]

    def run_and_read_output() -> list[str]:
        run_cli(*words.split(), **paths)
        if lines := [
            line
            for csv_file in output_dir.rglob("*.csv")
            for line in csv_file.read_text().splitlines()[1:]
        ]:
            return sorted(lines)
        return sorted(map(str, pq.read_table(output_dir).to_pylist()))

    assert run_and_read_output() == run_and_read_output() != []


def test_universe_study_resumes_from_checkpoint(spark, data_dir, leaderboard, tmp_path):
    data = DataFolder(spark, data_dir)
    state_dir = f"{tmp_path}/state"
    output_dir = f"{tmp_path}/output"
    args = (
        data.table("ticker_files"),
        data.listings(),
        data.market(),
        state_dir,
        output_dir,
    )
    checkpoint_table = resumable.get_checkpoint_table(spark, state_dir)

    assert resumable.resume_universe_study(
        *args, waves=3, stop_after=1
    ) == resumable.RunProgress(1, published=False)
    assert not Path(output_dir).exists()
    first_batch_rows = collect_rows(checkpoint_table.read())
    assert 0 < len(first_batch_rows) < len(leaderboard)

    assert resumable.resume_universe_study(*args, waves=2) == resumable.RunProgress(
        2, published=True
    )
    assert resumable.resume_universe_study(*args) == resumable.RunProgress(
        0, published=True
    )
    assert_same_rows(checkpoint_table.read().where("attempt != 2"), first_batch_rows)
    assert_same_rows(
        studies.read_study_report(spark, output_dir, studies.UNIVERSE_REPORT),
        leaderboard,
    )


def test_upsert_bars_handles_out_of_order_batches(spark, data_dir, sql, tmp_path):
    store = stores.bar_store(spark, str(tmp_path))
    raw_bars_df = DataFolder(spark, data_dir).table("daily_bars")
    for year_condition in ("> 2018", "<= 2018", "= 2014"):
        stores.upsert_bars(
            store, raw_bars_df.where(f"year(fetched_at) {year_condition}")
        )
    assert_same_rows(store.read(), sql.result("current_bars"))


def test_refresh_rebuilds_only_affected_tickers(spark, data_dir, sql, tmp_path):
    data = DataFolder(spark, data_dir)
    store = stores.feature_store(spark, str(tmp_path))
    raw_bars_df = data.table("daily_bars")
    reference_inputs = (data.table("watchlist"), data.market())
    is_correction = "year(fetched_at) > 2018 AND ticker IN ('RESTATED', 'VANISHING')"
    stores.rebuild_feature_store(
        store, raw_bars_df.where(f"NOT ({is_correction})"), *reference_inputs
    )
    assert not store.read().where("ticker = 'VANISHING'").isEmpty()

    stores.refresh_features(
        store, raw_bars_df, raw_bars_df.where(is_correction), *reference_inputs
    )
    expected = [
        row | {"refreshed": row["ticker"] == "RESTATED"}
        for row in collect_rows(sql.result("watchlist_features"))
    ]
    assert "VANISHING" not in {row["ticker"] for row in expected}
    assert_same_rows(store.read(), expected)
