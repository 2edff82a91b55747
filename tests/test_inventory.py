"""Tests for listing the files in a directory. All file names and contents are synthetic."""

import hashlib
import os
import tracemalloc

import pyarrow.parquet as pq
import pytest

from barloom.functions.text import safe_file_name
from barloom.plans.universe import filter_listed_files, restore_file_names
from barloom.sources import inventory
from barloom.sources.folders import write_files
from barloom.sources.ticker_files import parse_bars
from tests.awkward_data import EDGE_CASE_TICKERS, make_ticker_csv
from tests.frames import make_dataframe


@pytest.fixture
def sizes(tmp_path) -> dict[str, int]:
    """Create files with edge-case names and a subdirectory in ``tmp_path``, and return the file sizes by name."""
    names = dict.fromkeys(
        [*EDGE_CASE_TICKERS, "_hidden.csv", "line\nend.csv", "[a]*{b}.csv", "Ä.csv"]
    )
    (tmp_path / "folder.csv").mkdir()
    return {
        name: (tmp_path / name).write_bytes(b"x" * size)
        for size, name in enumerate(names)
    }


@pytest.mark.parametrize("page_files", [1, 4, 1000])
def test_inventory_lists_each_file_once_and_respects_page_size(
    spark, tmp_path, sizes, page_files
):
    (tmp_path / "dangling.csv").symlink_to(tmp_path / "nowhere")
    (tmp_path / os.fsdecode(b"\xff.csv")).touch()
    file_inventory = inventory.build_inventory(
        spark, str(tmp_path), page_files=page_files
    )
    assert sorted(file_inventory.names.collect()) == sorted(sizes.items())
    assert (file_inventory.files, file_inventory.total_bytes) == (
        len(sizes),
        sum(sizes.values()),
    )
    page_row_counts = [
        pq.read_table(page).num_rows for page in file_inventory.names.inputFiles()
    ]
    assert max(page_row_counts) == min(page_files, len(sizes))


def test_remote_listing_finds_same_files(spark, tmp_path, sizes):
    assert dict(inventory.iter_remote_files(spark, str(tmp_path), bool)) == sizes
    assert dict(inventory.iter_remote_files(spark, str(tmp_path), "Ä.csv".__eq__)) == {
        "Ä.csv": sizes["Ä.csv"]
    }


def test_empty_directory_returns_no_files(spark, tmp_path):
    assert inventory.read_files(spark, str(tmp_path)).collect() == []
    assert inventory.compute_listing_digest(spark, str(tmp_path)) == 0


def test_listing_is_not_materialized_in_python_memory_or_query_plan(spark, tmp_path):
    for index in range(8000):
        (tmp_path / f"{index:0200d}.csv").touch()
    inventory.build_inventory(spark, str(tmp_path))
    tracemalloc.start()
    try:
        file_inventory = inventory.build_inventory(spark, str(tmp_path), page_files=400)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert file_inventory.names.count() == 8000 and peak_bytes < 8000 * 200 / 2
    plan = (
        inventory.list_files(spark, str(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "FileScan parquet" in plan and "LocalTableScan" not in plan


def test_listing_is_snapshot_while_digest_tracks_directory_changes(spark, tmp_path):
    digests = set()
    (tmp_path / "A.csv").touch()
    files = inventory.list_files(spark, str(tmp_path))
    for name, text in [
        ("A.csv", ""),
        ("A.csv", "grown"),
        ("B.csv", ""),
        ("B.csv", ""),
        ("notes.txt", ""),
    ]:
        (tmp_path / name).write_text(text)
        digests.add(
            inventory.compute_listing_digest(
                spark, str(tmp_path), lambda file_name: file_name.endswith(".csv")
            )
        )
    assert len(digests) == 3 and [row.file_name for row in files.collect()] == ["A.csv"]


def test_ticker_with_invalid_file_name_is_restored_from_hashed_name(spark, tmp_path):
    tickers = ["A", "BRK/B", "NUL\0", "L" * 251, "L" * 252]
    files = make_dataframe(
        spark,
        "ticker_files",
        [
            (f"{ticker}.csv", make_ticker_csv([1.0]))
            for ticker in [*tickers, "NOT/LISTED"]
        ],
    )
    write_files(
        files.selectExpr(f"{safe_file_name('file_name')} AS file_name", "content"),
        str(tmp_path),
    )
    assert (
        tmp_path / f"{hashlib.sha256(b'BRK/B.csv').hexdigest()}.substitute"
    ).exists()
    listings = make_dataframe(
        spark, "symbol STRING", [(ticker,) for ticker in tickers * 2]
    )
    listed_files = filter_listed_files(
        restore_file_names(inventory.list_files(spark, str(tmp_path)), listings),
        listings,
    )
    assert sorted(bar.ticker for bar in parse_bars(listed_files).collect()) == sorted(
        tickers
    )
