"""Files, reports and stored tables. All file contents here are made up, and some are corrupt on purpose."""

import csv
import math
import random
from contextlib import suppress
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from barloom.errors import InputError
from barloom.operators import distribution
from barloom.operators.crowding import count_versions, find_skewed_tickers
from barloom.plans import transfers
from barloom.plans.bars import current_bars, get_current_bars_partitioned
from barloom.plans.universe import filter_listed_files
from barloom.sources import folders, inventory, lists, reports, tables, ticker_files
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.outputs import write_parquet
from tests.awkward_data import (
    EDGE_CASE_TICKERS,
    HEADER,
    MEASURES,
    make_daily_rows,
    make_ticker_csv,
)
from tests.comparing import collect_rows
from tests.frames import make_arrow_table, make_dataframe
from tests.shuffles import count_shuffled_rows


def collect_sorted_tuples(data) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_rows(data)), key=repr)


def test_read_watchlist_preserves_tickers_verbatim(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(b'Ticker\r\nAB \r\nab\r\nNA\r\n"A,""B"\r\n')
    watchlist = lists.read_watchlist(spark, str(tmp_path / "list.csv"))
    assert set(collect_sorted_tuples(watchlist)) == {
        ("AB ",),
        ("ab",),
        ("NA",),
        ('A,"B',),
    }


def test_read_watchlist_ignores_extra_columns(spark, tmp_path):
    (tmp_path / "list.csv").write_text('note,Ticker,since\n"buy, soon",AB,2020\n')
    assert collect_sorted_tuples(
        lists.read_watchlist(spark, str(tmp_path / "list.csv"))
    ) == [("AB",)]


def test_read_listing_resolves_symbol_column_from_header(spark, tmp_path):
    (tmp_path / "nyse.csv").write_text(
        '"Name","Symbol",\n"Two\nLines, ""Inc"" \\","AB",\n"No symbol",,\n'
    )
    assert set(
        collect_sorted_tuples(lists.read_listing(spark, str(tmp_path / "nyse.csv")))
    ) == {("AB",), (None,)}


def test_read_watchlist_resolves_header_per_part_file(spark, tmp_path):
    parts = {
        "first.csv": "ticker,note\n0700,one\n",
        "second 100%.csv": "note,Ticker\ntwo,1E5\n",
        "third.csv": '\ufeff"two\nlines, ""quoted""",note,note, TICKER ,\r\nx,y,z,NA,\r\nshort\r\n',
        "header only.csv": "ticker",
        "late header.csv": "\n\nticker,since\nLATE,2020,more\n",
        "blank.csv": "\n",
        "empty.csv": "",
    }
    for name, text in parts.items():
        (tmp_path / name).write_bytes(text.encode())
    watchlist = lists.read_watchlist(spark, str(tmp_path))
    assert watchlist.dtypes == [("ticker", "string")] and watchlist.count() == 5
    assert set(collect_sorted_tuples(watchlist)) == {
        ("0700",),
        ("1E5",),
        ("NA",),
        (None,),
        ("LATE",),
    }


@pytest.mark.parametrize(
    "broadcast_bytes",
    [distribution.BROADCAST_LIMIT_BYTES, 0],
    ids=["few parts", "many parts"],
)
def test_watchlist_query_plan_does_not_grow_with_file_or_schema_count(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(distribution, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng, expected = random.Random(0), []
    for index in range(40):
        header = rng.sample(["ticker", *"abcde"[: index % 6]], index % 6 + 1)
        tickers = rng.choices(
            ["0700", " ab", 'A,"B', "two\nlines", f"T{index}"], k=index % 5
        )
        with open(tmp_path / f"desk-{index}.csv", "w", newline="") as part:
            writer = csv.DictWriter(part, header, restval="other")
            writer.writeheader()
            writer.writerows({"ticker": ticker} for ticker in tickers)
        expected += tickers
    watchlist = lists.read_watchlist(spark, str(tmp_path))
    plan = watchlist._jdf.queryExecution().sparkPlan().toString()
    assert "desk-" not in plan and plan.count("FileScan csv") == (
        1 if broadcast_bytes else 2
    )
    assert sorted(row.ticker for row in watchlist.collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("header", "fault"), [("note,name", "lacks"), ("ticker,Ticker", "repeats")]
)
def test_read_watchlist_rejects_file_with_missing_or_duplicate_ticker_column(
    spark, tmp_path, header, fault
):
    (tmp_path / "good.csv").write_text(
        "ticker,note\nAB,a long note that makes this the largest part\n"
    )
    (tmp_path / "bad.csv").write_text(f"{header}\nCD,EF\n")
    with pytest.raises(
        InputError, match=f"{fault} the required column ticker in .*bad.csv"
    ):
        lists.read_watchlist(spark, str(tmp_path))


def test_read_watchlist_requires_header_but_allows_zero_rows(spark, tmp_path):
    (tmp_path / "list.csv").write_text("")
    with pytest.raises(InputError, match="lacks a header"):
        lists.read_watchlist(spark, str(tmp_path))
    (tmp_path / "list.csv").write_text("ticker\n")
    assert collect_sorted_tuples(lists.read_watchlist(spark, str(tmp_path))) == []


def test_invalid_inputs_raise_descriptive_errors(spark, data_dir, tmp_path):
    (tmp_path / "list.csv").write_text("Name\nAB\n")
    with pytest.raises(InputError, match="watch list .* lacks .* ticker"):
        lists.read_watchlist(spark, str(tmp_path / "list.csv"))
    with pytest.raises(InputError, match="listing .* is missing"):
        lists.read_listing(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(InputError, match="rate_quotes .* lacks .* code, value"):
        tables.read_validated_table(
            spark, tables.table_path(data_dir, "index_quotes"), "rate_quotes"
        )
    with pytest.raises(InputError, match="does not exist"):
        inventory.read_files(spark, str(tmp_path / "absent"))


def test_read_files_returns_each_file_exactly_once(spark, tmp_path):
    folder = tmp_path / "a 100% odd folder"
    files = [
        (name, f"{name}\r\n")
        for name in (*EDGE_CASE_TICKERS, "_A=1", "B.gz", "_metadata.csv")
    ] + [("EMPTY", "")]
    folders.write_files(make_dataframe(spark, "ticker_files", files), str(folder))
    (folder / "BINARY").write_bytes(b"\xff")
    assert collect_sorted_tuples(inventory.read_files(spark, str(folder))) == sorted(
        [*files, ("BINARY", "\ufffd")], key=repr
    )


@pytest.mark.parametrize("threshold", ["10MB", -1], ids=["short list", "long list"])
def test_unlisted_file_is_never_opened(spark, tmp_path, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    for name in ("LISTED.csv", "OTHER.csv"):
        (tmp_path / name).write_text(make_ticker_csv([1.0]))
    files = inventory.list_files(spark, str(tmp_path))
    (tmp_path / "OTHER.csv").unlink()
    listed_files = filter_listed_files(
        files, make_dataframe(spark, "symbol STRING", [("LISTED",)])
    )
    assert [
        bar[0] for bar in collect_sorted_tuples(ticker_files.parse_bars(listed_files))
    ] == ["LISTED"]


def test_lines_are_parsed_as_bars_or_rejected_with_reason(spark):
    lines = [
        ",volume,low,high,close,open",
        "2016-01-04,9,9,9,9,9",
        "",
        "2016-01-04,1e2,N/A,,-.5,1d",
        "2016-01-04,1",
        "x,,,,,",
    ]
    files = make_dataframe(
        spark,
        "ticker_files",
        [("A.B.csv", "\r\n".join(lines)), ("C.csv", "{"), ("D.CSV", HEADER)],
    )
    assert collect_sorted_tuples(ticker_files.parse_bars(files)) == [
        ("A.B", date(2016, 1, 4), None, None, None, -0.5, 100)
    ]
    assert collect_sorted_tuples(ticker_files.parse_rejects(files)) == [
        ("A.B.csv", 2, "superseded", lines[1]),
        ("A.B.csv", 5, "field_count", lines[4]),
        ("A.B.csv", 6, "bad_date", lines[5]),
        ("C.csv", 0, "bad_header", None),
        ("D.CSV", 0, "not_csv", None),
    ]


def parse_expected_bars(text: str) -> dict[date, list]:
    """Parse bars from CSV text line by line, as a pure Python reference implementation."""

    def parse_number(field: str) -> float | None:
        with suppress(ValueError):
            return (
                float(field)
                if set(field) <= set("0123456789+-.eE") and math.isfinite(float(field))
                else None
            )

    header, *lines = (
        line.split(",") for line in text.replace("\r\n", "\n").split("\n")
    )
    bars = {}
    for fields in (
        lines if all(header[1:].count(name) == 1 for name in MEASURES) else ()
    ):
        with suppress(ValueError):
            if (
                len(fields) == len(header)
                and str(bar_date := date.fromisoformat(fields[0])) == fields[0]
            ):
                bars[bar_date] = [
                    parse_number(fields[header.index(name, 1)]) for name in MEASURES
                ]
    return bars


def test_parse_bars_matches_python_reference_on_fuzzed_files(spark):
    rng, files = random.Random(0), []
    fuzz_tokens = [
        *',,\r\n\n .+-eEdfx09_"\t\0',
        "",
        "\r\n",
        "\u0663",
        "\u2028",
        "\x85",
        "e999",
        ",close",
        "NaN",
    ]
    for index in range(1500):
        text = make_ticker_csv([1.5, -20.0, 3e-7], rng.choice(["\n", "\r\n"]))
        for _ in range(rng.randrange(6)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fuzz_tokens)
                + text[offset + rng.randrange(2) :]
            )
        files.append((f"{index}.csv", text))
    expected = {
        (name[:-4], bar_date, *bar)
        for name, text in files
        for bar_date, bar in parse_expected_bars(text).items()
    }
    assert collect_sorted_tuples(
        ticker_files.parse_bars(make_dataframe(spark, "ticker_files", files))
    ) == sorted(expected, key=repr)


def test_export_and_load_round_trip(spark, data_dir, sql, tmp_path):
    folder = tmp_path / "files"
    skipped_path = str(tmp_path / "skipped")
    folder.mkdir()
    (folder / "FLAT.csv").write_text("left by an earlier export")
    (folder / "notes.txt").write_text("not from any export")
    downloads = tables.read_table(spark, data_dir, "daily_bars")
    transfers.export_files(downloads, str(folder), skipped_path)

    invalid_tickers = {"", "A/B", "TAB\t", "L" * 201}
    skipped_df = reports.read_report(
        spark, skipped_path, downloads.select("ticker").schema
    )
    assert {
        ticker for (ticker,) in collect_sorted_tuples(skipped_df)
    } == invalid_tickers
    loaded_df = transfers.load_files(
        inventory.read_files(spark, str(folder)), f"{tmp_path}/loaded"
    )
    expected = (
        sql.result("current_bars")
        .drop_columns("fetched_at")
        .rename_columns(loaded_df.columns)
    )
    assert set(collect_sorted_tuples(loaded_df)) == {
        row for row in collect_sorted_tuples(expected) if row[0] not in invalid_tickers
    }
    rejects = spark.read.parquet(f"{tmp_path}/loaded/outcome=rejects").select(
        *ticker_files.REJECT_COLUMNS
    )
    assert collect_sorted_tuples(rejects) == [("notes.txt", 0, "not_csv", None)]


def test_export_clears_stale_bars_and_preserves_edited_and_unmanaged_files(
    spark, tmp_path
):
    def export_tickers(*tickers: str) -> None:
        downloads = make_dataframe(
            spark,
            "daily_bars",
            [row for ticker in tickers for row in make_daily_rows(ticker, [1.0])],
        )
        transfers.export_files(downloads, str(folder), f"{tmp_path}/skipped")

    folder = tmp_path / "files"
    export_tickers("KEPT", "DROPPED", "EDITED")
    for name in ("EDITED.csv", "FOREIGN.csv"):
        (folder / name).write_text(make_ticker_csv([2.0]))
    export_tickers("KEPT")
    bars = ticker_files.parse_bars(inventory.read_files(spark, str(folder)))
    assert collect_sorted_tuples(bars.select("ticker", "close")) == [
        ("EDITED", 2),
        ("FOREIGN", 2),
        ("KEPT", 1),
    ]


def test_export_shuffles_unskewed_rows_once_and_never_shuffles_file_content(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    materialize = transfers.materialize
    monkeypatch.setattr(
        transfers,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    rows = (
        make_daily_rows("A", [1.0, 2.0, 3.0])
        + make_daily_rows("A", [4.0], delay_days=9)
        + make_daily_rows("BUSY", [5.0]) * 1000
    )
    pq.write_table(
        make_arrow_table("daily_bars", rows),
        tables.table_path(str(tmp_path), "daily_bars"),
    )
    downloads = tables.read_table(spark, str(tmp_path), "daily_bars")
    transfers.export_files(downloads, f"{tmp_path}/files", f"{tmp_path}/skipped")
    (files,) = (df for df in materialized_dfs if "content" in df.columns)
    # A's four versions are shuffled once. BUSY is deduplicated to one row before the first of its two shuffles.
    assert count_shuffled_rows(files, "ticker", "adj_close") == [4 + 2, 4 + 1]


@pytest.mark.parametrize(
    "broadcast_limit", [0, 1 << 20], ids=["many crowded tickers", "few"]
)
def test_partitioned_current_bars_match_unpartitioned_with_duplicates_and_null_keys(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(distribution, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    versions = make_daily_rows("A", [1.0, 2.0, math.inf]) + make_daily_rows(
        "A", [None, 4.0], delay_days=9
    )
    versions += [row | {"fetched_at": None} for row in make_daily_rows("A", [5.0] * 4)]
    versions += [row | {"date": None} for row in make_daily_rows("A", [6.0, 7.0])]
    copies_by_ticker = {"A": 1, "": 2, "BUSY": 400, None: 400}
    rows = [
        row | {"ticker": ticker}
        for ticker, num_copies in copies_by_ticker.items()
        for row in versions * num_copies
    ]
    downloads = make_dataframe(spark, "daily_bars", rows)
    skewed_tickers = find_skewed_tickers(count_versions(downloads))
    assert collect_sorted_tuples(skewed_tickers) == [("BUSY",), (None,)]
    assert collect_sorted_tuples(
        get_current_bars_partitioned(downloads, skewed_tickers)
    ) == collect_sorted_tuples(current_bars(downloads))


@pytest.mark.parametrize(
    "tickers", [[], [None, "", ""]], ids=["no rows", "no usable ticker"]
)
def test_export_without_valid_bars_writes_no_files(spark, tmp_path, tickers):
    downloads = make_dataframe(
        spark,
        "daily_bars",
        [row for ticker in tickers for row in make_daily_rows(ticker, [1.0])],
    )
    transfers.export_files(downloads, f"{tmp_path}/files", f"{tmp_path}/skipped")
    assert ticker_files.describe_files(
        inventory.list_files(spark, f"{tmp_path}/files")
    ).isEmpty()
    skipped_df = reports.read_report(
        spark, f"{tmp_path}/skipped", downloads.select("ticker").schema
    )
    assert collect_sorted_tuples(skipped_df) == ([("",)] if tickers else [])


def test_describe_files_does_not_shuffle_content_or_lines(spark, tmp_path):
    contents = {
        "A.csv": make_ticker_csv([1.0, None, 3.0]),
        "EMPTY.csv": "",
        "HEADED.csv": HEADER,
        "notes.txt": "a\nb",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    folder_stats = ticker_files.describe_files(
        inventory.list_files(spark, str(tmp_path))
    )
    assert count_shuffled_rows(folder_stats, "content", "line_no") == [0, 0]
    table_stats = ticker_files.describe_files(
        make_dataframe(spark, "ticker_files", list(contents.items()))
    )
    assert (
        collect_sorted_tuples(folder_stats)
        == collect_sorted_tuples(table_stats)
        == [("A.csv", 3, date(2014, 11, 1), date(2014, 11, 3), 3.0, 1)]
    )


def test_partially_overwritten_report_is_rejected_until_rewritten(spark, tmp_path):
    report_df = spark.range(9, numPartitions=3)
    reports.write_report(report_df.limit(1), str(tmp_path))
    # A directory at the second part file's path makes the job fail after it has moved the first part file.
    (tmp_path / "part-000001.csv").mkdir()
    with pytest.raises(OSError):
        reports.write_report(report_df, str(tmp_path))
    with pytest.raises(InputError, match="half replaced"):
        reports.read_report(spark, str(tmp_path), report_df.schema)
    (tmp_path / "part-000001.csv").rmdir()
    reports.write_report(report_df, str(tmp_path))
    assert reports.read_report(spark, str(tmp_path), report_df.schema).count() == 9


def test_write_parquet_overwrites_all_existing_partitions(spark, tmp_path):
    write_parquet(
        spark.range(9, numPartitions=3).selectExpr("id", "id % 2 AS odd"),
        str(tmp_path),
        ["odd"],
    )
    assert collect_sorted_tuples(
        write_parquet(spark.sql("SELECT 4L AS id, 0L AS odd"), str(tmp_path), ["odd"])
    ) == [(4, 0)]


def test_report_overwrite_round_trips_in_row_order(spark, tmp_path, many_partitions):
    path = str(tmp_path / "report")
    rows = [
        (n, name, [[n, 1]], 0.1 * n) for n, name in enumerate([*EDGE_CASE_TICKERS, ""])
    ] + [(99, None, None, None)]
    report_df = make_dataframe(
        spark,
        "n INT, ticker STRING, confusion_matrix ARRAY<ARRAY<LONG>>, f1 DOUBLE",
        rows,
    )
    reports.write_report(report_df.limit(1), path)
    reports.write_report(report_df.orderBy("n"), path)

    contents = (
        part.read_text(encoding="utf-8") for part in sorted(Path(path).glob("part-*"))
    )
    parts = [list(csv.reader(text.splitlines())) for text in contents]
    assert len(parts) > 1
    assert parts[0][:2] == [
        ["n", "ticker", "Confusion_Matrix", "F1"],
        ["0", 'A,"B', "[[0,1]]", "0.0"],
    ]
    assert parts[-1][-1] == ["99", "", "", ""]
    loaded_df = reports.read_report(spark, path, report_df.schema, with_position=True)
    assert sorted(collect_sorted_tuples(loaded_df)) == [
        (position, *row) for position, row in enumerate(rows, start=1)
    ]


def test_report_overwrite_removes_stale_rows_and_preserves_data_on_failure(
    spark, tmp_path
):
    reports.write_report(spark.range(9, numPartitions=3), str(tmp_path))
    reports.write_report(spark.range(1, numPartitions=1), str(tmp_path))
    with pytest.raises(PySparkException, match="lost"):
        reports.write_report(
            spark.range(9).where("assert_true(id < 8, 'lost') IS NULL"), str(tmp_path)
        )
    assert collect_sorted_tuples(
        reports.read_report(spark, str(tmp_path), spark.range(1).schema)
    ) == [(0,)]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_report_does_not_overwrite_non_report_paths(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="not a report"):
        reports.write_report(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("rewrite_below", [0, 1 << 20], ids=["large", "small"])
class TestKeyedTable:
    SCHEMA = "id STRING, version INT, x DOUBLE"

    def test_upsert_keeps_highest_version_regardless_of_arrival_order(
        self, spark, tmp_path, rewrite_below
    ):
        table = KeyedTable(
            spark, str(tmp_path), self.SCHEMA, ("id",), "version", rewrite_below
        )
        assert collect_sorted_tuples(table.read()) == []
        for batch in (
            [("a", 2, 1.0), ("b", 1, 1.0)] * 2,
            [("a", 1, 9.0), ("b", 3, None)],
            [("b", 2, 5.0)],
        ):
            table.upsert(make_dataframe(spark, self.SCHEMA, batch))
        assert collect_sorted_tuples(table.read()) == [("a", 2, 1.0), ("b", 3, None)]
        assert collect_sorted_tuples(
            table.read(matching=make_dataframe(spark, "id STRING", [("b",), ("z",)]))
        ) == [("b", 3, None)]

    def test_upsert_replaces_all_rows_for_affected_keys(
        self, spark, tmp_path, rewrite_below
    ):
        table = KeyedTable(
            spark, str(tmp_path), self.SCHEMA, ("id",), rewrite_below=rewrite_below
        )
        initial_rows = [("a", 1, 0.0), ("a", 2, 0.0), ("b", 1, 0.0), ("c", 1, 0.0)]
        table.replace(make_dataframe(spark, self.SCHEMA, initial_rows))
        snapshot = table.read()
        table.upsert(
            make_dataframe(spark, self.SCHEMA, [("a", 0, 1.0)]),
            removing=make_dataframe(spark, "id STRING", [("a",), ("b",)]),
        )
        assert collect_sorted_tuples(table.read()) == [("a", 0, 1.0), ("c", 1, 0.0)]
        assert collect_sorted_tuples(snapshot) == initial_rows
        assert len(table.superseded()) == (1 if rewrite_below else 0)


@pytest.mark.parametrize(
    "few_new_keys", [True, False], ids=["few new keys", "many new keys"]
)
def test_segments_are_scanned_once_unless_broadcast_join_avoids_shuffle(
    spark, tmp_path, setting, few_new_keys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "10MB" if few_new_keys else -1)
    schema = "id STRING, version INT, x DOUBLE"
    table = KeyedTable(
        spark, str(tmp_path), schema, ("id",), "version", rewrite_below=0
    )
    table.upsert(
        make_dataframe(
            spark,
            schema,
            [
                ("a", 2, 1.0),
                ("b", 1, 1.0),
                ("", 1, 1.0),
                (None, 1, 1.0),
                ("c", None, 1.0),
            ],
        )
    )
    table.upsert(
        make_dataframe(
            spark,
            schema,
            [("a", 1, 9.0), ("b", 3, None), (None, 2, 2.0), ("d", 1, 4.0)] * 2,
        )
    )
    df = table.read()
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan if few_new_keys else plan.count("FileScan") == 2
    latest_rows = [("", 1, 1.0), ("a", 2, 1.0), ("b", 3, None), ("d", 1, 4.0)]
    assert collect_sorted_tuples(df) == [*latest_rows, (None, 1, 1.0), (None, 2, 2.0)]
    assert collect_sorted_tuples(
        table.read(
            matching=make_dataframe(spark, "id STRING", [("b",), ("b",), (None,)])
        )
    ) == [("b", 3, None)]
    assert (
        collect_sorted_tuples(
            table.read(matching=make_dataframe(spark, "id STRING", []))
        )
        == []
    )


def test_lookup_keys_are_evaluated_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id LONG", ("id",), buckets=4)
    call_count = spark.sparkContext.accumulator(0)
    table.upsert(spark.range(100))
    counting_udf = udf(lambda key: call_count.add(1) or key, "LONG")
    assert collect_sorted_tuples(
        table.read(matching=spark.range(3).select(counting_udf("id").alias("id")))
    ) == [(0,), (1,), (2,)]
    assert call_count.value == 3


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id LONG", ("id",))
    table.upsert(spark.range(1))
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(spark.range(1, 9).where("assert_true(id < 8, 'lost') IS NULL"))
    writer = spark.range(5, 6).selectExpr("id", "false AS _removed").write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        f"{tmp_path}/writes-1-to-2-ab"
    )
    assert collect_sorted_tuples(table.read()) == [(0,)]
    table.upsert(spark.range(1, 2))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_small_upserts_do_not_rewrite_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id LONG", ("id",), rewrite_below=0)
    table.upsert(spark.range(100_000))
    (base_segment,) = tmp_path.iterdir()
    for key in range(-4, 1):
        table.upsert(spark.range(key, key + 1, numPartitions=1))
    assert table.superseded()
    assert str(base_segment) not in table.superseded()
    assert table.read().count() == 100_004


@pytest.mark.parametrize("rewrite_below", [0, 1 << 20], ids=["large", "small"])
def test_writer_deletes_only_its_own_superseded_segments(
    spark, tmp_path, rewrite_below
):
    KeyedTable(spark, str(tmp_path), "id LONG", ("id",)).upsert(spark.range(1))
    (previous_run_segment,) = tmp_path.iterdir()
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id LONG",
        ("id",),
        rewrite_below=rewrite_below,
        grace_writes=2,
    )
    for key in range(1, 21):
        table.upsert(spark.range(key, key + 1, numPartitions=1))
        assert len(list(tmp_path.iterdir())) <= 9
    assert previous_run_segment.exists() and table.read().count() == 21


def test_single_key_lookup_prunes_other_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id LONG", ("id",), buckets=8)
    table.upsert(spark.range(100))
    lookup_keys = spark.range(42, 43)
    assert collect_sorted_tuples(
        KeyedTable(spark, str(tmp_path), "id LONG", ("id",), buckets=5).read(
            lookup_keys
        )
    ) == [(42,)]
    other_bucket_files = [
        part
        for part in tmp_path.rglob("*.parquet")
        if 42 not in pq.ParquetFile(part).read()["id"].to_pylist()
    ]
    for part in other_bucket_files:
        part.write_text("corrupt on purpose")
    assert len(other_bucket_files) == 7
    assert (
        collect_sorted_tuples(table.read(matching=lookup_keys))
        == collect_sorted_tuples(table.read_around(lookup_keys))
        == [(42,)]
    )


def test_numbers_are_validated_once_and_parse_identically_in_numeric_and_mixed_lines(
    spark,
):
    expected_by_text = {
        "7": 7.0,
        "007.50": 7.5,
        "3.": 3.0,
        ".5": 0.5,
        "-2e1": -20.0,
        "1" + "0" * 305: 1e305,
    }
    expected_by_text |= dict.fromkeys(
        ["9" * 400, "1e999", "-1e999", "1d", "1.2.3", " 1", "NaN", ""]
    )
    cases = [(text, volume) for text in expected_by_text for volume in ("1", "N/A")]
    days = ("2015-01-02", "2015-02-30", "0000-01-01")
    csv_bodies = [
        "".join(f"\n{day},1,1,1,{text},{volume}" for day in days)
        for text, volume in cases
    ]
    files = make_dataframe(
        spark,
        "ticker_files",
        [(f"{n}.csv", ticker_files.HEADER + text) for n, text in enumerate(csv_bodies)],
    )
    closes = ticker_files.parse_bars(files).select("ticker", "date", "close")
    expected = [
        (str(n), date(2015, 1, 2), expected_by_text[text])
        for n, (text, _) in enumerate(cases)
    ]
    assert collect_sorted_tuples(closes) == sorted(expected, key=repr)
    assert closes._jdf.queryExecution().sparkPlan().toString().count("[eE]") == 1


def test_parse_partition_count_scales_with_folder_size(spark, tmp_path):
    (tmp_path / "A.csv").write_text(make_ticker_csv([1.0, 2.0]))
    file_names = make_dataframe(spark, "file_name STRING", [("A.csv",)])
    cores = spark.sparkContext.defaultParallelism
    for tasks_per_core in (2, 5):
        bars = ticker_files.parse_wide_bars(
            folders.build_file_references(
                file_names, str(tmp_path), tasks_per_core * cores * (16 << 20)
            )
        )
        assert (
            bars.rdd.getNumPartitions() == tasks_per_core * cores and bars.count() == 2
        )


def test_parse_partition_count_scales_with_file_table_size(
    spark, tmp_path, setting, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    setting("spark.sql.shuffle.partitions", 3 * cores)
    make_dataframe(
        spark, "ticker_files", [("A.csv", make_ticker_csv([1.0, 2.0]))]
    ).write.parquet(f"{tmp_path}/files")
    files = spark.read.parquet(f"{tmp_path}/files")
    assert ticker_files.parse_bars(files).rdd.getNumPartitions() == 1
    monkeypatch.setattr(folders, "_PARSED_BYTES_PER_TASK", 1)
    bars = ticker_files.parse_bars(files)
    assert bars.rdd.getNumPartitions() == 3 * cores and bars.count() == 2
