"""Build a small data directory with edge-case rows. All added rows are synthetic, including the malformed text."""

import math
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from barloom.sources.tables import SCHEMAS

MEASURES = ("open", "high", "low", "close", "volume")
HEADER = "date," + ",".join(MEASURES)

# Names that can break CSV quoting, URL decoding, globbing or Spark's file listing. The accents differ in Unicode form.
EDGE_CASE_TICKERS = (
    'A,"B',
    " PAD ",
    "A%20B+",
    "\u00c9",
    "E\u0301",
    "_UNDER",
    ".DOT",
    "X:Y",
    "[G]*",
    "NA",
)


def random_walk(length: int, seed: int) -> list[float]:
    return (
        (50 + np.random.default_rng(seed).normal(size=length).cumsum())
        .round(2)
        .tolist()
    )


def make_daily_rows(
    ticker: str, closes: list, start: date = date(2014, 11, 1), delay_days: int = 0
) -> list[dict]:
    """Build one daily bar per close price, on consecutive calendar days."""
    rows = []
    for i, price in enumerate(closes):
        day = start + timedelta(days=i)
        other_prices = {
            "adj_open": 9.0 + i % 7,
            "adj_high": 12.0 + i % 5,
            "adj_low": 10.0 + i % 4,
        }
        fetched_at = datetime.combine(day + timedelta(days=delay_days), time(22))
        rows.append(
            {
                "ticker": ticker,
                "date": day,
                **other_prices,
                "adj_close": price,
                "adj_volume": 100.0 * (i % 11),
            }
            | {"fetched_at": fetched_at}
        )
    return rows


def make_ticker_csv(closes: list, line_end: str = "\n") -> str:
    """Return the contents of a well-formed ticker CSV file."""
    records = (
        [row["date"], *(row[f"adj_{name}"] for name in MEASURES)]
        for row in make_daily_rows("", closes)
    )
    return (
        line_end.join([HEADER, *(",".join(map(str, record)) for record in records)])
        + line_end
    )


def _make_price_histories() -> dict[str, list]:
    return {
        **{name: random_walk(125, seed) for seed, name in enumerate(EDGE_CASE_TICKERS)},
        **{
            f"BARS{length}": random_walk(length, length)
            for length in (1, 99, 100, 101, 103, 108)
        },
        "FLAT": [7.0] * 110,
        "RISING": [float(price) for price in range(-5, 125)],
        "HALTED": random_walk(110, 20) + [48.0] * 30 + random_walk(20, 21),
        "OUTAGE": [None] * 3
        + random_walk(120, 22)
        + [None] * 1100
        + random_walk(130, 23),
        "SPIKES": random_walk(110, 24)
        + [math.nan, math.inf, 0.0, 0.0, 1e-4, 60.0, -math.inf]
        + random_walk(40, 25),
        "BLANK": [None] * 5,
    }


def _make_daily_bars() -> list[dict]:
    histories = _make_price_histories() | {
        name: random_walk(115, 30) for name in ("", "A/B", "TAB\t", "L" * 201)
    }
    rows = [
        row
        for ticker, closes in histories.items()
        for row in make_daily_rows(ticker, closes)
    ]
    original = make_daily_rows("RESTATED", [1e6, *random_walk(120, 31)])
    withdrawn = make_daily_rows("VANISHING", random_walk(105, 32))
    corrections = make_daily_rows(
        "RESTATED", [50.0, None], delay_days=1600
    ) + make_daily_rows("VANISHING", [None], date(2014, 12, 20), delay_days=1600)
    return rows + original + original + withdrawn + corrections


def _make_ticker_files() -> list[dict]:
    malformed_lines = [
        "close,volume,close,extra,low,high,open",
        "2016-01-04,1,2,x,3,4,5",
        "2016-01-04,+1.,.5e1,x,-3E-1,1e999,5d",
        "2016-01-04,1,2,x,3,4",
        "",
        " ",
        '2016-01-05, 1,0x10,"x,NaN,inf,',
        "2016-02-30,1,2,x,3,4,5",
        "2016-1-6,1,2,x,3,4,5",
        "0000-01-01,1,2,x,3,4,5",
        "2016-01-07 ,1,2,x,3,4,5",
        "close,volume,close,extra,low,high,open",
        "2016-01-08,1,2,x,3,4,5\r",
    ]
    contents = {
        f"{ticker}.csv": make_ticker_csv(closes)
        for ticker, closes in _make_price_histories().items()
        if ticker != "OUTAGE"
    }
    contents |= {
        "DIRTY.csv": "\r\n".join(malformed_lines),
        "EMPTY.csv": "",
        "HEADED.csv": HEADER,
        "TWICE.csv": f"{HEADER},close\n2016-01-04,1,2,3,4,5,6\n",
        "SHOUT.csv": make_ticker_csv([1.0]).upper(),
        "A.csv.csv": "\ufeff" + make_ticker_csv([1.0, 2.0], "\r\n"),
        ".csv": make_ticker_csv([1.0]),
        "FLAT.CSV": make_ticker_csv([1.0]),
    }
    return [
        {
            "file_name": name,
            "modified_at": datetime(1999 + i % 25, 1, 1),
            "content": content,
        }
        for i, (name, content) in enumerate(contents.items())
    ]


def _make_intraday_bars() -> list[dict]:
    histories = {
        "OUTAGE": [None] * 3
        + random_walk(700, 40)
        + [None] * 1300
        + [math.nan]
        + random_walk(200, 41),
        "FLAT": [3.0] * 30,
        "ONE": [1.0],
        "RISING": [float(price) for price in range(40)],
    }
    rows = []
    for ticker, closes in histories.items():
        for i, price in enumerate(closes):
            bar_time = datetime(2019, 1, 1) + timedelta(minutes=17 * i)
            received_at = bar_time + timedelta(days=20 if i % 50 == 7 else 0, seconds=2)
            rows.append(
                {
                    "ticker": ticker,
                    "bar_time": bar_time,
                    "received_at": received_at,
                    **dict.fromkeys(MEASURES, price),
                }
            )
    return rows + rows[::9]


def _make_direction_calls() -> list[dict]:
    outcomes = {
        "ONE": [(1, 1, 0.5)],
        "NEVER": [(0, 0, 0.0), (0, 1, -0.0)],
        "WRONG": [(1, 0, -3.0), (0, 1, 1e300), (1, 0, math.inf)],
        "SILENT": [(None, 1, 0.2), (1, -1, math.nan), (2, None, None)],
        **{
            name: [(1, 1, 0.7), (0, 1, 0.7), (0, 0, 0.1)]
            for name in (*EDGE_CASE_TICKERS, "", "TWO\nLINES")
        },
    }
    timestamp = datetime(2018, 1, 31, 23, 59, 59)
    calls = [
        {
            "model": model,
            "ticker": ticker,
            "actual": actual,
            "predicted": predicted,
            "score": score,
        }
        for model in (" padded, model", "linear_v3")
        for ticker, rows in outcomes.items()
        for actual, predicted, score in rows
    ]
    calls.append(
        {
            "model": "one_class",
            "ticker": "ONE",
            "actual": 1,
            "predicted": 0,
            "score": 0.3,
        }
    )
    rows = [
        {**call, "call_id": -1 - i, "called_at": timestamp, "logged_at": timestamp}
        for i, call in enumerate(calls)
    ]
    return rows + rows[::2]


def write_data_folder(source: Path, target: Path) -> None:
    """Copy the tables in ``source`` to ``target`` and append the edge-case rows."""
    tickers = [
        *_make_price_histories(),
        "DIRTY",
        "EMPTY",
        "A.csv",
        "RESTATED",
        "VANISHING",
        "A/B",
        "flat",
        "",
        None,
    ]
    company = 'Café "Quote", Comma\nand Line \\'
    sectors = ("Finance", "n/a", None, "", "energy")
    listing = [
        {"symbol": ticker, "name": company, "sector": sectors[i % 5]}
        for i, ticker in enumerate(tickers * 2)
    ]
    extra_rows = {
        "daily_bars": _make_daily_bars(),
        "watchlist": [{"ticker": ticker} for ticker in tickers * 2],
        "ticker_files": _make_ticker_files(),
        "nyse_listing": listing[:40],
        "nasd_listing": listing[35:],
        "index_quotes": [
            {"symbol": "SPY", "date": date(2015, 3, 1), "adj_close": math.inf}
        ]
        * 2,
        "rate_quotes": [{"code": "DTB3", "date": date(2015, 3, 7), "value": 50.0}],
        "intraday_bars": _make_intraday_bars(),
        "direction_calls": _make_direction_calls(),
    }
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
        pq.write_table(extended, target / f"{name}.parquet")
