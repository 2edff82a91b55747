"""Parse and format per-ticker CSV files of daily bars, named ``<ticker>.csv``.

Each file has its own header. The first field is the date, regardless of its name. The five measures
must each appear once, in any order, and extra columns are allowed. Lines end in LF or CRLF, every comma
is a delimiter, and fields are not trimmed or unquoted. For duplicate dates, the last line is kept.

Spark's CSV reader applies one column order to all files and does not expose line numbers, so the text is
parsed with SQL string functions. Files are represented as DataFrames of ``file_name`` and ``content``.
"""

from pyspark.sql import DataFrame

from barloom.functions.numeric import total
from barloom.functions.sql import to_aliased_columns, with_columns, with_columns_once
from barloom.functions.text import (
    ticker_to_file_name,
    parse_date,
    parse_number,
    file_name_to_ticker,
)
from barloom.sources.folders import load_and_partition_files

MEASURES = ("open", "high", "low", "close", "volume")
HEADER = ",".join(["date", *MEASURES])
BAR_COLUMNS = ("ticker", "date", *MEASURES)
REJECT_COLUMNS = ("file_name", "line_no", "reason", "line")
BAR_SCHEMA = "ticker STRING, date DATE, " + ", ".join(
    f"{measure} DOUBLE" for measure in MEASURES
)

# Checks that a ticker is a valid file name on common file systems.
VALID_TICKER_CONDITION = (
    r"octet_length(ticker) BETWEEN 1 AND 200 AND NOT ticker RLIKE r'[/\p{Cc}]'"
)

_LINE_END_PATTERN = r"r'\r?\n'"
# Fast path: a YYYY-MM-DD field, then unsigned decimals too short to overflow. Such lines need no per-field validation.
_SIMPLE_LINE_PATTERN = r"r'^(?!0000)\d{4}-\d\d-\d\d(?:,\d{1,300}+(?:\.\d*+)?+)*+\z'"


def filter_data_files(files: DataFrame) -> DataFrame:
    """Filter to files named ``<ticker>.csv`` and add a ``ticker`` column.

    Input that already has the column is returned unchanged, which preserves any partitioning by ticker.
    """
    if "ticker" in files.columns:
        return files
    return with_columns(files, {"ticker": file_name_to_ticker("file_name")}).where(
        "ticker IS NOT NULL"
    )


def parse_files(files: DataFrame, *, by_ticker: bool = True) -> DataFrame:
    """Parse files into one row per non-empty data line, or a single row with ``line_no`` 0 for a rejected file.

    Each row holds either a valid bar or a rejection ``reason``. Only ``reason`` requires a shuffle by
    ticker, so callers that do not use it can pass ``by_ticker=False`` to skip the shuffle.
    """
    # Fall back to the file name as the key, so that files without a ticker do not skew a single partition.
    keyed_df = with_columns(
        files, {"ticker": f"coalesce({file_name_to_ticker('file_name')}, file_name)"}
    )
    return _parse(keyed_df, by_ticker=by_ticker).drop("further")


def parse_bars(files: DataFrame) -> DataFrame:
    """Parse files into one bar per ticker and date. Measures that are not finite numbers become NULL.

    Only the files are shuffled. The resulting bars are already partitioned and sorted for window operators.
    """
    return _parse(filter_data_files(files)).where("reason IS NULL").select(*BAR_COLUMNS)


def parse_wide_bars(files: DataFrame) -> DataFrame:
    """Like :func:`parse_bars`, but add ``further``: the extra columns' numeric values, ordered by column name."""
    return (
        _parse(filter_data_files(files))
        .where("reason IS NULL")
        .select(*BAR_COLUMNS, "further")
    )


def parse_rejects(files: DataFrame) -> DataFrame:
    """Return every file and non-empty line that :func:`parse_bars` rejects, with the ``reason``."""
    return parse_files(files).where("reason IS NOT NULL").select(*REJECT_COLUMNS)


def describe_files(files: DataFrame) -> DataFrame:
    """Summarize each file with data lines: line count, first and last date, last close and missing measure count."""
    agg_exprs = {
        "data_lines": "count(*)",
        "first_date": "min_by(date, line_no)",
        "last_date": "max_by(date, line_no)",
        "last_close": "max_by(close, line_no)",
        "empty_fields": total(f"count_if({measure} IS NULL)" for measure in MEASURES),
    }
    lines_df = parse_files(files, by_ticker=False).where("line_no > 0")
    return (
        lines_df.groupBy("ticker", "file_name")
        .agg(*to_aliased_columns(agg_exprs))
        .drop("ticker")
    )


def format_files(bars: DataFrame) -> DataFrame:
    """Serialize bars into one date-sorted file per ticker, the inverse of :func:`parse_bars`.

    Expects one bar per ticker and date.
    """
    fields_expr = ", ".join(
        f"coalesce(string({name}), '')" for name in ("date", *MEASURES)
    )
    lines_expr = f"sort_array(collect_list(struct(date, concat_ws(',', {fields_expr}) AS line))).line"
    content_expr = rf"concat('{HEADER}\n', array_join({lines_expr}, '\n'), '\n')"
    files_df = bars.groupBy("ticker").agg(
        *to_aliased_columns({"content": content_expr})
    )
    return files_df.selectExpr(
        f"{ticker_to_file_name('ticker')} AS file_name", "content"
    )


def _parse(files: DataFrame, *, by_ticker: bool = True) -> DataFrame:
    def build_number_expr(index_expr: str) -> str:
        field_expr = f"get(fields, {index_expr})"
        return (
            f"IF(plain, try_cast({field_expr} AS DOUBLE), {parse_number(field_expr)})"
        )

    line_exprs = {
        "fields": "split(line, ',')",
        "plain": f"line RLIKE {_SIMPLE_LINE_PATTERN}",
    }
    lines_df = with_columns_once(
        _split_data_lines(
            load_and_partition_files(files, "ticker" if by_ticker else None)
        ),
        line_exprs,
    )
    value_exprs = {
        "complete": "size(fields) = width",
        "date": f"IF(size(fields) = width, IF(plain, try_cast(fields[0] AS DATE), {parse_date('fields[0]')}), NULL)",
        **{measure: build_number_expr(f"{measure}_at") for measure in MEASURES},
        "further": f"transform(further_at, at -> {build_number_expr('at')})",
    }
    reason_expr = """CASE
        WHEN file_fault IS NOT NULL THEN file_fault
        WHEN NOT complete THEN 'field_count'
        WHEN date IS NULL THEN 'bad_date'
        WHEN date = lead(date) OVER (PARTITION BY ticker ORDER BY date, line_no) THEN 'superseded'
    END"""
    validated_df = with_columns(
        with_columns(lines_df, value_exprs), {"reason": reason_expr}
    )
    return validated_df.select(*BAR_COLUMNS, "further", *REJECT_COLUMNS)


def _split_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into the unparsed rows of :func:`parse_files`, each with its file's header metadata."""
    # Extract the first line as a substring to avoid running a regex over the whole file.
    first_line_expr = (
        r"substring_index(content, '\n', 1) || IF(contains(content, '\n'), '\n', '')"
    )
    with_header_df = with_columns_once(
        files,
        {"header": f"split(split({first_line_expr}, {_LINE_END_PATTERN})[0], ',')"},
    )
    names_expr = "slice(header, 2, size(header))"
    valid_header_expr = " AND ".join(
        f"size(array_remove({names_expr}, '{measure}')) = size(header) - 2"
        for measure in MEASURES
    )
    positions_expr = (
        f"transform({names_expr}, (name, index) -> struct(name, index + 1 AS at))"
    )
    layout_exprs = {
        "file_fault": f"CASE WHEN ticker = file_name THEN 'not_csv' WHEN NOT ({valid_header_expr}) THEN 'bad_header' END",
        "width": "size(header)",
        **{
            f"{measure}_at": f"int(array_position({names_expr}, '{measure}'))"
            for measure in MEASURES
        },
        "further_at": f"sort_array(filter({positions_expr}, column -> column.name NOT IN {MEASURES})).at",
    }
    explode_expr = f"posexplode_outer(IF(file_fault IS NULL, split(content, {_LINE_END_PATTERN}), NULL)) AS (place, line)"
    return (
        with_columns_once(with_header_df, layout_exprs)
        .selectExpr("ticker", "file_name", *layout_exprs, explode_expr)
        .where("place IS NULL OR (place > 0 AND line != '')")
        .selectExpr("*", "coalesce(place + 1, 0) AS line_no")
    )
