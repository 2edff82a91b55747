"""Read the manually maintained watchlist and the exchanges' company listings from CSV files with headers.

A list is a single file or a folder of part files, whose columns may differ between maintainers. Spark would
apply one file's header to all of them, so tasks first validate each header and locate the required column.
All files are then read in a single scan, using an explicit schema sized for the widest file.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from barloom.errors import InputError
from barloom.operators.distribution import skew_aware_join
from barloom.sources.csv_format import READ_OPTIONS
from barloom.workspace import materialize

_PART_PATH_EXPR = "_metadata.file_path AS part"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,\r\n]*+'
# Matches the first record after any byte-order mark and blank lines. Quoted names may contain commas and newlines.
_HEADER_PATTERN = rf"^\uFEFF?[\r\n]*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
# Estimated broadcast size of one layout row, excluding the file path.
_LAYOUT_ROW_BYTES = 64


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist's ``ticker`` column, ignoring other columns. Case and whitespace are preserved."""
    return read_list_column(spark, path, "ticker", "watch list")


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a company listing's ``symbol`` column from any position. Values such as NA are symbols, not NULL."""
    return read_list_column(spark, path, "symbol", "listing")


def read_list_column(
    spark: SparkSession, path: str, column: str, input_name: str
) -> DataFrame:
    """Read ``column`` as strings from all files at ``path``. Header matching ignores case and surrounding whitespace.

    Blank files are skipped. A descriptive :class:`InputError` is raised eagerly if the input is missing,
    no file has a header, or a header does not contain the column exactly once.

    Only one row of header statistics is collected to the driver. If the column's position varies between files,
    it is looked up with a join, so the plan size is independent of the number of files and layouts.
    """
    layouts = _read_header_layouts(spark, path, column, input_name)
    stats = layouts.selectExpr(
        "min(struct(part, mentions)) FILTER (WHERE mentions != 1) AS faulty",
        "min(place) AS first_place",
        "max(place) AS last_place",
        "max(width) AS width",
        f"sum(octet_length(part) + {_LAYOUT_ROW_BYTES}) AS size",
    ).first()
    if stats.faulty:
        reason = "repeats" if stats.faulty.mentions else "lacks"
        raise InputError(
            f"The {input_name} input at {path} {reason} the required column {column} in {stats.faulty.part}."
        )
    if not stats.width:
        raise InputError(
            f"The {input_name} input at {path} lacks a header with the required column {column}."
        )

    # Read all fields as strings so symbols such as 0700 or 1E5 are not parsed as numbers.
    fields = [f"field_{index}" for index in range(stats.width)]
    raw_df = (
        spark.read.schema(", ".join(f"{field} STRING" for field in fields))
        .options(**READ_OPTIONS)
        .csv(path)
    )
    if stats.first_place == stats.last_place:
        return raw_df.select(col(fields[stats.first_place]).alias(column))
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_df = raw_df.selectExpr(
        _PART_PATH_EXPR, "array(*) AS fields", f"pmod(hash(*), {num_salts}) AS share"
    )
    joined_df = skew_aware_join(
        salted_df,
        materialize(layouts.select("part", "place")),
        "part",
        "share",
        stats.size,
    )
    return joined_df.select(get("fields", "place").alias(column))


def _read_header_layouts(
    spark: SparkSession, path: str, column: str, input_name: str
) -> DataFrame:
    """Return each header's file path, field count, number of fields matching ``column`` and first matching index."""
    try:
        files = spark.read.text(path, wholetext=True)
    except AnalysisException as error:
        raise InputError(
            f"The {input_name} input at {path} is missing or unreadable."
        ) from error

    def matches_column(field: Column) -> Column:
        return regexp_replace(field, '^"([^"]*)"', "$1").rlike(
            rf"(?iU)\A\s*\Q{column}\E\s*\z"
        )

    headers = files.select(
        expr(_PART_PATH_EXPR),
        regexp_extract("value", _HEADER_PATTERN, 1).alias("header"),
    ).where("header != ''")
    fields = regexp_extract_all(
        concat(lit(","), "header"), lit(f",({_FIELD_PATTERN})"), 1
    )
    return headers.withColumn("named", transform(fields, matches_column)).selectExpr(
        "part",
        "size(named) AS width",
        "size(array_remove(named, false)) AS mentions",
        "int(array_position(named, true)) - 1 AS place",
    )
