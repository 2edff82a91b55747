"""Import and export bars between tables and folders of per-ticker CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barloom.functions.sql import with_columns
from barloom.operators.crowding import count_versions, find_skewed_tickers
from barloom.plans.bars import ADJUSTED_MEASURES, get_current_bars_partitioned
from barloom.sources.folders import load_and_partition_files, write_files
from barloom.sources.inventory import list_files
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.outputs import write_parquet
from barloom.sources.reports import write_report
from barloom.sources.ticker_files import (
    BAR_COLUMNS,
    HEADER,
    MEASURES,
    VALID_TICKER_CONDITION,
    format_files,
    parse_files,
    parse_rejects,
)
from barloom.workspace import materialize

# Subfolder that holds the manifest of exported files.
EXPORT_MANIFEST = "_exported"


def load_files(files: DataFrame, path: str) -> DataFrame:
    """Parse the files once, overwrite ``path`` with the result, and return the bars.

    Typed bars are written to ``outcome=bars`` and rejected records to ``outcome=rejects`` in a single commit.
    """
    outcome_exprs = {
        "outcome": "IF(reason IS NULL, 'bars', 'rejects')",
        "line": "IF(reason IS NULL, NULL, line)",
    }
    parsed = with_columns(parse_files(files), outcome_exprs)
    return (
        write_parquet(parsed, path, ["outcome"])
        .where("outcome = 'bars'")
        .select(*BAR_COLUMNS)
    )


def quarantine_rejects(files: DataFrame, path: str) -> DataFrame:
    """Write only the rejected files and lines, with their rejection reasons, to a table and return it."""
    return write_parquet(parse_rejects(files), path)


def export_files(downloads: DataFrame, folder: str, skipped_report_path: str) -> None:
    """Write the current bars as one file per ticker, and report tickers that cannot be used as file names.

    Stale data is cleared: if a previously exported ticker is missing from this export, its file is
    overwritten with just the header. Files not written by an export, or modified since, are left untouched.
    """
    spark = downloads.sparkSession
    counts = count_versions(downloads)
    bars = get_current_bars_partitioned(
        downloads.where(VALID_TICKER_CONDITION),
        find_skewed_tickers(counts.where(VALID_TICKER_CONDITION)),
    )
    files = materialize(
        format_files(bars.withColumnsRenamed(dict(zip(ADJUSTED_MEASURES, MEASURES))))
    )
    manifest = KeyedTable(
        spark,
        f"{folder}/{EXPORT_MANIFEST}",
        "file_name STRING, digest STRING",
        ("file_name", "digest"),
    )
    stale_entries = materialize(
        manifest.read().join(files.select("file_name"), "file_name", "left_anti")
    )
    # Update the manifest before writing, so the next export can track these files even if this one fails.
    manifest.upsert(_compute_checksums(files))
    write_files(files, folder)
    if not stale_entries.isEmpty():
        existing_files = load_and_partition_files(
            list_files(spark, folder).join(stale_entries, "file_name", "left_semi"),
            "file_name",
        )
        stale_files = materialize(
            _compute_checksums(existing_files).intersect(stale_entries)
        )
        write_files(stale_files.withColumn("content", lit(f"{HEADER}\n")), folder)
    manifest.replace(_compute_checksums(files))
    write_report(
        counts.select("ticker").where(f"NOT ({VALID_TICKER_CONDITION})").distinct(),
        skipped_report_path,
    )


def _compute_checksums(files: DataFrame) -> DataFrame:
    return files.selectExpr("file_name", "sha2(content, 256) AS digest")
