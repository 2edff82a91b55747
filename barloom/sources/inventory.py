"""Build an inventory table of the files in a folder.

A full listing may not fit in one process's memory, so it is paginated and each page is written to the shared
work folder before the next is fetched. Jobs scan that table, filter names with joins and read only matching
files. The table is also a snapshot: a retried task sees the same files even if more have arrived since.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from barloom.sources.folders import (
    Folder,
    require_folder,
    build_file_references,
    with_content,
)
from barloom.workspace import new_work_folder

LISTING_PAGE_SIZE = 50_000

NameFilter = Callable[[str], bool]


@dataclass(frozen=True)
class FileInventory:
    """A persisted listing (``names``, with ``file_name`` and ``length`` columns), its file count and total size."""

    names: DataFrame
    files: int
    total_bytes: int


def build_inventory(
    spark: SparkSession,
    path: str,
    name_filter: NameFilter = bool,
    page_files: int = LISTING_PAGE_SIZE,
) -> FileInventory:
    """List a folder's files that match ``name_filter``, buffering ``page_files`` entries at a time.

    Empty files and names with special characters are included. Subfolders and non-UTF-8 names are skipped.
    """
    require_folder(spark, path)
    table_path = new_work_folder(spark, "inventory")
    filesystem, root = Folder.at(spark, table_path).open()
    file_count = total_bytes = 0
    for page_number, page in enumerate(
        batched(_iter_files(spark, path, name_filter), page_files)
    ):
        names, lengths = zip(*page)
        filesystem.create_dir(root)
        page_table = pa.table({"file_name": names, "length": lengths})
        pq.write_table(
            page_table, f"{root}/page-{page_number:08d}.parquet", filesystem=filesystem
        )
        file_count = file_count + len(page)
        total_bytes = total_bytes + sum(lengths)
    names_df = spark.read.schema("file_name STRING, length LONG").parquet(
        *([table_path] if file_count else [])
    )
    return FileInventory(names_df, file_count, total_bytes)


def compute_listing_digest(
    spark: SparkSession, path: str, name_filter: NameFilter = bool
) -> int:
    """Hash the names and sizes of matching files for change detection. Return 0 if none match; nothing is persisted."""
    entries = (
        f"{name}/{length}".encode()
        for name, length in _iter_files(spark, path, name_filter)
    )
    return sum(int.from_bytes(hashlib.sha256(entry).digest()) for entry in entries)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a reference to every file in a folder without loading content. The folder is listed once."""
    inventory = build_inventory(spark, path)
    return build_file_references(inventory.names, path, inventory.total_bytes)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the name and content of every file in a folder."""
    return with_content(list_files(spark, path))


def iter_local_files(
    directory: str, name_filter: NameFilter
) -> Iterator[tuple[str, int]]:
    """Yield file names and sizes from a local directory, calling ``stat`` only on matching files."""
    with os.scandir(directory) as entries:
        for entry in entries:
            if (
                name_filter(entry.name)
                and _is_valid_utf8(entry.name)
                and entry.is_file()
            ):
                try:
                    yield entry.name, entry.stat().st_size
                except FileNotFoundError:
                    continue


def iter_remote_files(
    spark: SparkSession, path: str, name_filter: NameFilter
) -> Iterator[tuple[str, int]]:
    """Yield file names and sizes from Hadoop's paginated iterator. PyArrow would fetch the whole listing at once."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    statuses = hadoop_path.getFileSystem(
        spark._jsc.hadoopConfiguration()
    ).listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if name_filter(name := status.getPath().getName()) and status.isFile():
            yield name, status.getLen()


def _iter_files(
    spark: SparkSession, path: str, name_filter: NameFilter
) -> Iterator[tuple[str, int]]:
    filesystem, root = Folder.at(spark, path).open()
    if isinstance(filesystem, fs.LocalFileSystem):
        return iter_local_files(root, name_filter)
    return iter_remote_files(spark, path, name_filter)


def _is_valid_utf8(name: str) -> bool:
    """Return whether a file name is valid UTF-8. Python decodes invalid bytes as surrogate code points."""
    return name.isascii() or not any(
        "\ud800" <= character <= "\udfff" for character in name
    )
