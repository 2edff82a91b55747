"""Safely overwrite output folders when a job is rerun.

New part files are staged and moved into place only once all are written, so a failure during computation
leaves the previous output intact. A status file lets readers detect a job that stopped during the move.
Nothing is deleted: a folder with unrelated files is rejected, and stale part files are replaced with empty ones.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.errors import InputError
from barloom.sources.folders import STAGING_PREFIX, Folder, require_folder

STATUS_FILE = "_STATUS"

_COMPLETE = b"complete\n"
_BEING_REPLACED = b"being replaced\n"


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    replace_output(df, path, "table", "parquet", {}, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_output(
    df: DataFrame,
    path: str,
    output_kind: str,
    file_format: str,
    options: Mapping,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with part files whose names sort in row order. ``output_kind`` is used in error messages."""
    folder = Folder.at(df.sparkSession, path)
    filesystem, root = folder.open()
    existing_parts = _list_existing_parts(folder, output_kind, file_format)

    def stage_parts(
        source_df: DataFrame, name: str, *partition_cols: str
    ) -> dict[str, str]:
        source_df.write.options(**options).save(
            f"{path}/{staging_dir}/{name}",
            file_format,
            partitionBy=list(partition_cols) or None,
        )
        return _map_final_part_names(folder, f"{staging_dir}/{name}", file_format)

    with folder.drafts() as staging_dir:
        staged_parts = stage_parts(df, "parts", *partition_by)
        stale_parts = existing_parts - staged_parts.keys()
        empty_parts = (
            stage_parts(df.drop(*partition_by).limit(0), "empty") if stale_parts else {}
        )
        _set_status(folder, _BEING_REPLACED)
        for name, staged_path in staged_parts.items():
            filesystem.create_dir(f"{root}/{name}".rpartition("/")[0])
            filesystem.move(staged_path, f"{root}/{name}")
        for name in stale_parts:
            filesystem.copy_file(min(empty_parts.values()), f"{root}/{name}")
        _set_status(folder, _COMPLETE)


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise an :class:`InputError` if an output is missing or may contain a mix of old and new part files."""
    require_folder(spark, path)
    folder = Folder.at(spark, path)
    if folder.exists(STATUS_FILE):
        filesystem, root = folder.open()
        with filesystem.open_input_stream(f"{root}/{STATUS_FILE}") as stream:
            if stream.read() != _COMPLETE:
                raise InputError(
                    f"{path} is only half replaced. Run the job that writes it again."
                )


def _set_status(folder: Folder, status: bytes) -> None:
    filesystem, root = folder.open()
    with filesystem.open_output_stream(f"{root}/{STATUS_FILE}") as stream:
        stream.write(status)


def _list_files_recursive(folder: Folder, *path_parts: str) -> dict[str, str]:
    """List files recursively, mapping each relative path to its full path."""
    base_path = "/".join([folder.open()[1], *path_parts])
    entries = folder.entries(*path_parts, recursive=True)
    return {
        entry.path[len(base_path) + 1 :]: entry.path
        for entry in entries
        if entry.is_file
    }


def _list_existing_parts(
    folder: Folder, output_kind: str, file_format: str
) -> set[str]:
    conflict_error = FileExistsError(f"{folder.uri} exists and is not a {output_kind}.")
    try:
        names = {
            name
            for name in _list_files_recursive(folder)
            if name != STATUS_FILE and not name.startswith(STAGING_PREFIX)
        }
    except NotADirectoryError as error:
        raise conflict_error from error
    if not all(
        re.fullmatch(rf"([^/]+=[^/]*/)*part-\d{{6}}\.{file_format}", name)
        for name in names
    ):
        raise conflict_error
    return names


def _map_final_part_names(
    folder: Folder, staging_dir: str, file_format: str
) -> dict[str, str]:
    """Map each part file's final relative name to its staged path."""
    files = _list_files_recursive(folder, staging_dir)
    part_counts = Counter()
    staged_parts = {}
    matches = filter(None, map(re.compile(r"(.*/|)part-(\d+)-[^/]*").fullmatch, files))
    for subfolder, _, name in sorted(
        (match[1], int(match[2]), match[0]) for match in matches
    ):
        staged_parts[f"{subfolder}part-{part_counts[subfolder]:06d}.{file_format}"] = (
            files[name]
        )
        part_counts[subfolder] += 1
    return staged_parts
