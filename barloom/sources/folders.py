"""Read and write folders of text files as DataFrames of ``file_name`` and ``content``.

Spark's built-in file source skips empty files and names starting with a dot or an underscore, cannot open
names containing a colon, and offers no control over output file names. File names are data here, so tasks
read and write through PyArrow file systems instead.

Jobs accept either loaded files or file references. They filter by name before loading content, so excluded
files are never read. :mod:`barloom.sources.inventory` provides the file listing.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from barloom.errors import InputError
from barloom.operators.distribution import (
    estimate_size_bytes,
    get_shuffle_partitions,
    repartition_for_compute,
)

STAGING_PREFIX = "_drafts-"
# By default, a file stream ignores files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "3650000d"

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)
_BYTES_PER_TASK = 32 << 20
# Parsed rows, including features and sorting, need tens of times more memory than the raw text.
_PARSED_BYTES_PER_TASK = 16 << 20
# Approximate ratio of raw CSV size to archive table size.
_ESTIMATED_COMPRESSION_RATIO = 3
_PYARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Folder:
    """A serializable reference to a folder on any file system, for use in tasks."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Resolve ``path``, which may omit the URI scheme, using Spark's Hadoop configuration."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        qualified = hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        ).makeQualified(hadoop_path)
        scheme, rest = qualified.toUri().toASCIIString().split(":", 1)
        return cls(f"{_PYARROW_SCHEMES.get(scheme, scheme)}:{rest}")

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and the folder's path within it."""
        return fs.FileSystem.from_uri(self.uri)

    def exists(self, *path_parts: str) -> bool:
        """Return whether the folder, or the subpath given by ``path_parts``, exists."""
        filesystem, path = self.open()
        return (
            filesystem.get_file_info("/".join([path, *path_parts])).type
            != fs.FileType.NotFound
        )

    def entries(self, *path_parts: str, recursive: bool = False) -> list[fs.FileInfo]:
        """List the entries in the folder, or in the subpath given by ``path_parts``."""
        filesystem, path = self.open()
        selector = fs.FileSelector(
            "/".join([path, *path_parts]), allow_not_found=True, recursive=recursive
        )
        return filesystem.get_file_info(selector)

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Create a staging subfolder hidden from Spark's readers, yield its name and delete it on exit."""
        (filesystem, path), name = self.open(), f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        filesystem.create_dir(f"{path}/{name}")
        try:
            yield name
        finally:
            filesystem.delete_dir(f"{path}/{name}")


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise an :class:`InputError` unless ``path`` exists."""
    if not Folder.at(spark, path).exists():
        raise InputError(f"The folder {path} does not exist.")


def build_file_references(
    names_df: DataFrame, path: str, total_bytes: int
) -> DataFrame:
    """Build file references with ``file_name``, NULL ``content`` and a location in ``folder`` and ``stored_as``.

    ``total_bytes`` is stored as column metadata so :func:`load_and_partition_files` can choose a partition count.
    """
    folder = lit(Folder.at(names_df.sparkSession, path).uri).alias(
        "folder", metadata={"bytes": total_bytes}
    )
    content = lit(None).cast("string").alias("content")
    return names_df.select(
        "file_name", content, folder, col("file_name").alias("stored_as")
    )


def load_and_partition_files(files: DataFrame, key: str | None) -> DataFrame:
    """Load file ``content`` if needed and repartition by ``key``. If ``key`` is None, skip the shuffle after loading.

    Spark does not preserve partitioning across a Python UDF, so the text is repartitioned after it is read.
    Otherwise the larger parsed rows would be shuffled instead.

    The partition count scales with the text size, rounded up to a multiple of the core count. By default,
    Spark would size partitions by the compressed text rather than the parsed rows.
    """
    if key is None:
        return with_content(files) if "folder" in files.columns else files
    spark = files.sparkSession
    if "folder" in files.columns:
        loaded = with_content(files)
        num_tasks = _get_folder_bytes(files) / _PARSED_BYTES_PER_TASK
    else:
        # Cap the task count because Spark's estimate is effectively unbounded when the size is unknown.
        text_bytes = _ESTIMATED_COMPRESSION_RATIO * estimate_size_bytes(files)
        loaded = files
        num_tasks = min(
            text_bytes // _PARSED_BYTES_PER_TASK, get_shuffle_partitions(spark)
        )
    cores = spark.sparkContext.defaultParallelism
    return (
        loaded.repartition(cores * math.ceil(num_tasks / cores), key)
        if num_tasks > cores
        else repartition_for_compute(loaded, key)
    )


def _get_folder_bytes(files: DataFrame) -> int:
    return files.schema["folder"].metadata.get("bytes", 0)


def with_content(files: DataFrame) -> DataFrame:
    """Load the content of file references, scaling the task count with their total size."""

    def read_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        open_folder = cache(lambda uri: Folder(uri).open())

        def read_text(uri: str, name: str) -> str:
            filesystem, root = open_folder(uri)
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                return stream.read().decode(errors="replace")

        for uris, names in batches:
            for uri, name in zip(uris.to_pylist(), names.to_pylist()):
                yield pa.array([uri and read_text(uri, name)], pa.string())

    total_bytes = _get_folder_bytes(files)
    cores = files.sparkSession.sparkContext.defaultParallelism
    content = coalesce(
        "content", arrow_udf(read_batches, "STRING")("folder", "stored_as")
    )
    repartitioned = files.repartition(
        max(cores, total_bytes // _BYTES_PER_TASK), "file_name"
    )
    return repartitioned.withColumn("content", content).drop("folder", "stored_as")


def stream_file_names(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Stream ``file_name`` and ``length`` for files of any age, except those matching :func:`is_ignored_by_spark`."""
    require_folder(spark, path)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    rate_limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    files = reader.options(**rate_limit_options, maxFileAge=UNLIMITED_FILE_AGE).load(
        path
    )
    readable_files = files.where("NOT contains(_metadata.file_name, ':')")
    return readable_files.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "length"
    )


def is_ignored_by_spark(name: str) -> bool:
    """Return whether Spark's file source skips or cannot read a file with this name."""
    if name.startswith("_"):
        return "=" not in name or ":" in name
    return name.startswith(".") or name.endswith("._COPYING_") or ":" in name


def write_files(files: DataFrame, path: str) -> None:
    """Write each row's ``content`` to a file named exactly ``file_name``, overwriting any existing file.

    Each file is written to a staging folder and then moved into place, so a failed or retried task never
    leaves a partial file in the output.
    """
    folder = Folder.at(files.sparkSession, path)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = folder.open()
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name:
                    raise ValueError(f"The file name {name!r} would leave the folder.")
                staged_path = f"{root}/{staging_dir}/{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    staged_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(staged_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    with folder.drafts() as staging_dir:
        written = files.select("file_name", "content").mapInArrow(
            write_batches, "file_name STRING"
        )
        written.write.format("noop").mode("append").save()
