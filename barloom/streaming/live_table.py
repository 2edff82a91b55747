"""Shared utilities for the streaming jobs."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barloom.sources.folders import UNLIMITED_FILE_AGE, require_folder

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class LiveTable:
    """An unstarted streaming query and the table it maintains. ``read`` returns the table's latest state.

    A query captures the session config when it starts, and ``settings`` can temporarily override it at that point.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Callable[[], AbstractContextManager] = nullcontext

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start or resume the stream. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        with self.settings():
            return self.writer.trigger(
                **(trigger_options or {"processingTime": "1 minute"})
            ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, regardless of file age."""
    require_folder(spark, folder)
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": UNLIMITED_FILE_AGE,
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def for_each_batch(
    stream_df: DataFrame, state_dir: str, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Pass each micro-batch of new or updated rows to ``handler``.

    The handler must be idempotent, because a batch may be replayed after a failure.
    """
    return for_each_numbered_batch(
        stream_df, state_dir, lambda batch_df, _: handler(batch_df)
    )


def for_each_numbered_batch(
    stream_df: DataFrame, state_dir: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Like :func:`for_each_batch`, but also pass the batch ID, which is stable across replays."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    return writer.foreachBatch(handler)
