"""Streaming jobs that watch a folder for listed tickers' files. Files must be written atomically and are read once.

A file whose name is not valid on the file system is stored under its :func:`barloom.functions.text.safe_file_name`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from barloom.functions.text import DATA_FILE_ENDING, SUBSTITUTE_ENDING
from barloom.operators.distribution import repartition_for_compute
from barloom.operators.ranking import rank_results
from barloom.operators.series import DAILY
from barloom.plans.studies import (
    RANKED_RECORD_SCHEMA,
    RESULT_SCHEMA,
    to_ranked_records,
    evaluate_universe,
)
from barloom.plans.universe import filter_listed_files, restore_file_names
from barloom.sources.folders import (
    is_ignored_by_spark,
    stream_file_names,
    build_file_references,
)
from barloom.sources.inventory import compute_listing_digest, build_inventory
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.ticker_files import BAR_SCHEMA, parse_bars
from barloom.streaming.live_table import FILES_PER_BATCH, LiveTable, for_each_batch
from barloom.workspace import materialize


def live_file_bars(
    folder: str,
    listings: DataFrame,
    state_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> LiveTable:
    """Ingest the bars of listed tickers as their files arrive, skipping invalid files and lines."""
    bars_table = KeyedTable(
        listings.sparkSession, f"{state_dir}/bars", BAR_SCHEMA, DAILY.keys
    )

    def ingest_files(files: DataFrame) -> None:
        bars_table.upsert(
            parse_bars(
                filter_listed_files(restore_file_names(files, listings), listings)
            )
        )

    return _watch_folder(folder, state_dir, files_per_batch, ingest_files, bars_table)


def live_leaderboard(
    folder: str,
    listings: DataFrame,
    market: DataFrame,
    state_dir: str,
    files_per_batch: int | None = None,
) -> LiveTable:
    """Maintain the universe study's ranked records as files arrive. Each batch trains only its own tickers.

    Every batch re-ranks and rewrites all records, so by default a batch includes all pending files. Setting
    ``files_per_batch`` gives the first results sooner, but makes that work quadratic in the backlog size.
    """
    spark = listings.sparkSession
    results_table = KeyedTable(
        spark, f"{state_dir}/results", RESULT_SCHEMA, ("ticker",)
    )
    leaderboard_table = KeyedTable(
        spark, f"{state_dir}/leaderboard", RANKED_RECORD_SCHEMA, ("model", "ticker")
    )

    def train_and_rank(files: DataFrame) -> None:
        results_df = materialize(
            evaluate_universe(restore_file_names(files, listings), listings, market)
        )
        if not results_df.isEmpty():
            results_table.upsert(results_df)
            # Exact ranks and p-values are CPU-heavy. Repartition, since Spark would run such small input in one task.
            ranked_df = rank_results(
                repartition_for_compute(results_table.read(), "ticker")
            )
            leaderboard_table.replace(
                to_ranked_records(repartition_for_compute(ranked_df, "ticker"))
            )

    return _watch_folder(
        folder, state_dir, files_per_batch, train_and_rank, leaderboard_table
    )


def _watch_folder(
    folder: str,
    state_dir: str,
    files_per_batch: int | None,
    handler: Callable[[DataFrame], None],
    table: KeyedTable,
) -> LiveTable:
    """Pass a reference to each data file to ``handler`` once, without reading its content.

    Spark's file source ignores names such as ``_A.csv``, so every batch lists those files separately. A
    heartbeat stream forces a batch on every trigger, even if no other file has arrived. A trigger writes
    nothing if that listing is unchanged and there are no other new files.
    """
    spark, last_digest = table.spark, 0
    processed_files_table = KeyedTable(
        spark, f"{state_dir}/overlooked", "file_name STRING", ("file_name",)
    )

    def process_new_files(batch_df: DataFrame) -> None:
        nonlocal last_digest
        suffix_conditions = (
            f"endswith(file_name, '{suffix}')"
            for suffix in (DATA_FILE_ENDING, SUBSTITUTE_ENDING)
        )
        # Spark plans a task for every few files, as if reading their content. Coalesce, since only names are needed.
        coalesced_df = batch_df.coalesce(spark.sparkContext.defaultParallelism)
        new_files_df = coalesced_df.where(" OR ".join(suffix_conditions)).selectExpr(
            "*", "false AS overlooked"
        )
        digest = compute_listing_digest(spark, folder, _is_ignored_data_file)
        if digest != last_digest:
            ignored_files_df = build_inventory(
                spark, folder, _is_ignored_data_file
            ).names.where("length > 0")
            new_files_df = new_files_df.union(
                ignored_files_df.join(
                    processed_files_table.read(), "file_name", "left_anti"
                ).selectExpr("*", "true")
            )
        total_bytes, has_ignored_files = new_files_df.selectExpr(
            "sum(length)", "any(overlooked)"
        ).first()
        if total_bytes:
            file_names_df = materialize(new_files_df)
            handler(build_file_references(file_names_df, folder, total_bytes))
            if has_ignored_files:
                processed_files_table.upsert(file_names_df.where("overlooked"))
        last_digest = digest

    heartbeat_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    file_stream = stream_file_names(spark, folder, files_per_batch).union(
        heartbeat_stream.selectExpr("''", "value")
    )
    return LiveTable(
        for_each_batch(file_stream, state_dir, process_new_files), table.read
    )


def _is_ignored_data_file(name: str) -> bool:
    return name.endswith(DATA_FILE_ENDING) and is_ignored_by_spark(name)
