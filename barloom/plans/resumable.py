"""Run the universe study in checkpointed batches, so an interrupted run loses at most one batch of training."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx

from barloom.functions.sql import with_columns
from barloom.operators.ranking import rank_results
from barloom.plans.studies import (
    RESULT_SCHEMA,
    publish_universe_reports,
    score_file_features,
)
from barloom.plans.universe import listed_features
from barloom.sources.folders import Folder
from barloom.sources.keyed_table import KeyedTable
from barloom.workspace import get_shared_folder

log = logging.getLogger(__name__)

WAVES = 8

_PARTITIONS_PER_BATCH = 2


@dataclass(frozen=True)
class RunProgress:
    """The number of batches trained in a single run, and whether the reports were published."""

    waves_trained: int
    published: bool


def get_checkpoint_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of results for completed tickers, each tagged with the ``attempt`` that computed it."""
    return KeyedTable(spark, state_dir, f"{RESULT_SCHEMA}, attempt INT", ("ticker",))


def resume_universe_study(
    files: DataFrame,
    listings: DataFrame,
    market: DataFrame,
    state_dir: str,
    output_dir: str,
    waves: int = WAVES,
    stop_after: int | None = None,
) -> RunProgress:
    """Train tickers without saved results in up to ``waves`` similarly sized batches, checkpointing after each.

    Each batch is committed atomically. The reports are published only after all tickers are processed.
    ``stop_after`` limits the number of batches in this run, for example to fit a maintenance window.
    """
    checkpoint = get_checkpoint_table(files.sparkSession, state_dir)
    completed = checkpoint.read()
    attempt = (completed.agg(F.max("attempt")).first()[0] or 0) + 1

    pending = listings.join(
        completed.selectExpr("ticker AS symbol"), "symbol", "left_anti"
    )
    with _stage_features(
        listed_features(files, pending, market), _PARTITIONS_PER_BATCH * waves
    ) as staged:
        bounds = _compute_batch_bounds(staged.features, waves)
        batches_to_run = bounds[:stop_after]
        for batch_number, (low, high) in enumerate(batches_to_run, start=1):
            checkpoint.upsert(
                score_file_features(staged.lots(low, high)).withColumn(
                    "attempt", lit(attempt)
                )
            )
            log.info(
                "Attempt %d saved wave %d of %d.", attempt, batch_number, len(bounds)
            )

    is_complete = len(batches_to_run) == len(bounds)
    if is_complete:
        publish_universe_reports(rank_results(checkpoint.read()), output_dir)
    return RunProgress(len(batches_to_run), is_complete)


@dataclass(frozen=True)
class _StagedFeatures:
    """Staged ``features`` in ``count`` partitions, range-partitioned by ``lot``, a 32-bit hash of the ticker."""

    features: DataFrame
    count: int

    def lots(self, low: int, high: int) -> DataFrame:
        """Return the features with ``low < lot <= high``, using partition pruning on ``shelf``."""
        partition_filter = (
            f"shelf BETWEEN {low * self.count >> 32} AND {high * self.count >> 32}"
        )
        return self.features.where(
            f"{partition_filter} AND lot > {low} AND lot <= {high}"
        )


@contextmanager
def _stage_features(features: DataFrame, count: int) -> Iterator[_StagedFeatures]:
    """Stage ``features`` as partitioned Parquet in the shared folder until the context exits."""
    spark = features.sparkSession
    folder = get_shared_folder(features.sparkSession)
    hashed = with_columns(features, {"lot": f"hash(ticker) + {2**31}L"})
    partitioned = with_columns(hashed, {"shelf": f"int(shiftright(lot * {count}, 32))"})
    with Folder.at(spark, folder).drafts() as staging_dir:
        path = f"{folder}/{staging_dir}/features"
        partitioned.write.partitionBy("shelf").parquet(path)
        yield _StagedFeatures(
            spark.read.schema(partitioned.schema).parquet(path), count
        )


def _compute_batch_bounds(features: DataFrame, waves: int) -> list[tuple[int, int]]:
    """Return non-empty ``lot`` ranges that cover all tickers, with roughly the same number in each."""
    quantiles = [batch_number / waves for batch_number in range(1, waves + 1)]
    cutoffs = (
        features.select("lot")
        .distinct()
        .agg(percentile_approx("lot", quantiles, 100 * waves))
        .first()[0]
    )
    return list(pairwise([-1, *sorted(set(cutoffs or []))]))
