"""A Parquet table that supports upserts."""

import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from barloom.functions.sql import format_identifiers, quoted
from barloom.operators.cleaning import keep_latest_version
from barloom.operators.distribution import broadcast_if_small, is_broadcastable
from barloom.sources.folders import Folder
from barloom.workspace import materialize

# Bucket count for tables that streaming jobs query by ticker.
TICKER_BUCKETS = 32

_SEGMENT_NAME = re.compile(r"writes-(\d+)-to-(\d+)-[0-9a-f]+")

_Selection = Callable[[DataFrame], DataFrame]


class _Segment(NamedTuple):
    """A folder of Parquet files containing the merged result of write IDs ``first`` through ``last``."""

    name: str
    first: int
    last: int
    size: int


@dataclass(frozen=True)
class KeyedTable:
    """A table of ``schema`` at ``path`` in which newer rows replace older rows with the same non-NULL ``keys``.

    If ``version`` is set, the table keeps one row per key: the one with the highest value of that SQL
    expression, regardless of write order. Otherwise, a write replaces all rows for the keys it contains.

    Each write creates a new folder, or segment, which becomes visible only once Spark has committed it.
    Readers therefore never see partial writes, and an interrupted write can safely be retried.
    Concurrent writers are not supported.

    A table smaller than ``rewrite_below`` bytes is fully rewritten on each upsert. For larger tables, an
    upsert compacts only the newest segments, roughly when their combined size reaches that of the
    preceding segment. The few remaining segments are merged on read.

    If ``buckets`` is set, each segment is partitioned by a hash of the first key and sorted by the keys,
    so Spark can prune files and row groups during key lookups.

    A writer deletes its own segments ``grace_writes`` writes after they are superseded.
    Segments from earlier runs are retained; :meth:`superseded` lists the obsolete ones.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    version: str | None = None
    rewrite_below: int = 16 << 20
    buckets: int = 0
    grace_writes: int = 4
    # Maps each segment created by this writer to the ID of the write that superseded it, if any.
    _own: dict[str, int | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that remains valid for the next ``grace_writes`` writes.

        ``matching`` restricts the read to the given keys. It must contain the first key column and may contain others.
        It is materialized once, then used both to prune buckets and to filter each segment.
        """
        if matching is None:
            return self._current(lambda segment: segment)
        keys_df = materialize(matching)
        key_stats = self._extent(keys_df)
        bucket_filter = self._in_buckets_of(key_stats)
        lookup_df = broadcast_if_small(
            keys_df, key_stats.rows, 64 * len(keys_df.columns)
        )
        return self._current(
            lambda segment: segment.where(bucket_filter).join(
                lookup_df, keys_df.columns, "left_semi"
            )
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the given first-key values by pruning alone, without a join. Other keys in their files may be included."""
        bucket_filter = self._in_buckets_of(self._extent(keys_df))
        return self._current(lambda segment: segment.where(bucket_filter))

    def is_new(self) -> bool:
        """Return whether the table has no committed writes, without running a Spark job."""
        return not self._live_segments()

    def upsert(self, df: DataFrame, removing: DataFrame | None = None) -> None:
        """Insert or replace rows. Existing rows for keys in ``removing`` are deleted even if ``df`` lacks those keys."""
        if removing is not None and self.version:
            raise ValueError("A versioned table keeps every key.")
        live_segments = self._live_segments()
        write_id = live_segments[-1].last + 1 if live_segments else 1
        changes = [self._numbered(df, write_id)]
        if removing is not None:
            removed_keys = removing.select(*self.keys).distinct()
            changes.append(
                removed_keys.selectExpr(
                    "*", "true AS _removed", f"{write_id}L AS _write"
                )
            )
        segments_to_compact = self._due_for_merging(live_segments)
        merged_df = _union_by_name(
            [*changes, *map(self._read_segment, segments_to_compact)]
        )
        if segments_to_compact or self.version:
            merged_df = self._settle(merged_df)
        self._write_segment(
            merged_df,
            segments_to_compact[0].first if segments_to_compact else write_id,
            write_id,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        live_segments = self._live_segments()
        write_id = live_segments[-1].last + 1 if live_segments else 1
        segment_df = self._numbered(df, write_id)
        self._write_segment(
            self._settle(segment_df) if self.version else segment_df, 1, write_id
        )

    def superseded(self) -> list[str]:
        """List obsolete segment folders. They are safe to delete once no reader or writer is running."""
        live_names = {segment.name for segment in self._live_segments()}
        names = (
            entry.base_name for entry in Folder.at(self.spark, self.path).entries()
        )
        return sorted(
            f"{self.path}/{name}"
            for name in names
            if _SEGMENT_NAME.fullmatch(name) and name not in live_names
        )

    @property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(self.buckets)).cast("int")

    @property
    def _bucket_column(self) -> str:
        """The bucket column name. It includes the bucket count, so segments written with another count yield NULL."""
        return f"bucket_of_{self.buckets}"

    def _extent(self, keys_df: DataFrame) -> Row:
        """Compute the row count, the first key's min and max, and any bucket IDs of ``keys_df`` in one pass."""
        key = col(self.keys[0])
        aggregates = [
            count("*").alias("rows"),
            F.min(key).alias("least"),
            F.max(key).alias("greatest"),
        ]
        if self.buckets:
            aggregates.append(collect_set(self._bucket).alias("buckets"))
        return keys_df.agg(*aggregates).first()

    def _in_buckets_of(self, key_stats: Row) -> Column:
        """Build a predicate for partition and row group pruning that retains all keys covered by ``key_stats``."""
        if not self.buckets:
            return lit(True)
        key = col(self.keys[0])
        bucket = col(self._bucket_column)
        return (bucket.isin(key_stats.buckets) | bucket.isNull()) & key.between(
            key_stats.least, key_stats.greatest
        )

    def _current(self, apply_filter: _Selection) -> DataFrame:
        segments = [
            self._read_segment(segment, apply_filter)
            for segment in self._live_segments()
        ]
        if not segments:
            null_exprs = (
                f"CAST(NULL AS {column.dataType.simpleString()})"
                for column in self._fields
            )
            return self.spark.range(0).selectExpr(*null_exprs).toDF(*self._fields.names)
        snapshot_df = (
            self._overlay(segments[0], _union_by_name(segments[1:]))
            if segments[1:]
            else segments[0]
        )
        return snapshot_df.where("NOT _removed").select(*self._fields.names)

    def _live_segments(self) -> list[_Segment]:
        """Return the committed segments that have not been superseded, oldest first."""
        folder = Folder.at(self.spark, self.path)
        segments = []
        matches = filter(
            None,
            (_SEGMENT_NAME.fullmatch(entry.base_name) for entry in folder.entries()),
        )
        for last, first, name in sorted(
            ((int(match[2]), int(match[1]), match[0]) for match in matches),
            reverse=True,
        ):
            if (not segments or last < segments[0].first) and folder.exists(
                name, "_SUCCESS"
            ):
                size = sum(
                    entry.size or 0 for entry in folder.entries(name, recursive=True)
                )
                segments.insert(0, _Segment(name, first, last, size))
        return segments

    def _due_for_merging(self, segments: list[_Segment]) -> list[_Segment]:
        for index, segment in enumerate(segments):
            if segment.size <= max(
                self.rewrite_below, sum(newer.size for newer in segments[index + 1 :])
            ):
                return segments[index:]
        return []

    def _numbered(self, df: DataFrame, write_id: int) -> DataFrame:
        return df.select(*self._fields.names).selectExpr(
            "*", "false AS _removed", f"{write_id}L AS _write"
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge updates into ``base_df``, resolving only updated keys. If they are few, most rows avoid a shuffle.

        Versioned tables with too many updated keys to broadcast are deduplicated in one pass; joins would scan twice.
        """
        keys = list(self.keys)
        updated_keys = updates_df.select(*keys).distinct()
        if self.version and not is_broadcastable(updated_keys):
            # Preserve join semantics: a base row with a NULL in its key never matches an update.
            has_null_key = expr(" OR ".join(f"{quoted(key)} IS NULL" for key in keys))
            dfs = [
                base_df.withColumn("_unrivalled", has_null_key),
                updates_df.withColumn("_unrivalled", lit(False)),
            ]
            return keep_latest_version(
                _union_by_name(dfs), [*keys, "_unrivalled"], self.version
            )
        candidates = (
            updates_df.unionByName(base_df.join(updated_keys, keys, "left_semi"))
            if self.version
            else updates_df
        )
        return base_df.join(updated_keys, keys, "left_anti").unionByName(
            self._settle(candidates)
        )

    def _settle(self, df: DataFrame) -> DataFrame:
        """Keep each key's highest-version row or, for unversioned tables, all rows from its latest write."""
        if self.version:
            return keep_latest_version(df, self.keys, self.version)
        latest_write_expr = f"max(_write) OVER (PARTITION BY {format_identifiers(self.keys)}) AS _newest"
        return (
            df.selectExpr("*", latest_write_expr)
            .where("_write = _newest")
            .drop("_newest")
        )

    def _read_segment(
        self, segment: _Segment, apply_filter: _Selection = lambda df: df
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _removed BOOLEAN, {self._bucket_column} INT"
        )
        df = apply_filter(reader.parquet(f"{self.path}/{segment.name}")).drop(
            self._bucket_column
        )
        return df.selectExpr("*", f"{segment.last}L AS _write")

    def _write_segment(self, df: DataFrame, first: int, last: int) -> None:
        name = f"writes-{first:08d}-to-{last:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.drop("_write").write
        if self.buckets:
            bucket_col = self._bucket_column
            # Unlike repartition, the rebalance hint splits a skewed bucket across tasks.
            rebalanced_df = (
                df.drop("_write")
                .withColumn(bucket_col, self._bucket)
                .hint("rebalance", bucket_col)
            )
            writer = rebalanced_df.sortWithinPartitions(
                bucket_col, *self.keys
            ).write.partitionBy(bucket_col)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.path}/{name}"
        )
        self._retire_own_segments(first, last)
        self._own[name] = None

    def _retire_own_segments(self, first: int, last: int) -> None:
        """Mark this writer's segments superseded by writes ``first`` to ``last``; delete those past the grace period."""
        filesystem, root = Folder.at(self.spark, self.path).open()
        for name, superseded_by in list(self._own.items()):
            if superseded_by is None:
                self._own[name] = (
                    last if int(_SEGMENT_NAME.fullmatch(name)[1]) >= first else None
                )
            elif last - superseded_by >= self.grace_writes:
                with suppress(FileNotFoundError):
                    filesystem.delete_dir(f"{root}/{name}")
                del self._own[name]


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
