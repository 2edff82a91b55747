"""Build search indexes for a benchmark of any size.

A small benchmark has a single index, which is serialized with the tasks. A larger one is split into blocks,
which are indexed in parallel and written to the shared folder for the search tasks to load.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.columns import sanitize_text
from barloom.llm.texts import (
    NOT_ALPHANUMERIC,
    Words,
    make_translation_table,
    count_distinct_pairs,
    list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from barloom.llm.wu_manber import PatternSet
from barloom.operators.slices import assign_range_slices, running_sums
from barloom.sources.folders import Folder
from barloom.workspace import new_work_folder

NORMALISATION_TABLE = make_translation_table(NOT_ALPHANUMERIC, lower=True)

_ITEM_BYTES = "octet_length(text) + coalesce(octet_length(item_id), 0) + 8"
_STORED_INDEX_SCHEMA = "block LONG, bytes LONG, packed BINARY"


@dataclass(frozen=True)
class BenchmarkIndex:
    """An index of the distinct windows (word n-grams) in benchmark items, as patterns with a space at each end.

    Each window is a span of the first item containing it, so words are stored once rather than once per window.
    ``items[w]`` lists the positions in ``item_ids`` of all items that contain window ``w``.
    """

    windows: PatternSet
    items: pa.Array
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "BenchmarkIndex":
        """Build an index from a table with ``item_id`` and ``text`` columns."""
        items = items.sort_by("item_id")
        words = Words.of(items["text"].combine_chunks(), NORMALISATION_TABLE)
        window_lengths = np.minimum(words.counts, window_size)
        window_counts = np.where(
            window_lengths > 0, words.counts - window_lengths + 1, 0
        )
        item_rows = lengths_to_parent_indices(window_counts)
        first_words = concat_ranges(words.firsts[:-1], window_counts)
        starts = words.gaps[first_words]
        ends = words.gaps[first_words + window_lengths[item_rows]] + 1
        pattern_ids = _factorize_spans(words.data.tobytes(), starts, ends)
        _, first_seen = np.unique(pattern_ids, return_index=True)
        windows = PatternSet.of(
            words.data, starts[first_seen], (ends - starts)[first_seen]
        )

        ids = items["item_id"].combine_chunks().dictionary_encode()
        id_codes = ids.indices.fill_null(-1).to_numpy()[item_rows]
        pattern_ids, id_codes, _ = count_distinct_pairs(
            pattern_ids[id_codes >= 0], id_codes[id_codes >= 0]
        )
        return cls(
            windows,
            list_array(pattern_ids, id_codes.astype(np.int32), len(first_seen)),
            ids.dictionary,
        )

    @classmethod
    def unpack(cls, packed: pa.Buffer | bytes) -> "BenchmarkIndex":
        """Deserialize the output of :meth:`pack`. The arrays are zero-copy views of ``packed``."""
        items, item_ids, *windows = (
            col.values for col in pa.ipc.open_stream(packed).read_next_batch().columns
        )
        return cls(
            PatternSet.from_arrays([array.to_numpy() for array in windows]),
            items,
            item_ids,
        )

    def pack(self) -> bytes:
        """Serialize the index as a single-row Arrow IPC stream with one list column per array."""
        arrays = [self.items, self.item_ids, *self.windows.arrays()]
        columns = {
            str(i): pa.ListArray.from_arrays([0, len(array)], array)
            for i, array in enumerate(arrays)
        }
        batch = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class StoredIndexes:
    """An iterable of per-block indexes. Tasks cache ``resident`` blocks and reload ``passing`` blocks on every pass."""

    folder: Folder
    resident: list[int]
    passing: list[int]

    def __iter__(self) -> Iterator[BenchmarkIndex]:
        yield from self._kept
        yield from map(self._fetch, self.passing)

    @cached_property
    def _kept(self) -> list[BenchmarkIndex]:
        return list(map(self._fetch, self.resident))

    def _fetch(self, block: int) -> BenchmarkIndex:
        filesystem, root = self.folder.open()
        table = pq.read_table(
            f"{root}/block={block}",
            columns=["packed"],
            filesystem=filesystem,
            partitioning=None,
        )
        [packed] = table["packed"]
        return BenchmarkIndex.unpack(packed.as_buffer())


def index_benchmark(
    benchmark: DataFrame, window_size: int, block_bytes: int, resident_bytes: int
) -> list[BenchmarkIndex] | StoredIndexes:
    """Deduplicate the benchmark items and index them in blocks of at most ``block_bytes`` plus one item.

    Tasks cache as many indexes as fit in ``resident_bytes``. If the benchmark exceeds one block, only the index
    sizes are collected to the driver.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    if items.selectExpr(f"coalesce(sum({_ITEM_BYTES}), 0)").first()[0] <= block_bytes:
        return [BenchmarkIndex.of(items.toArrow(), window_size)]

    def build_block_index(block: pa.Table) -> pa.Table:
        packed = BenchmarkIndex.of(block, window_size).pack()
        return pa.table(
            {"block": block["block"][:1], "bytes": [len(packed)], "packed": [packed]}
        )

    spark = benchmark.sparkSession
    sort_keys = ["item_id", "text"]
    with_offsets = running_sums(
        assign_range_slices(items, sort_keys),
        [],
        sort_keys,
        {"before": _ITEM_BYTES},
        inclusive=False,
    )
    blocks = with_offsets.selectExpr(
        "item_id", "text", f"before DIV {block_bytes} AS block"
    ).groupBy("block")
    path = new_work_folder(spark, "benchmark")
    blocks.applyInArrow(build_block_index, _STORED_INDEX_SCHEMA).write.partitionBy(
        "block"
    ).parquet(path, compression="zstd")

    sizes = dict(
        sorted(
            spark.read.schema(_STORED_INDEX_SCHEMA)
            .parquet(path)
            .select("block", "bytes")
            .collect()
        )
    )
    num_resident = sum(total <= resident_bytes for total in accumulate(sizes.values()))
    return StoredIndexes(
        Folder.at(spark, path), list(sizes)[:num_resident], list(sizes)[num_resident:]
    )


def _factorize_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Assign a zero-based code to each span of ``data``. Spans with equal bytes share a code."""
    spans = pa.array(
        (data[start:end] for start, end in zip(starts, ends)), pa.large_binary()
    )
    return spans.dictionary_encode().indices.to_numpy()
