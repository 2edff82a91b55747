"""Detect benchmark contamination in training documents by n-gram overlap."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from barloom.llm.benchmark_index import (
    NORMALISATION_TABLE,
    BenchmarkIndex,
    StoredIndexes,
    index_benchmark,
)
from barloom.llm.columns import sanitize_text, with_struct_fields
from barloom.llm.texts import (
    SPACE,
    Words,
    count_distinct_pairs,
    list_array,
    text_slices,
)
from barloom.operators.grouped import arrow_schema

# Indexes that do not fit in a task's cache are reloaded once per this many bytes of buffered text.
BYTES_PER_FETCH = 64 << 20

_MATCH_SCHEMA = "n_words LONG, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"
_MATCHED_ITEM_SCHEMA = pa.schema({"text": pa.int64(), "item_id": pa.string()})


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = 4 << 20,
    resident_bytes: int = 128 << 20,
    text: str = "text",
) -> DataFrame:
    """Search each full text for all ``window``-word n-grams of a benchmark with ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and characters of other scripts, with A-Z lowercased. A non-empty
    item shorter than ``window`` words counts as one window. Adds ``n_words``, ``hit_words`` (the zero-based
    positions of words covered by a match), ``item_ids`` (as sorted strings) and ``contaminated``.

    Documents are scanned once and never shuffled, regardless of benchmark size. One index is built per
    ``block_bytes`` of benchmark data. Each task caches up to ``resident_bytes`` of indexes and streams the rest
    one at a time. Neither setting affects the result.

    NULL and empty texts have no words. Items that share an id are treated as one item. Items with a NULL id
    still match but are omitted from ``item_ids``. Duplicate documents are preserved, and empty input gives
    empty output. An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}.")
    indexes = index_benchmark(benchmark, window, block_bytes, resident_bytes)
    schema = arrow_schema(_MATCH_SCHEMA)
    buffer_bytes = (
        BYTES_PER_FETCH if isinstance(indexes, StoredIndexes) and indexes.passing else 0
    )

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matches in search_texts(batches, indexes, buffer_bytes):
            yield pa.record_batch(matches.columns(), schema=schema).to_struct_array()

    matches_df = with_struct_fields(
        docs, arrow_udf(search_batches, _MATCH_SCHEMA)(sanitize_text(text))
    )
    return matches_df.withColumn("contaminated", F.size("hit_words") > 0)


class ContaminationMatches:
    """Matches accumulated across indexes for a batch of texts, stored only as normalised bytes and a flag per word."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(texts, NORMALISATION_TABLE)
        self._data = words.data
        self._firsts = words.firsts
        self._hit = np.zeros(len(words.gaps), bool)
        self._named = [_MATCHED_ITEM_SCHEMA.empty_table()]
        self.nbytes = self._data.nbytes + self._firsts.nbytes + self._hit.nbytes

    def search(self, index: BenchmarkIndex) -> None:
        """Search the texts for the windows in ``index`` and record the matches."""
        positions, pattern_ids = index.windows.find(self._data)
        if not len(positions):
            return
        spaces = np.flatnonzero(self._data == SPACE)
        starts, ends = spaces.searchsorted(
            [positions, positions + index.windows.lengths[pattern_ids] - 1]
        )
        in_same_text = self._owners(starts) == self._owners(ends - 1)
        starts = starts[in_same_text]
        ends = ends[in_same_text]
        pattern_ids = pattern_ids[in_same_text]

        self._hit |= (
            np.cumsum(
                np.bincount(starts, minlength=len(spaces))
                - np.bincount(ends, minlength=len(spaces))
            )
            > 0
        )
        text_rows, pattern_ids, _ = count_distinct_pairs(
            self._owners(starts), pattern_ids
        )
        id_codes = index.items.take(pattern_ids)
        text_rows, id_codes, _ = count_distinct_pairs(
            text_rows[pc.list_parent_indices(id_codes)], id_codes.flatten().to_numpy()
        )
        self._named.append(
            pa.table(
                [text_rows, index.item_ids.take(id_codes)], schema=_MATCHED_ITEM_SCHEMA
            )
        )

    def columns(self) -> list[pa.Array]:
        """Return the word count, matched word positions and matched item ids of each text."""
        hit_words = np.flatnonzero(self._hit)
        matched_items = pa.concat_tables(self._named)
        num_texts = len(self._firsts) - 1
        hit_rows = self._owners(hit_words)
        ids = matched_items["item_id"].unique().sort()
        text_rows, id_codes, _ = count_distinct_pairs(
            matched_items["text"].to_numpy(),
            pc.index_in(matched_items["item_id"], ids).to_numpy(),
        )
        return [
            pa.array(np.diff(self._firsts)),
            list_array(hit_rows, hit_words - self._firsts[hit_rows], num_texts),
            list_array(text_rows, ids.take(id_codes), num_texts),
        ]

    def _owners(self, word_indices: np.ndarray) -> np.ndarray:
        return self._firsts.searchsorted(word_indices, "right") - 1


def search_texts(
    batches: Iterable[pa.Array], indexes: Iterable[BenchmarkIndex], buffer_bytes: int
) -> Iterator[ContaminationMatches]:
    """Yield matches for all texts in input order, iterating over ``indexes`` once per ``buffer_bytes`` of text."""
    for buffer in _buffer_batches(batches, buffer_bytes):
        for index in indexes:
            for matches in buffer:
                matches.search(index)
        while buffer:
            yield buffer.pop(0)


def _buffer_batches(
    batches: Iterable[pa.Array], buffer_bytes: int
) -> Iterator[list[ContaminationMatches]]:
    buffer, size = [], 0
    for texts in batches:
        for chunk in text_slices(texts):
            buffer.append(ContaminationMatches(texts[chunk]))
            size += buffer[-1].nbytes
            if size >= buffer_bytes:
                yield buffer
                buffer, size = [], 0
    if buffer:
        yield buffer
