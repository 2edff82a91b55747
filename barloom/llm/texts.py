"""Whole texts as flat arrays, for the NumPy routines that run inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barloom.llm.columns import sanitize_text, with_struct_fields
from barloom.operators.grouped import arrow_schema

# A routine sees this much text at a time, plus at most one more text, which is never cut.
SLICE_BYTES = 1 << 20

SPACE = 0x20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())

# Columns of equal length by name.
Fields = Mapping[str, Any]


def with_text_fields(
    rows: DataFrame, text: str, function: Callable[[pa.Array], Fields], returns: str
) -> DataFrame:
    """Add the columns of the schema string ``returns``, which ``function`` computes for an array of texts.

    Only the text goes to Python, with NULL as the empty text.
    """
    schema = arrow_schema(returns)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_slices(texts):
                yield pa.record_batch(
                    function(texts[part]), schema=schema
                ).to_struct_array()

    return with_struct_fields(rows, arrow_udf(apply, returns)(sanitize_text(text)))


def map_text_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[Fields]],
    returns: str,
    combine: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Whatever rows ``function`` makes of each slice of ``rows``, which have a ``text`` that is never NULL.

    A task's rows pass through ``combine`` before they leave Python.
    """
    schema = arrow_schema(returns)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                yield from (
                    pa.record_batch(fields, schema=schema)
                    for fields in function(batch[part])
                )

    return rows.mapInArrow(lambda batches: combine(summarise(batches)), returns)


def make_translation_table(separators: bytes, *, lower: bool) -> bytes:
    """A translation that turns ``separators`` into spaces and, if asked, A-Z into a-z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower else table


@dataclass(frozen=True)
class Words:
    """The words of some texts, one after the other in ``data``, each between two single spaces.

    Word ``i`` lies between the spaces at ``gaps[i]`` and ``gaps[i + 1]``, and text ``t`` has the words
    from ``firsts[t]`` up to ``firsts[t + 1]``. A word's ``owners`` entry is its text, and its ``ends``
    entry is the byte of that text before which it ends.
    """

    data: np.ndarray
    gaps: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        """Translate ``texts`` by a :func:`byte_table` and split them at spaces."""
        pieces = texts.cast(pa.large_binary()).to_pylist()
        starts = (
            lengths_to_offsets(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)
            + 1
        )
        source = np.frombuffer(
            b" ".join([b"", *pieces, b""]).translate(table), np.uint8
        )
        keep = source != SPACE
        ends = np.flatnonzero(keep[:-1] > keep[1:]) + 1
        keep[0] = keep[ends] = True
        data = source[keep]
        firsts = np.searchsorted(ends, starts)
        owners = lengths_to_parent_indices(np.diff(firsts))
        return cls(
            data, np.flatnonzero(data == SPACE), firsts, owners, ends - starts[owners]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return np.diff(self.gaps) - 1

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum one value per word over each text."""
        return np.bincount(self.owners, values, len(self.firsts) - 1).astype(np.float64)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and each word's index among them."""
        encoded = binary_array(self.data, self.gaps).dictionary_encode()
        spellings = pc.ascii_ltrim(encoded.dictionary.cast(pa.string()), " ")
        return spellings, encoded.indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For runs of these lengths laid end to end, the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the given ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of elements whose sizes, without each run's last, add up to less than ``limit``."""
    blocks = lengths_to_offsets(sizes)[:-1] // limit
    cuts = [*np.flatnonzero(np.diff(blocks, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def count_distinct_pairs(
    owners: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of two arrays of small natural numbers, in order, and how often each occurs."""
    width = int(values.max(initial=0)) + 1
    pairs, counts = np.unique(
        owners.astype(np.int64) * width + values, return_counts=True
    )
    return *np.divmod(pairs, width), counts


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings, end to end, and the offsets of the strings in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(owners: np.ndarray, values: Any, count: int) -> pa.Array:
    """``count`` lists, from values that are sorted by the list that owns them."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)), values
    )


def release_memory() -> None:
    """Hand back what the allocators have freed. A worker outlives its tasks, and would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts of about ``SLICE_BYTES``. What the work on one has freed is handed back before the next."""
    for part in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        pa.default_memory_pool().release_unused()
        yield part
    release_memory()
