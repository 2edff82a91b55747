"""Aligning the tokens of two tokenizers by the bytes they cover, as distilling across vocabularies needs.

The offsets at which tokens of both end cut a text into *groups*, which say the same in either vocabulary.
Any two tokens that share a byte are *linked*, and the corpus tells which id of B an id of A is most often
linked to.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from barloom.llm.columns import unique_column_name
from barloom.llm.galloping import intersect
from barloom.llm.skew import skew_aware_join
from barloom.llm.subwords import (
    SegmentEncoder,
    SubwordTokenizer,
    split_into_parts,
    add_prefix,
)
from barloom.llm.texts import (
    Fields,
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    with_text_fields,
)
from barloom.operators.grouped import arrow_schema
from barloom.workspace import materialize, materialize_to_parquet

# The columns that an alignment can add. Places count a text's tokens from 0.
ALIGNMENT_FIELDS = {
    "n_a": "LONG",
    "n_b": "LONG",
    "n_groups": "LONG",
    "n_links": "LONG",
    "a_ids": "ARRAY<INT>",
    "b_ids": "ARRAY<INT>",
    "group_lasts": "ARRAY<STRUCT<a: INT, b: INT>>",
    "groups": "STRING",
    "links": "ARRAY<STRUCT<a: INT, b: INT>>",
    "id_pairs": "ARRAY<STRUCT<a_id: INT, b_id: INT, links: INT>>",
}

# What follows an id in the written groups: within a side, after A's last, after B's last, and at the very end.
_SEPARATORS = (",", "|", ";", "")
_PAIR_ROW_BYTES = 32


def align_tokens(
    docs: DataFrame,
    a: SubwordTokenizer,
    b: SubwordTokenizer,
    *,
    fields: Sequence[str] = tuple(ALIGNMENT_FIELDS),
    text: str = "text",
    part_bytes: int = 1 << 19,
) -> DataFrame:
    """Encode a space and the whole text by both tokenizers, and add the ``fields`` asked for:

    - ``a_ids`` and ``b_ids``, and the numbers ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    - ``group_lasts``, the places of each group's last tokens, and the ``groups`` written as ``a1,a2|b1;a3|b2,b3``;
    - ``links``, the places of all linked tokens in order, and ``id_pairs``, how many links each pair of ids has.

    A NULL or empty text has no tokens, nor has one that either tokenizer does not spell byte for byte. Rows
    are aligned one by one, without a shuffle, so repeated rows stay and no rows give no rows.

    Aligning takes about a hundred times the text in memory. So a text of more than ``part_bytes`` is aligned in
    parts, cut at spaces where tokens of both sides end anyway. That changes no result.
    """
    if part_bytes < 1:
        raise ValueError(f"A part must have at least one byte, not {part_bytes}.")
    sides = (_TaskTokenizer(a), _TaskTokenizer(b))
    returns = ", ".join(f"{name} {ALIGNMENT_FIELDS[name]}" for name in fields)
    schema = arrow_schema(returns)

    def align(texts: pa.Array) -> Fields:
        is_long = pc.binary_length(texts).to_numpy() > part_bytes
        # A long text stands in as the empty one, and keeps that result unless all of its parts are spelled.
        batches = [_Alignment(pc.if_else(is_long, "", texts), *sides).batch(schema)]
        order = np.arange(len(texts))
        for index in np.flatnonzero(is_long):
            if parts := _align_parts(
                split_into_parts(texts[index : index + 1], part_bytes), sides, schema
            ):
                order[index] = len(texts) + len(batches) - 1
                batches.append(_merge_parts(pa.concat_batches(parts)))
        aligned = (
            pa.concat_batches(batches).take(order) if len(batches) > 1 else batches[0]
        )
        return dict(zip(fields, aligned.columns))

    return with_text_fields(docs, text, align, returns)


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """For each linked ``a_id`` and ``b_id``, the ``count`` of rows that hold it, and whether it ``is_best``.

    A pair is best if no other of its ``a_id`` has a higher count, so ties are all best. These pairs map the
    one vocabulary to the other. Tasks count before they shuffle, and B's vocabulary bounds an id's pairs.
    """
    counts = aligned.select(inline("id_pairs")).groupBy("a_id", "b_id").count()
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("a_id"))
    )


def add_link_agreement(aligned: DataFrame) -> DataFrame:
    """Replace ``id_pairs`` by how usual a row's links are in the whole corpus; see :func:`count_id_pairs`.

    ``n_best`` is the number of its links whose pair is best, and ``count_sum`` adds up the counts of all its
    links. Both are 0 without links. Every row is a document, repeated or not, and no rows give no rows. The
    rows are stored once, so that nothing is encoded twice; pass only the columns that are needed.
    """
    row = unique_column_name(aligned, "_row")
    stored = materialize_to_parquet(
        aligned.withColumn(row, monotonically_increasing_id()), "alignments"
    )
    pairs = stored.select(row, inline("id_pairs"))
    counts = materialize(count_id_pairs(stored))
    sums = {
        "n_best": "sum(links) FILTER (WHERE is_best)",
        "count_sum": "sum(links * count)",
    }
    totals = unique_column_name(stored, "_totals")
    summed = (
        skew_aware_join(pairs, counts, ["a_id", "b_id"], "count", _PAIR_ROW_BYTES)
        .groupBy(row)
        .agg(
            struct(*(expr(sql).alias(name) for name, sql in sums.items())).alias(totals)
        )
    )
    joined = stored.drop("id_pairs").join(summed, row, "left")
    return joined.withColumns(
        {name: zeroifnull(col(totals)[name]) for name in sums}
    ).drop(row, totals)


class _TaskTokenizer:
    """One tokenizer within a task."""

    def __init__(self, tokenizer: SubwordTokenizer) -> None:
        self._encoder = SegmentEncoder(tokenizer)
        self._missing_prefix = " ".removeprefix(tokenizer.prefix)
        self.token_bytes = tokenizer.token_bytes()

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).to_numpy()

    @cached_property
    def written_ids(self) -> pa.Array:
        """Every id in decimal, with each of the separators in turn."""
        ids = pa.array(np.arange(len(self.token_bytes)).repeat(len(_SEPARATORS))).cast(
            pa.string()
        )
        separators = pa.array(_SEPARATORS).take(
            np.tile(np.arange(len(_SEPARATORS)), len(self.token_bytes))
        )
        return pc.binary_join_element_wise(ids, separators, "").cast(pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids end to end, their number in each text, and whether they spell a space and that text."""
        ids, firsts = self._encoder.encode(add_prefix(texts, self._missing_prefix))
        spelled = pc.equal(
            _concat_pieces(self.token_bytes.take(ids), firsts),
            add_prefix(texts, " ").cast(pa.large_binary()),
        )
        return ids, np.diff(firsts), spelled.to_numpy(zero_copy_only=False)


class _Alignment:
    """The ``FIELDS`` of some texts, the costly ones worked out when they are asked for.

    For a part of a text, places count on from the numbers of A's and B's tokens ``before`` it.
    """

    def __init__(
        self,
        texts: pa.Array,
        a: _TaskTokenizer,
        b: _TaskTokenizer,
        before: tuple[int, int] = (0, 0),
    ) -> None:
        self._before = before
        (a_ids, a_counts, a_spells), (b_ids, b_counts, b_spells) = a.encode(
            texts
        ), b.encode(texts)
        spelled = a_spells & b_spells
        self._wider = max(a, b, key=lambda side: len(side.token_bytes))
        self._a = a_ids[spelled.repeat(a_counts)]
        self._b = b_ids[spelled.repeat(b_counts)]
        self.n_a = a_counts * spelled
        self.n_b = b_counts * spelled
        self._a_firsts, self._b_firsts = lengths_to_offsets(
            self.n_a
        ), lengths_to_offsets(self.n_b)
        a_ends = a.token_lengths[self._a].cumsum()
        b_ends = b.token_lengths[self._b].cumsum()
        self._overlaps = intersect(a_ends, self._a_firsts, b_ends, self._b_firsts)
        self.n_groups = np.diff(self._overlaps.last_a.searchsorted(self._a_firsts))
        self.n_links = np.diff(self._overlaps.linked_a.searchsorted(self._a_firsts))

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        return pa.record_batch(
            {name: getattr(self, name) for name in schema.names}, schema=schema
        )

    @property
    def a_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._a_firsts, self._a)

    @property
    def b_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._b_firsts, self._b)

    @property
    def group_lasts(self) -> pa.Array:
        return self._places(self._overlaps.last_a, self._overlaps.last_b, self.n_groups)

    @property
    def links(self) -> pa.Array:
        return self._places(
            self._overlaps.linked_a, self._overlaps.linked_b, self.n_links
        )

    @property
    def groups(self) -> pa.Array:
        last_a, last_b, *_ = self._overlaps
        of_a = self._a * len(_SEPARATORS)
        of_b = self._b * len(_SEPARATORS)
        of_a[last_a] += _SEPARATORS.index("|")
        of_b[last_b] += _SEPARATORS.index(";")
        of_b[self._b_firsts[1:][self.n_b > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        # A token of A follows B's tokens of the earlier groups, and one of B follows A's of its own group too.
        a_sizes = np.diff(last_a, prepend=-1)
        b_sizes = np.diff(last_b, prepend=-1)
        written = np.empty(len(of_a) + len(of_b), np.int32)
        written[np.arange(len(of_a)) + (last_b + 1 - b_sizes).repeat(a_sizes)] = of_a
        written[np.arange(len(of_b)) + (last_a + 1).repeat(b_sizes)] = of_b
        return _concat_pieces(
            self._wider.written_ids.take(written), self._a_firsts + self._b_firsts
        ).cast(pa.string())

    @property
    def id_pairs(self) -> pa.Array:
        bits = len(self._wider.token_bytes).bit_length()
        linked = self._a[self._overlaps.linked_a], self._b[self._overlaps.linked_b]
        pairs, links = np.unique(
            (lengths_to_parent_indices(self.n_links) << bits | linked[0]) << bits
            | linked[1],
            return_counts=True,
        )
        mask = (1 << bits) - 1
        values = _to_struct_array(
            a_id=pairs >> bits & mask, b_id=pairs & mask, links=links
        )
        return list_array(pairs >> 2 * bits, values, len(self.n_links))

    def _places(
        self, in_a: np.ndarray, in_b: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        a_origins = self._a_firsts[:-1] - self._before[0]
        b_origins = self._b_firsts[:-1] - self._before[1]
        places = _to_struct_array(
            a=in_a - a_origins.repeat(counts), b=in_b - b_origins.repeat(counts)
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), places)


def _align_parts(
    parts: Iterable[pa.Array],
    sides: tuple[_TaskTokenizer, _TaskTokenizer],
    schema: pa.Schema,
) -> list[pa.RecordBatch]:
    """A row for each part of one text, or none if any part is not spelled."""
    rows, before = [], (0, 0)
    for part in parts:
        aligned = _Alignment(part, *sides, before)
        if not aligned.n_groups[0]:
            return []
        rows.append(aligned.batch(schema))
        before = before[0] + aligned.n_a[0], before[1] + aligned.n_b[0]
    return rows


def _merge_parts(parts: pa.RecordBatch) -> pa.RecordBatch:
    """The one row of a text, from the rows of its parts."""

    def merged(name: str, values: pa.Array) -> pa.Array:
        if pa.types.is_integer(values.type):
            return pa.array([values.sum()])
        if name == "groups":
            return pc.binary_join(_to_single_list_array(values), ";")
        return _to_single_list_array(
            _sum_id_pairs(values.flatten()) if name == "id_pairs" else values.flatten()
        )

    return pa.record_batch(
        list(map(merged, parts.column_names, parts.columns)), schema=parts.schema
    )


def _sum_id_pairs(pairs: pa.Array) -> pa.Array:
    sums = (
        pa.Table.from_struct_array(pairs)
        .group_by(["a_id", "b_id"], use_threads=False)
        .aggregate([("links", "sum")])
    )
    sums = sums.sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    return _to_struct_array(
        a_id=sums["a_id"].to_numpy(),
        b_id=sums["b_id"].to_numpy(),
        links=sums["links_sum"].to_numpy(),
    )


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _concat_pieces(pieces: pa.Array, firsts: np.ndarray) -> pa.Array:
    data, offsets = to_bytes_and_offsets(pieces)
    return binary_array(data, offsets[firsts])


def _to_struct_array(**fields: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
