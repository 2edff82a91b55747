"""Byte-level BPE encoding and decoding with a given table of token ranks."""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barloom.errors import InputError
from barloom.llm.columns import column
from barloom.llm.merge_tree import NO_TOKEN, PairRanks, merge_pieces
from barloom.llm.texts import (
    SLICE_BYTES,
    Fields,
    binary_array,
    slice_by_size,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    with_text_fields,
)

# The pre-tokenization pattern of the public GPT-2 vocabulary. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. The public encoder treats them as unassigned and splits them as symbols.
_NEWER_UNICODE_PATTERN = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = "\uffff"


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer for use on executors. ``tokens`` maps each id to its bytes, or to NULL if the id is unused."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: PairRanks
    pattern: str

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Build a tokenizer from a token-to-rank mapping. A token's rank is also its id."""
        single_bytes = [bytes([byte]) for byte in range(256)]
        id_to_token = {rank: token for token, rank in ranks.items()}
        if len(id_to_token) < len(ranks) or not all(
            byte in ranks for byte in single_bytes
        ):
            raise InputError(
                "A byte-level vocabulary needs a token for every byte, and a rank of its own for each."
            )
        tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        return cls(
            tokens,
            np.array([ranks[byte] for byte in single_bytes]),
            PairRanks.of(ranks),
            pattern,
        )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a local file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Pattern matches are deduplicated so that each is merged only once."""
        matches = pa.concat_arrays(
            [
                pa.array([text_pieces], pa.list_(pa.string()))
                for text_pieces in self._split(texts)
            ]
        )
        pieces = matches.flatten().cast(pa.large_binary()).dictionary_encode()
        ids, offsets = self._merge(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        lengths = np.diff(offsets)[piece_indices]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[matches.offsets],
            ids[concat_ranges(offsets[piece_indices], lengths)],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to NULL if the list is NULL or contains a NULL or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = pa.ListArray.from_arrays(
            offsets,
            self.tokens.take(pc.if_else(in_range, flat_ids, None)),
            mask=ids.is_null(),
        )
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize each text with the split pattern, using Unicode 16.0 character classes."""
        pattern = regex.compile(self.pattern)
        newer_unicode_flags = pc.match_substring_regex(texts, _NEWER_UNICODE_PATTERN)
        for text, has_newer_unicode in zip(
            texts.to_pylist(), newer_unicode_flags.to_pylist()
        ):
            if has_newer_unicode:
                masked_text = regex.sub(_NEWER_UNICODE_PATTERN, _NONCHARACTER, text)
                yield [
                    text[match.start() : match.end()]
                    for match in pattern.finditer(masked_text)
                ]
            else:
                yield pattern.findall(text)

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return flat token ids with per-piece offsets. Pieces in the vocabulary skip merging."""
        data, offsets = to_bytes_and_offsets(pieces)
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(NO_TOKEN).to_numpy()
        lengths = np.diff(offsets)[vocab_ids == NO_TOKEN]
        positions = concat_ranges(offsets[:-1][vocab_ids == NO_TOKEN], lengths)
        id_at_offset = np.full(len(data), NO_TOKEN, np.int32)
        id_at_offset[offsets[:-1]] = vocab_ids
        id_at_offset[positions] = merge_pieces(
            self.byte_ids[data[positions]], lengths, self.merges
        )
        return (
            id_at_offset[id_at_offset != NO_TOKEN],
            lengths_to_offsets(id_at_offset != NO_TOKEN)[offsets],
        )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, *, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each text in full. Special tokens are treated as ordinary text.

    NULL and empty texts produce an empty list. When pairs tie on rank, the leftmost merges first. Rows are
    encoded independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    An unbroken run of letters is one piece regardless of length, and merging it takes about 150x its size in memory.
    """
    return with_text_fields(
        docs,
        text,
        lambda texts: {"token_ids": tokenizer.encode(texts)},
        "token_ids ARRAY<INT>",
    )


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of ids into a ``decoded`` column, which is NULL for a NULL list or any NULL or unknown id.

    The column is binary because a list of ids may end partway through a multi-byte character.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in slice_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield tokenizer.decode(ids[chunk])

    return df.withColumn(
        "decoded", arrow_udf(decode_batches, "BINARY")(column(token_ids))
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, *, text: str = "text"
) -> DataFrame:
    """Run the equivalent of :func:`encode_texts` followed by :func:`decode_ids` in a single Python UDF.

    Also adds ``packed_ids``: the ids as little-endian uint32, the layout that training data loaders memory-map.
    """

    def round_trip(texts: pa.Array) -> Fields:
        ids = tokenizer.encode(texts)
        packed = binary_array(
            ids.values.to_numpy().astype("<u4"),
            4 * ids.offsets.to_numpy().astype(np.int64),
        )
        return {
            "token_ids": ids,
            "packed_ids": packed,
            "decoded": tokenizer.decode(ids),
        }

    return with_text_fields(
        docs,
        text,
        round_trip,
        "token_ids ARRAY<INT>, packed_ids BINARY, decoded BINARY",
    )
