"""Exact token counts for documents of any length, using overlap resynchronisation.

Tokenizer libraries use over a hundred bytes of memory per input character, so long texts are encoded in
overlapping chunks. A chunk may start or end mid-word, producing incorrect tokens at its edges. Adjacent
chunks are therefore spliced at a provably stable offset in their overlap:

- Both chunks start a word there. Pre-tokenization is stateless, so the later chunk is correct from that point.
- Its distance from the earlier chunk's end exceeds the length of any special token or contraction, so
  truncation cannot affect the words before it.
- The surrounding characters cannot combine, so Unicode normalisation treats the two sides independently.

Each word is tokenized independently, so the token ids on both sides of the offset match those of the full text.
If the overlap has no stable offset, it is doubled until one is found or the text ends.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.subwords import SegmentEncoder, SubwordTokenizer
from barloom.llm.texts import Fields, with_text_fields

# Number of characters after a word that can affect its boundary: the length of "'ll", plus one.
_LOOKAHEAD = 4
# Jamo code points, which normalisation composes into Hangul syllables.
_JAMO = range(0x1100, 0x1200)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes: ``overlap_chars`` characters shared with the previous chunk, then ``chunk_chars`` new ones."""

    chunk_chars: int = 16_384
    overlap_chars: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.overlap_chars <= self.chunk_chars:
            raise ValueError(
                f"The overlap must be positive and no longer than a chunk: {self}."
            )


class ChunkTokens(NamedTuple):
    """The token ids a chunk contributes and the number of times its overlap with the next chunk was widened."""

    ids: list[int]
    widenings: int


class _Chunk(NamedTuple):
    """The token ids of ``text[start:stop]``, with a map from chunk-relative word offsets to token indices."""

    start: int
    stop: int
    ids: list[int]
    ids_before: dict[int, int]


def add_token_counts(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the exact full-text token count, and the chunking metrics ``n_chunks`` and ``n_widenings``.

    NULL and empty texts count as one chunk with no tokens. The earliest stable offset is used; the choice does
    not affect the count. Rows are processed independently with no shuffle, so duplicates are preserved and
    empty input produces empty output. A task holds the text plus two chunks, which grow only for unbroken words.
    """
    encoder = SegmentEncoder(tokenizer)

    def count_tokens(texts: pa.Array) -> Fields:
        # Texts that fit in a single chunk need no splicing, so they can be encoded without offsets.
        needs_chunking = pc.utf8_length(texts).to_numpy() > chunking.chunk_chars
        counts = np.zeros((3, len(texts)), np.int64)
        counts[0, ~needs_chunking] = np.diff(
            encoder.encode(texts.filter(~needs_chunking))[1]
        )
        counts[1, ~needs_chunking] = 1
        for index in np.flatnonzero(needs_chunking):
            for chunk in encode_in_chunks(texts[index].as_py(), tokenizer, chunking):
                counts[:, index] += len(chunk.ids), 1, chunk.widenings
        return dict(zip(("n_tokens", "n_chunks", "n_widenings"), counts))

    return with_text_fields(
        docs, text, count_tokens, "n_tokens LONG, n_chunks LONG, n_widenings LONG"
    )


def encode_in_chunks(
    text: str, tokenizer: SubwordTokenizer, chunking: ChunkingConfig = ChunkingConfig()
) -> Iterator[ChunkTokens]:
    """Yield the token ids of the full text, one chunk at a time."""

    def encode(start: int, stop: int) -> _Chunk:
        return _Chunk(start, stop, *tokenizer.encode_with_offsets(text[start:stop]))

    margin = tokenizer.longest_special + _LOOKAHEAD
    left = encode(0, chunking.chunk_chars)
    token_start = 0
    overlap = chunking.overlap_chars
    widenings = 0
    while left.stop < len(text):
        right = encode(left.stop - overlap, left.stop + chunking.chunk_chars)
        splice_offset = _find_stable_offset(text, left, right, margin)
        if splice_offset is None:
            left = encode(left.start, left.stop + overlap)
            overlap = 2 * overlap
            widenings = widenings + 1
        else:
            yield ChunkTokens(
                left.ids[token_start : left.ids_before[splice_offset - left.start]],
                widenings,
            )
            left = right
            token_start = right.ids_before[splice_offset - right.start]
            overlap = chunking.overlap_chars
            widenings = 0
    yield ChunkTokens(left.ids[token_start:], widenings)


def _find_stable_offset(
    text: str, left: _Chunk, right: _Chunk, margin: int
) -> int | None:
    for offset in (
        right.start + relative_offset for relative_offset in right.ids_before
    ):
        if offset + margin > left.stop:
            break
        if offset - left.start in left.ids_before and all(
            map(_is_normalisation_stable, text[offset - 1 : offset + _LOOKAHEAD])
        ):
            return offset
    return None


def _is_normalisation_stable(character: str) -> bool:
    """Return whether normalisation never reorders this character or composes it with a preceding one.

    Unassigned code points are treated as unstable because a future Unicode version could make them combining.
    """
    return (
        not unicodedata.category(character).startswith(("M", "Cn"))
        and ord(character) not in _JAMO
    )
