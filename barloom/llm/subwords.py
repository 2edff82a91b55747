"""Picklable wrappers around ``tokenizers`` and ``sentencepiece`` for use in Spark tasks.

Only tokenizers that encode each word independently are supported. Their tokens never cross a space that follows
a visible character, so text can be split there into *segments* and each distinct segment encoded once.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from barloom.errors import InputError
from barloom.llm.texts import (
    SPACE,
    binary_array,
    slice_by_size,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

SPACE_MARK = "▁"

# JSON tokenizer steps known to process each word independently, with the settings required for that to hold.
_NORMALISING_STEPS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_STEP = {"type": "ByteLevel", "add_prefix_space": False}

# Non-ASCII whitespace is matched by the last two bytes of its UTF-8 encoding.
_MULTIBYTE_SPACES = [
    chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()
] + ["᠎", SPACE_MARK]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES
]
# The libraries store much more than an id per token, so use small batches to limit memory usage.
_BYTES_PER_CALL = 4096
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class SubwordTokenizer(ABC):
    """A serialised tokenizer definition from which each task lazily builds the underlying tokenizer."""

    definition: bytes

    def __getstate__(self) -> dict:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @property
    @abstractmethod
    def prefix(self) -> str:
        """The string the tokenizer prepends to non-empty text."""

    @property
    @abstractmethod
    def longest_special(self) -> int:
        """The length of the longest special token string recognised in input text."""

    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""

    @abstractmethod
    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        """Return the token ids for each segment of a text that already includes ``prefix``."""

    @abstractmethod
    def encode_with_offsets(self, text: str) -> tuple[list[int], dict[int, int]]:
        """Return the token ids and a map from character offset to token index for each word start after the first."""


@dataclass(frozen=True)
class JsonTokenizer(SubwordTokenizer):
    """A byte-level tokenizer backed by ``tokenizers``. It never inserts tokens, truncates or pads.

    Special token strings are encoded as special tokens if ``special_strings`` is set, and as plain text otherwise.
    """

    special_strings: bool = True
    prefix = ""

    def __post_init__(self) -> None:
        config = json.loads(self.definition)
        first, *rest = [*_flatten_steps(config["pre_tokenizer"])] or [{}]
        is_supported = (
            all(
                _matches_known_step(step, _NORMALISING_STEPS)
                for step in _flatten_steps(config["normalizer"])
            )
            and _matches_known_step(first, _SPLITTING_STEPS)
            and [_matches_known_step(step, [_BYTE_STEP]) for step in (first, *rest)]
            in ([True], [False, True])
            and all(map(_is_standalone_token, config["added_tokens"]))
            and not config["model"].get("dropout")
        )
        if not is_supported:
            raise InputError(
                "The tokenizer has steps that are not known to work on bytes, word by word."
            )

    @cached_property
    def longest_special(self) -> int:
        added_tokens = self._library.get_added_tokens_decoder().values()
        return max((len(token.content) for token in added_tokens), default=0)

    def token_bytes(self) -> pa.Array:
        # The vocabulary maps printable bytes to themselves and the rest, in order, to code points from U+0100.
        printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
        byte_decoder = dict(
            enumerate(sorted(set(range(0x100)) - set(printable)), 0x100)
        )
        tokens = map(
            self._library.id_to_token,
            range(max(self._library.get_vocab().values()) + 1),
        )
        vocab_bytes = [
            (token or "").translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]
        return pa.array(vocab_bytes, pa.large_binary())

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]

    def encode_with_offsets(self, text: str) -> tuple[list[int], dict[int, int]]:
        encoding = self._library.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        word_starts = (
            i
            for i, (previous, current) in enumerate(pairwise(encoding.word_ids), 1)
            if previous != current
        )
        # Normalisation can expand one character into two words; the second has no offset of its own.
        return encoding.ids, {
            offsets[i][0]: i for i in word_starts if offsets[i - 1][1] <= offsets[i][0]
        }

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Spark allocates one core per task, but the library defaults to one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        tokenizer.encode_special_tokens = not self.special_strings
        return tokenizer


@dataclass(frozen=True)
class PieceTokenizer(SubwordTokenizer):
    """A ``sentencepiece`` model that prepends a space and otherwise leaves the text unchanged."""

    prefix = " "
    longest_special = 0

    def __post_init__(self) -> None:
        probe = "A  ﬁ\té \U0010ffff "
        vocab_bytes = self.token_bytes().to_pylist()
        if (
            b"".join(vocab_bytes[token_id] for token_id in self._library.encode(probe))
            != f" {probe}".encode()
        ):
            raise InputError(
                "The model must keep every byte of a text, and put a space before it."
            )
        if any(b" " in token.lstrip(b" ") for token in vocab_bytes):
            raise InputError("The model has pieces that reach across words.")

    def token_bytes(self) -> pa.Array:
        def decode_token(token_id: int) -> bytes:
            piece = self._library.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:-1])
                if self._library.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )

        return pa.array(
            map(decode_token, range(self._library.vocab_size())), pa.large_binary()
        )

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        encoded = self._library.encode(
            [segment.removeprefix(self.prefix) for segment in segments], num_threads=1
        )
        return [ids or [self._library.piece_to_id(SPACE_MARK)] for ids in encoded]

    def encode_with_offsets(self, text: str) -> tuple[list[int], dict[int, int]]:
        ids = self._library.encode(text)
        data, offsets = to_bytes_and_offsets(
            self._token_bytes.take(pa.array(ids, pa.int32()))
        )
        word_starts = 1 + np.flatnonzero(
            (data[offsets[1:-1]] == SPACE) & (data[offsets[1:-1] - 1] != SPACE)
        )
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)[
            offsets[word_starts]
        ] - len(self.prefix)
        return ids, dict(zip(char_offsets.tolist(), word_starts.tolist()))

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return self.token_bytes()

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.definition)


def read_tokenizer(path: str, *, special_strings: bool = True) -> SubwordTokenizer:
    """Load a tokenizer from a local ``.json`` or ``.model`` file. Executors need the library but not the file."""
    definition = Path(path).read_bytes()
    return (
        JsonTokenizer(definition, special_strings)
        if path.endswith(".json")
        else PieceTokenizer(definition)
    )


class SegmentEncoder:
    """An encoder that caches token ids per segment and matches the underlying tokenizer's output.

    The cache is cleared once its segments and token ids exceed roughly ``memory_bytes``.
    """

    def __init__(
        self, tokenizer: SubwordTokenizer, memory_bytes: int = 32 << 20
    ) -> None:
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._segments: list[pa.Array] = []
        self._ids: list[pa.Array] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = to_bytes_and_offsets(add_prefix(texts, self._tokenizer.prefix))
        boundaries = _segment_boundaries(data, offsets)
        segments = binary_array(data, boundaries).dictionary_encode()
        id_lists, positions = self._look_up(segments.dictionary)
        indices = positions[segments.indices.to_numpy()]
        starts = id_lists.offsets.to_numpy()
        lengths = np.diff(starts)[indices]
        return (
            id_lists.values.to_numpy()[concat_ranges(starts[indices], lengths)],
            lengths_to_offsets(lengths)[boundaries.searchsorted(offsets)],
        )

    def _look_up(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return token id lists for the distinct ``segments`` and each segment's index into those lists."""
        if (
            sum(chunk.nbytes for chunk in (*self._segments, *self._ids))
            > self._memory_bytes
        ):
            self._segments, self._ids = [], []
        hit_indices = pc.index_in(
            pa.chunked_array(self._segments, segments.type), segments
        )
        cached_ids = pa.chunked_array(self._ids, _TOKEN_IDS_TYPE).filter(
            hit_indices.is_valid()
        )
        positions = np.full(len(segments), -1)
        positions[hit_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        cache_misses = segments.filter(positions < 0)
        positions[positions < 0] = np.arange(len(cached_ids), len(segments))
        self._segments.append(cache_misses)
        self._ids.append(self._ask_library(cache_misses))
        return pa.concat_arrays([*cached_ids.chunks, self._ids[-1]]), positions

    def _ask_library(self, segments: pa.Array) -> pa.Array:
        strings = (
            segments.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        batches = slice_by_size(pc.binary_length(segments).to_numpy(), _BYTES_PER_CALL)
        encoded = (
            pa.array(self._tokenizer.encode_segments(strings[batch]), _TOKEN_IDS_TYPE)
            for batch in batches
        )
        return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *encoded])


def add_prefix(texts: pa.Array, prefix: str) -> pa.Array:
    """Prepend ``prefix`` to each non-empty text."""
    return (
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, prefix)
        )
        if prefix
        else texts
    )


def split_into_parts(text: pa.Array, part_bytes: int) -> Iterator[pa.Array]:
    """Split a single-text array at segment boundaries into parts of about ``part_bytes``.

    The space between parts is dropped; with it prepended, a part has the same tokens as in the full text.
    A trailing space stays in the last part so that no part is empty.
    """
    data, _ = to_bytes_and_offsets(text)
    boundaries = np.append(_segment_boundaries(data[:-1], np.array([0])), len(data))
    for span in slice_by_size(np.diff(boundaries), part_bytes):
        part = data[boundaries[span.start] + (span.start > 0) : boundaries[span.stop]]
        yield binary_array(part, np.array([0, len(part)])).cast(pa.string())


def _segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces that follow a visible character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] > SPACE)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte] = ~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step.get("normalizers") or step.get("pretokenizers") or []:
            yield from _flatten_steps(child)
    elif step:
        yield step


def _matches_known_step(step: dict, known_steps: tuple[dict, ...] | list[dict]) -> bool:
    return any(
        all(step.get(name) == value for name, value in settings.items())
        for settings in known_steps
    )


def _is_standalone_token(added: dict) -> bool:
    """Return whether an added token contains no spaces and is matched literally, regardless of context."""
    return " " not in added["content"] and not any(
        map(added.get, ("single_word", "lstrip", "rstrip", "normalized"))
    )
