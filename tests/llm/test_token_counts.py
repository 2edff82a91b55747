import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.errors import InputError
from barloom.llm import queries
from barloom.llm.queries import (
    BYTE_TOKENIZER_FILE,
    PIECE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    tokenizer_path,
)
from barloom.llm.subwords import (
    JsonTokenizer,
    SegmentEncoder,
    SubwordTokenizer,
    read_tokenizer,
)
from barloom.llm.token_counts import ChunkingConfig, add_token_counts, encode_in_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    make_documents,
    generate_prose,
)

TOKENIZER_FILES = [WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=15, max_size=120
).map("".join)


@cache
def tokenizer_of(name: str) -> SubwordTokenizer:
    return read_tokenizer(tokenizer_path(name))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(EDGE_CASE_TEXT_STRATEGY, st.integers(1, 30), st.integers(0, 30))
def test_chunked_encoding_matches_full_text_for_any_chunk_boundary(
    library_encoder, name, text, overlap, extra_chars
):
    chunks = encode_in_chunks(
        text, tokenizer_of(name), ChunkingConfig(overlap + extra_chars, overlap)
    )
    assert [token for chunk in chunks for token in chunk.ids] == library_encoder(name)(
        text
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(" a", max_size=3), max_size=4),
        max_size=4,
    ),
    st.integers(0, 3000),
)
def test_cached_segment_encoding_matches_full_text(
    library_encoder, name, batches, cache_bytes
):
    encoder = SegmentEncoder(tokenizer_of(name), cache_bytes)
    for texts in batches * 2:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == list(
            map(library_encoder(name), texts)
        )


@pytest.mark.parametrize(
    "obstacle", ["x" * 3000, " " * 3000, "e" + "̣́" * 1500, "!" * 3000]
)
def test_overlap_doubles_until_stable_offset_is_found(library_encoder, obstacle):
    text = f"{generate_prose(0, 200)} {obstacle} {generate_prose(1, 2000)}"
    chunks = list(
        encode_in_chunks(
            text, tokenizer_of(WORD_TOKENIZER_FILE), ChunkingConfig(500, 50)
        )
    )
    assert [chunk.widenings for chunk in chunks if chunk.widenings] == [6] and len(
        chunks
    ) > 20
    assert sum(len(chunk.ids) for chunk in chunks) == len(
        library_encoder(WORD_TOKENIZER_FILE)(text)
    )


def test_tokenizer_input_is_bounded_by_chunk_size_plus_overlap(monkeypatch):
    recorded_inputs = []
    original_encode = JsonTokenizer.encode_with_offsets
    monkeypatch.setattr(
        JsonTokenizer,
        "encode_with_offsets",
        lambda self, text: recorded_inputs.append(text) or original_encode(self, text),
    )
    text = "漢字かな。" * 20_000
    assert (
        len(
            list(
                encode_in_chunks(
                    text, tokenizer_of(WORD_TOKENIZER_FILE), ChunkingConfig(1000, 40)
                )
            )
        )
        == 100
    )
    assert max(map(len, recorded_inputs)) == 1040


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_edge_case_and_long_texts_without_truncation(
    spark, library_encoder, name
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|startoftext|>a<|endoftext|>",
        generate_prose(0, 200_000),
        "ab" * 100_000,
    ]
    rows = sorted(
        add_token_counts(make_documents(spark, texts), tokenizer_of(name))
        .drop("text")
        .collect()
    )
    assert [row.n_tokens for row in rows] == [
        len(library_encoder(name)(text or "")) for text in texts
    ]
    assert (
        rows[0][1:] == rows[1][1:] == (0, 1, 0)
        and rows[-2].n_chunks > 50
        and rows[-1].n_widenings > 0
    )


def test_token_counts_query_matches_tokenizer_library(
    spark, corpus_dir, corpus, library_encoder
):
    def compute_counts(text: str) -> tuple:
        n_tokens = len(library_encoder(WORD_TOKENIZER_FILE)(text))
        return len(text.encode()), n_tokens, n_tokens > 2048

    rows = sorted(queries.token_counts(spark, corpus_dir).collect())
    assert [row[:4] for row in rows] == [
        (doc_id, *compute_counts(text or "")) for doc_id, text in sorted(corpus.items())
    ]
    assert any(row.n_chunks > 1 for row in rows)


@pytest.mark.parametrize(
    "change",
    [
        {"pre_tokenizer": None},
        {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
    ],
)
def test_rejects_tokenizer_that_may_not_encode_words_independently(change):
    definition = (
        json.loads(Path(tokenizer_path(BYTE_TOKENIZER_FILE)).read_bytes()) | change
    )
    with pytest.raises(InputError, match="word by word"):
        JsonTokenizer(json.dumps(definition).encode())


def test_rejects_zero_chunk_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChunkingConfig(100, 0)
