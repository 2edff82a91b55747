import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.errors import InputError
from barloom.llm.bpe import Tokenizer, decode_ids, encode_texts
from barloom.llm.merge_tree import NO_TOKEN, merge_in_lockstep, merge_single_piece
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered_column,
    generate_prose,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def test_token_ids_match_public_encoder_and_round_trip(
    spark, tokenizer, public_encoder
):
    long_word = "".join(random.Random(1).choices("abcdeé", k=30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 20_000),
        long_word,
        " " * 5000 + "x",
        "9" * 1001,
    ]
    round_trip_df = decode_ids(
        encode_texts(make_documents(spark, texts), tokenizer), tokenizer
    )
    assert collect_ordered_column(round_trip_df, "token_ids") == [
        public_encoder.encode_ordinary(text or "") for text in texts
    ]
    assert collect_ordered_column(round_trip_df, "decoded") == [
        (text or "").encode() for text in texts
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x52F)) | st.text("ab 'sl\n1."),
        min_size=1,
        max_size=40,
    )
)
def test_arbitrary_texts_match_public_encoder(tokenizer, public_encoder, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(public_encoder.encode_ordinary, texts)
    )


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenization_matches_public_encoder_for_every_character(
    tokenizer, public_encoder, plane
):
    characters = [
        chr(code)
        for code in range(plane << 16, (plane + 1) << 16)
        if not 0xD800 <= code <= 0xDFFF
    ]
    # An apostrophe attaches to a preceding symbol but starts a new piece after a letter or digit.
    texts = [
        "'s".join(characters[start : start + 256]) + "'s"
        for start in range(0, len(characters), 256)
    ]
    actual = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != public_encoder.encode_ordinary(text)
    ] == []


def test_leftmost_pair_merges_first_on_ties():
    tokenizer = Tokenizer.of(BYTE_VOCAB | {b"aa": 256})
    assert tokenizer.encode(pa.array(["aaa", "aaaaa"])).to_pylist() == [
        [256, 97],
        [256, 256, 97],
    ]


def test_in_vocabulary_piece_is_one_token_even_without_merge_path():
    tokenizer = Tokenizer.of(BYTE_VOCAB | {b"abc": 256})
    assert tokenizer.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [256],
        [97, 98, 99, 100],
    ]


def test_lockstep_merge_matches_sequential_merge(tokenizer):
    rng = np.random.default_rng(0)
    pieces = tokenizer.byte_ids[rng.choice(list(b"theran"), (200, 32))]
    pieces[np.arange(32) >= rng.integers(1, 32, (200, 1))] = NO_TOKEN
    expected = [
        merge_single_piece(piece, tokenizer.merges) for piece in pieces.tolist()
    ]
    assert merge_in_lockstep(pieces, tokenizer.merges).tolist() == expected


def test_lists_with_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [104, 300], [-1], [256], [0xC3]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id LONG, token_ids ARRAY<INT>"
    )
    decoded = collect_ordered_column(
        decode_ids(df, Tokenizer.of(BYTE_VOCAB | {b"aa": 257})), "decoded"
    )
    assert decoded == [b"hi", b"", None, None, None, None, None, b"\xc3"]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(InputError):
        Tokenizer.of({b"a": 0})
