import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.alignment import add_link_agreement, align_tokens, count_id_pairs
from barloom.llm.galloping import galloping_search
from barloom.llm.queries import (
    BYTE_TOKENIZER_FILE,
    PIECE_TOKENIZER_FILE,
    tokenizer_path,
)
from barloom.llm.subwords import split_into_parts, read_tokenizer
from barloom.operators import distribution
from tests.llm import plain_versions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    make_documents,
    collect_ordered_column,
    generate_prose,
)


@pytest.fixture(scope="module")
def both():
    names = BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE
    return [
        read_tokenizer(tokenizer_path(name), special_strings=False) for name in names
    ]


@pytest.fixture(scope="module")
def plainly_aligned(library_encoder, public_encoder):
    """Return a reference aligner that maps a text to (A IDs, B IDs, groups, links) using library tokenizers and a byte scan."""
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_TOKENIZER_FILE)
    )

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes([int(piece[1:-1], 16)])
            if piece.startswith("<0x")
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> tuple:
        a_ids = library_encoder(BYTE_TOKENIZER_FILE, False)(f" {text}")
        b_ids = sp_processor.encode(text or "")
        token_bytes = public_encoder.decode_tokens_bytes(a_ids), [
            piece_to_bytes(sp_processor.id_to_piece(token)) for token in b_ids
        ]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return [], [], [], []
        return (
            a_ids,
            b_ids,
            *plain_versions.alignment(
                *(list(map(len, tokens)) for tokens in token_bytes)
            ),
        )

    return align


def format_alignment(
    a_ids: list[int], b_ids: list[int], groups: list[tuple[slice, slice]]
) -> str:
    return ";".join(
        f"{','.join(map(str, a_ids[a_span]))}|{','.join(map(str, b_ids[b_span]))}"
        for a_span, b_span in groups
    )


def compute_agreement_counts(alignments: list[tuple]) -> list[tuple[int, int]]:
    pairs_by_doc = [
        [(a_ids[i], b_ids[j]) for i, j in links]
        for a_ids, b_ids, _, links in alignments
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in pairs_by_doc
    ]


@given(st.sets(st.integers(0, 400)), st.sets(st.integers(0, 400)))
def test_galloping_search_returns_rank_of_each_value(shorter, longer):
    shorter, longer = sorted(shorter), sorted(longer | {400})
    ranks = galloping_search(np.array(shorter, int), np.array(longer))
    assert ranks.tolist() == [
        sum(other < value for other in longer) for value in shorter
    ]


def test_groups_and_links_match_reference_alignment(spark, both, plainly_aligned):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        "a▁b",
        generate_prose(0, 200_000),
        "=" * 50_000,
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(400)
    ]
    rows = (
        align_tokens(make_documents(spark, texts), *both)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert len(rows) == len(texts) and {
        np.sign(row["n_a"] - row["n_b"]) for row in rows
    } == {-1, 0, 1}
    for row in rows:
        a_ids, b_ids, groups, links = plainly_aligned(row["text"])
        assert [row[name] for name in ("n_a", "n_b", "n_groups", "n_links")] == list(
            map(len, (a_ids, b_ids, groups, links))
        )
        assert (row["a_ids"], row["b_ids"], row["groups"]) == (
            a_ids,
            b_ids,
            format_alignment(a_ids, b_ids, groups),
        )
        assert row["group_lasts"] == [
            {"a": a_span.stop - 1, "b": b_span.stop - 1} for a_span, b_span in groups
        ]
        assert row["links"] == [{"a": i, "b": j} for i, j in links]
        pair_counts = Counter((a_ids[i], b_ids[j]) for i, j in links)
        assert [tuple(pair.values()) for pair in row["id_pairs"]] == [
            (*pair, pair_counts[pair]) for pair in sorted(pair_counts)
        ]


@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1).map("".join),
    st.integers(1, 20),
)
def test_split_into_parts_round_trips_without_empty_parts(text, part_bytes):
    parts = [part[0].as_py() for part in split_into_parts(pa.array([text]), part_bytes)]
    assert " ".join(parts) == text and all(parts)


def test_part_exceeds_target_size_by_at_most_one_word():
    text = generate_prose(0, 20_000)
    sizes = [
        len(part[0].as_buffer()) for part in split_into_parts(pa.array([text]), 1000)
    ]
    assert max(sizes) <= 1000 + max(map(len, text.encode().split(b" ")))


@pytest.mark.parametrize("part_bytes", [1, 25])
def test_alignment_is_independent_of_part_size(spark, both, part_bytes):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "a ",
        " a  b ",
        "12 12 12 12 12 12 12 12 12 12",
        "spelled but for its last word a▁b",
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(100)
    ] + [generate_prose(0, 100)] * 2
    docs = make_documents(spark, texts).coalesce(1)
    chunked_df = align_tokens(docs, *both, part_bytes=part_bytes)
    assert sorted(chunked_df.collect()) == sorted(align_tokens(docs, *both).collect())


def test_texts_that_fail_tokenizer_round_trip_have_no_tokens(spark, both):
    aligned_df = align_tokens(
        make_documents(spark, [None, "", "a▁b"]),
        *both,
        fields=["n_a", "n_b", "groups", "id_pairs"],
    )
    assert {row[2:] for row in add_link_agreement(aligned_df).collect()} == {
        (0, 0, "", 0, 0)
    }


def test_pairs_count_once_per_row_and_all_ties_are_marked_best(spark, both):
    # Tokenizer A encodes " 12" as one token; tokenizer B emits one for the space and one per digit.
    aligned_df = align_tokens(make_documents(spark, ["12 12", "12 12", "12"]), *both)
    assert [row[2:] for row in count_id_pairs(aligned_df).collect()] == [(3, True)] * 3
    agreement_df = add_link_agreement(aligned_df)
    assert (
        collect_ordered_column(agreement_df, "n_best"),
        collect_ordered_column(agreement_df, "count_sum"),
    ) == ([6, 6, 3], [18, 18, 9])


@pytest.mark.parametrize(
    "broadcast_bytes", [distribution.BROADCAST_LIMIT_BYTES, 100_000, 0]
)
def test_query_matches_reference_regardless_of_broadcast_limit(
    spark, corpus_dir, corpus, plainly_aligned, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(distribution, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    alignments = [plainly_aligned(text) for _, text in sorted(corpus.items())]
    digests = [
        groups and hashlib.sha256(groups.encode()).hexdigest()
        for groups in (format_alignment(*x[:3]) for x in alignments)
    ]
    expected = zip(
        sorted(corpus), alignments, compute_agreement_counts(alignments), digests
    )
    rows = sorted(queries.token_alignments(spark, corpus_dir).collect())
    assert rows == [
        (doc_id, *map(len, alignment), *agreement, digest)
        for doc_id, alignment, agreement, digest in expected
    ]
