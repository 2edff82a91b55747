"""Contract tests for how every document operator handles its input rows and columns."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from barloom.llm.alignment import add_link_agreement, align_tokens
from barloom.llm.bpe import encode_and_decode
from barloom.llm.decontamination import find_contamination
from barloom.llm.divergence import add_divergence, fit_references
from barloom.llm.pseudo_likelihood import (
    TrainingConfig,
    add_pseudo_likelihood,
    fit_masked_model,
)
from barloom.llm.quality import add_quality_score, fit_quality_model
from barloom.llm.queries import (
    BYTE_TOKENIZER_FILE,
    PIECE_TOKENIZER_FILE,
    tokenizer_path,
)
from barloom.llm.sharding import assign_shards
from barloom.llm.simhash import add_fingerprints
from barloom.llm.subwords import read_tokenizer
from barloom.llm.text_counts import add_text_counts
from barloom.llm.texts import SLICE_BYTES, WHITE_SPACE, Words, make_translation_table
from barloom.llm.token_counts import add_token_counts
from barloom.llm.toxicity import add_toxicity_score, fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    collect_ordered_column,
    generate_prose,
)
from tests.llm.plain_versions import split_on_whitespace


def add_labels(docs):
    return docs.withColumns({"quality": col("doc_id") % 2, "toxic": col("doc_id") % 2})


def load_tokenizer_pair():
    return [
        read_tokenizer(tokenizer_path(name))
        for name in (BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE)
    ]


# Each operator is keyed by the name of one of its output columns.
OPERATORS = {
    "n_symbols": lambda docs, _: add_text_counts(docs),
    "divergent": lambda docs, _: add_divergence(docs, fit_references(docs)),
    "n_tokens": lambda docs, _: add_pseudo_likelihood(
        docs, fit_masked_model(docs, training=TrainingConfig(epochs=1))
    ),
    "decoded": encode_and_decode,
    "score": lambda docs, _: add_quality_score(
        docs, fit_quality_model(docs, add_labels(docs))
    ),
    "contaminated": lambda docs, _: find_contamination(
        docs, docs.withColumn("item_id", col("doc_id"))
    ),
    "hits": lambda docs, _: add_toxicity_score(
        docs, fit_toxicity_model(docs, add_labels(docs))
    ),
    "shard": lambda docs, _: assign_shards(docs, 3),
    "fingerprint": lambda docs, _: add_fingerprints(docs),
    "n_chunks": lambda docs, _: add_token_counts(docs, load_tokenizer_pair()[0]),
    "n_best": lambda docs, _: add_link_agreement(
        align_tokens(docs, *load_tokenizer_pair())
    ),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_overwrites_output_column_and_preserves_rows_and_other_columns(
    spark, tokenizer, result
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (3, "same id"),
        (20, generate_prose(0, 300)),
    ] * 2
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING").coalesce(2)
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "lang": lit(None),
        "tags": expr("map('a', 1)"),
    }
    docs = docs.withColumns(extra_columns | {result: lit("stale")})
    actual = OPERATORS[result](docs, tokenizer)
    assert actual.columns[: len(docs.columns)] == docs.columns and len(
        set(actual.columns)
    ) == len(actual.columns)
    actual = actual.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(
        list(row[2 : 2 + len(CONFLICTING_COLUMN_NAMES)]) == CONFLICTING_COLUMN_NAMES
        for row in actual
    )
    assert all(row[result] not in (None, "stale") for row in actual)


def test_invalid_utf8_bytes_become_replacement_characters(spark, tokenizer):
    docs = spark.sql("SELECT 0 AS doc_id, string(X'61FF62') AS text")
    assert (
        encode_and_decode(docs, tokenizer).select("decoded").first()[0]
        == "a�b".encode()
    )


def test_texts_exceeding_slice_size_are_not_truncated_or_misaligned(spark):
    sizes = [3, SLICE_BYTES, 0, SLICE_BYTES // 4, SLICE_BYTES // 4, 7]
    benchmark = spark.createDataFrame([(1, "the end")], "item_id LONG, text STRING")
    result_df = find_contamination(
        make_documents(spark, ["a " * size + "the end" for size in sizes]), benchmark
    ).drop("text")
    assert collect_ordered_column(result_df, "hit_words") == [
        [size, size + 1] for size in sizes
    ]


def test_words_track_source_text_and_end_offset():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = Words.of(
        pa.array(["not part of it", *texts])[1:],
        make_translation_table(WHITE_SPACE, lower=False),
    )
    distinct_words, indices = words.distinct()
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert distinct_words.take(indices).to_pylist() == expected
    spans = zip(words.owners, words.ends - words.lengths, words.ends)
    assert [
        texts[text_index].encode()[start:end].decode()
        for text_index, start, end in spans
    ] == expected
