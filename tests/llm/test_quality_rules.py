import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from barloom.llm import queries
from barloom.llm.divergence import LanguageReference, add_divergence, fit_references
from barloom.llm.text_counts import add_text_counts
from barloom.operators import distribution
from tests.llm import plain_scores, plain_versions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    COMMON_WORDS,
    make_documents,
    collect_ordered_column,
    generate_prose,
)


def translate_text(text: str) -> str:
    """Translate the text into a second synthetic language by prefixing its common words."""
    return re.sub(rf"\b({'|'.join(COMMON_WORDS)})\b", r"z\1", text)


def make_labelled_documents(spark, rows):
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    return spark.createDataFrame(indexed_rows, "doc_id LONG, text STRING, lang STRING")


@pytest.fixture(scope="module")
def references(spark) -> list[LanguageReference]:
    rows = [(generate_prose(seed, 400), "aa") for seed in range(30)]
    rows += [(translate_text(generate_prose(seed, 400)), "zz") for seed in range(20)]
    return fit_references(
        make_labelled_documents(
            spark, [*rows, ("rare", "qq"), (None, "aa"), ("no language", None)]
        ),
        common_words=8,
    )


def test_text_counts_match_python_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c",
        "a b c 1 a b c",
        "a b 1 a b 10 a b 1",
        "x y " * 20_000,
        generate_prose(0, 20_000),
    ]
    rows = sorted(
        add_text_counts(make_documents(spark, texts))
        .where("n_repeat_words >= 0")
        .collect()
    )
    assert [row[2:] for row in rows] == list(map(plain_versions.text_counts, texts))


def test_references_contain_common_words_per_language(references):
    assert [reference.language for reference in references] == ["aa", "qq", "zz"]
    assert [reference.word_noise for reference in references] == pytest.approx(
        [1 / 12_000, 1, 1 / 8000], rel=1e-3
    )
    assert set(references[0].words) == set(COMMON_WORDS)
    assert references[0].word_shares[-1] == pytest.approx(0.7, abs=0.02)
    assert sum(references[1].class_shares) == pytest.approx(1)


def test_distances_are_jensen_shannon(spark):
    reference = LanguageReference(
        "aa",
        [0.7, 0.2, 0.05, 0.0, 0.04, 0.01],
        ["the", "a", "absent"],
        [0.1, 0.1, 0.1, 0.7],
    )
    text = "The the, a Éé 42 # " * 20
    row = add_divergence(
        make_labelled_documents(spark, [(text, "aa")]), [reference]
    ).first()
    assert row.class_distance == pytest.approx(
        plain_scores.distance([7, 6, 2, 2, 1, 1], reference.class_shares)
    )
    assert row.word_distance == pytest.approx(
        plain_scores.distance([2, 1, 0, 1], reference.word_shares)
    )


def test_flags_junk_and_wrong_language_but_not_clean_prose(spark, references):
    text = generate_prose(99, 300)
    # Deliberately corrupted variants of a synthetic text.
    junk = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(w for w in text.split() if len(w) > 4),
        translate_text(text),
    ]
    clean = [generate_prose(seed, 50 + seed) for seed in range(100)]
    scored_df = add_divergence(
        make_labelled_documents(spark, [(sample, "aa") for sample in junk + clean]),
        references,
    )
    assert collect_ordered_column(scored_df, "divergent") == [True] * len(junk) + [
        False
    ] * len(clean)


def test_unknown_language_falls_back_to_nearest_reference(spark, references):
    scored_df = add_divergence(
        make_labelled_documents(
            spark,
            [
                (generate_prose(99, 300), None),
                (translate_text(generate_prose(99, 300)), "xx"),
            ],
        ),
        references,
    )
    assert collect_ordered_column(scored_df, "reference_language") == ["aa", "zz"]
    assert collect_ordered_column(scored_df, "divergent") == [False, False]


def test_skips_scoring_for_short_texts_or_empty_references(spark, references):
    short_df = add_divergence(
        make_labelled_documents(spark, [(None, "aa"), ("", None), ("#### $$$$", "aa")]),
        references,
    )
    unmatched_df = add_divergence(
        make_labelled_documents(spark, [("#" * 999, "aa")]), []
    )
    assert Counter(row[3:] for row in short_df.union(unmatched_df).collect()) == {
        (None, None, None, False): 4
    }


def test_unlabelled_corpus_fits_single_reference(spark):
    docs = make_documents(
        spark, [generate_prose(seed, 200) for seed in range(12)]
    ).withColumn("lang", lit(None))
    [reference] = fit_references(docs, common_words=8)
    assert reference.language is None and set(reference.words) == set(COMMON_WORDS)
    assert add_divergence(docs, [reference]).where("word_distance < 0.2").count() == 12


def test_many_languages_each_use_their_own_reference(spark):
    # Synthetic languages, each with a one-word vocabulary.
    words = [
        "word" + "".join("abcdefghij"[int(digit)] for digit in f"{index:03}")
        for index in range(300)
    ]
    docs = make_labelled_documents(
        spark, [(f"{word} " * 60, word) for word in words] * 10
    )
    scored_df = add_divergence(docs, fit_references(docs))
    assert (
        scored_df.where(
            "reference_language = lang AND word_distance = 0 AND NOT divergent"
        ).count()
        == 3000
    )


def test_labelled_language_without_reference_uses_only_character_distance(
    spark, references
):
    # A third synthetic language, and a deliberately corrupted variant of it.
    text = translate_text(generate_prose(99, 300)).replace("z", "q")
    docs = make_labelled_documents(
        spark, [(text, "xx"), (text.replace(" ", "### "), "xx"), (text, None)]
    )
    rows = sorted(add_divergence(docs, references).collect())
    assert [(row.divergent, row.word_distance is None) for row in rows] == [
        (False, True),
        (True, True),
        (True, False),
    ]


def test_word_distance_threshold_accounts_for_small_sample_size(spark):
    docs = make_labelled_documents(
        spark,
        [(generate_prose(seed, 300), "aa") for seed in range(8)]
        + [(translate_text(generate_prose(8, 300)), "aa")],
    )
    [reference] = fit_references(docs)
    rows = sorted(add_divergence(docs, [reference]).collect())
    assert [(row.reference_language, row.divergent) for row in rows] == [
        ("aa", False)
    ] * 8 + [("aa", True)]
    assert not any(
        collect_ordered_column(
            add_divergence(docs, [replace(reference, word_noise=0.1)]), "divergent"
        )
    )


def test_nearest_reference_breaks_ties_by_name_and_ignores_empty_vocabulary(
    spark, references
):
    [empty_vocab_reference] = fit_references(
        make_labelled_documents(spark, [("1234", "00")])
    )
    tied_references = [
        replace(references[0], language=language) for language in ("bb", "ab", "cc")
    ]
    scored_df = add_divergence(
        make_labelled_documents(spark, [(generate_prose(99, 300), None)]),
        [*tied_references, empty_vocab_reference],
    )
    assert scored_df.first().reference_language == "ab"


def test_results_unchanged_when_references_exceed_broadcast_limit(
    spark, references, monkeypatch
):
    texts = [generate_prose(99, 300), translate_text(generate_prose(99, 300)), None]
    docs = make_labelled_documents(
        spark,
        [(text, language) for text in texts for language in ("aa", "zz", "xx", None)],
    )
    expected = sorted(add_divergence(docs, references).collect())
    monkeypatch.setattr(distribution, "BROADCAST_LIMIT_BYTES", 700)
    scored_df = add_divergence(docs, references)
    assert (
        sorted(scored_df.collect()) == expected
        and "Subquery" not in scored_df._jdf.queryExecution().toString()
    )


def test_divergence_query_matches_python_implementation(spark, corpus_dir):
    docs = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected = plain_scores.compute_divergence_results(docs["text"], docs["lang"])
    for row, expected_row in zip(
        sorted(queries.divergence_rules(spark, corpus_dir).collect()),
        expected,
        strict=True,
    ):
        assert row[-4:] == pytest.approx(expected_row, abs=1e-3)
    assert {expected_row[0] for expected_row in expected if expected_row[3]} == {
        True,
        False,
    }
