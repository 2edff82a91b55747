import base64
import hashlib
import os
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from barloom.llm import queries
from barloom.queries.sql import load_statement
from tests.llm import plain_scores, plain_versions

QUERIES = [
    queries.divergence_rules,
    queries.pseudo_likelihoods,
    queries.token_digests,
    queries.quality_scores,
    queries.archive_round_trip,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.shuffled_shards,
    queries.simhash_groups,
    queries.embedding_clusters,
    queries.token_counts,
    queries.token_alignments,
]
CLASSIFIERS = [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.divergence_rules, "text_counts"),
        (queries.benchmark_overlap, "benchmark_overlap"),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(name, queries.SQL_FOLDER))
        assert sorted(
            query(spark, corpus_dir).select(expected.columns).collect()
        ) == sorted(expected.fetchall())


@pytest.mark.parametrize("query", [queries.divergence_rules, queries.shuffled_shards])
def test_divergence_and_sharding_use_no_python_udfs(spark, corpus_dir, query):
    assert not any(
        keyword in physical_plan(query(spark, corpus_dir))
        for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.token_digests,
        queries.quality_scores,
        queries.benchmark_overlap,
        queries.token_counts,
    ],
)
def test_filtered_query_evaluates_udf_once_without_shuffle(spark, corpus_dir, query):
    df = query(spark, corpus_dir)
    plan = physical_plan(df.where(df[df.columns[-1]].isNotNull()))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_token_digests(spark, corpus_dir, corpus, public_encoder):
    def compute_digests(text: str) -> tuple:
        ids = public_encoder.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text or ""))
        for doc_id, text in sorted(corpus.items())
    ]
    assert sorted(queries.token_digests(spark, corpus_dir).collect()) == expected


def test_archive_round_trip(spark, corpus_dir):
    expected, first_id_by_payload = [], {}
    for page in (
        pq.read_table(f"{corpus_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = (page["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.get(payload)
        first_id_by_payload.setdefault(payload, page["page_id"])
        expected.append(
            (
                page["page_id"],
                len(payload),
                digest,
                "response" if original_id is None else "revisit",
                original_id,
            )
        )
    assert sorted(queries.archive_round_trip(spark, corpus_dir).collect()) == [
        (*row, None) for row in expected
    ]


def test_shuffled_shards(spark, corpus_dir, corpus):
    rows = sorted(queries.shuffled_shards(spark, corpus_dir).collect())
    contents = [
        (doc_id, (text or "").encode()) for doc_id, text in sorted(corpus.items())
    ]
    assert [row[:4] for row in rows] == [
        (key, len(data) + 16, zlib.crc32(data), "rows") for key, data in contents
    ]
    assert sorted(row.slot * 40 + row.shard for row in rows) == list(range(len(corpus)))


def test_shards_and_slots_match_reference_feistel_cipher(spark, corpus_dir, corpus):
    positions = [
        plain_versions.feistel_position(index, len(corpus))
        for index in range(len(corpus))
    ]
    rows = sorted(queries.shuffled_shards(spark, corpus_dir).collect())
    assert [(row.slot, row.shard) for row in rows] == [
        divmod(position, 40) for position in positions
    ]


def test_quality_scores(spark, corpus_dir, corpus):
    model = queries.train_quality_classifier(spark, corpus_dir)
    expected = {
        doc_id: plain_scores.score_quality(text, model)
        for doc_id, text in corpus.items()
    }
    actual_df = queries.quality_scores(spark, corpus_dir).select("doc_id", "score")
    assert dict(actual_df.collect()) == pytest.approx(expected)


def test_simhash_groups(spark, corpus_dir, corpus):
    fingerprints = {
        doc_id: plain_versions.compute_simhash(text) for doc_id, text in corpus.items()
    }
    component_ids = plain_versions.hamming_components(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(corpus)
    ]
    assert sorted(queries.simhash_groups(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize(("query", "label"), CLASSIFIERS)
def test_classifier_is_accurate_on_both_held_out_classes(spark, query, label):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    held_out_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    )
    # Junk documents inherit the toxic label of their source text, even if none of its insults remain.
    positive_rates = dict(
        held_out_df.where(f"'{label}' = 'quality' OR quality >= toxic")
        .groupBy(label)
        .avg("predicted")
        .collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.95


@pytest.mark.parametrize(("query", "label"), CLASSIFIERS)
def test_scores_do_not_depend_on_held_out_labels_or_metadata(
    spark, corpus_dir, tmp_path, query, label
):
    labels, docs = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("labels", "documents")
    )
    flipped_label_expr = (
        f"IF(crc32(string(doc_id)) % 5 = 0, 1 - {label}, {label}) AS {label}"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(query(spark, corpus_dir).collect())
    assert sorted(query(spark, str(tmp_path)).collect()) == rows
    assert all(
        0 <= row.score <= 1
        and row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in rows
    )


def test_divergence_rules_keep_good_documents_and_drop_junk(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored_df = queries.divergence_rules(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    filter_results_df = scored_df.where("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    pass_rates = dict(filter_results_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
