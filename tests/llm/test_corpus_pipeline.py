import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from barloom.llm import queries
from tests.llm import plain_scores, plain_versions
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    collect_ordered_column,
    generate_prose,
)


def test_each_stage_filters_previous_stage_output(
    spark, corpus_dir, corpus, public_encoder
):
    def get_positive_ids(query) -> set[int]:
        return {
            row.doc_id
            for row in query(spark, corpus_dir).where("predicted = 1").collect()
        }

    items = [
        tuple(item.values())
        for item in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    high_quality_ids = get_positive_ids(queries.quality_scores)
    non_toxic_ids = high_quality_ids - get_positive_ids(queries.toxicity_scores)
    fingerprints = {
        doc_id: plain_versions.compute_simhash(corpus[doc_id])
        for doc_id in non_toxic_ids
    }
    deduplicated_ids = set(plain_versions.hamming_components(fingerprints, 4).values())
    clean_ids = {
        doc_id
        for doc_id in deduplicated_ids
        if not plain_versions.contamination(corpus[doc_id], items, 10)[1]
    }
    assert (
        set(corpus) > high_quality_ids > non_toxic_ids > deduplicated_ids > clean_ids
        and len(clean_ids) > len(corpus) / 2
    )

    encoded = [
        (row.doc_id, row.token_ids)
        for row in sorted(corpus_pipeline.run(spark, corpus_dir).collect())
    ]
    assert encoded == [
        (doc_id, public_encoder.encode_ordinary(corpus[doc_id] or ""))
        for doc_id in sorted(clean_ids)
    ]


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_nulls_duplicates_and_conflicting_columns(
    spark, corpus_dir, stage
):
    column_names = [
        *CONFLICTING_COLUMN_NAMES,
        "score",
        "hits",
        "fingerprint",
        "component_id",
        "contaminated",
        "document",
        "token_ids",
    ]
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = docs.union(docs.where("doc_id % 3 = 0")).union(
        spark.createDataFrame([(None,) * 5], docs.schema)
    )
    docs = docs.withColumns({name: lit(name) for name in column_names})
    result_df = stage(spark, docs, corpus_dir)
    if stage is corpus_pipeline.encode:
        assert result_df.where("size(token_ids) = n_tokens").count() == docs.count()
    else:
        output_rows = result_df.collect()
        assert (
            result_df.dtypes == docs.dtypes
            and len(output_rows) > 150
            and set(output_rows) < set(docs.collect())
        )


def test_stages_do_not_truncate_long_texts(spark, corpus_dir, public_encoder):
    def get_retained_ids(stage, *texts: str) -> list[int]:
        return collect_ordered_column(
            stage(spark, make_documents(spark, list(texts)), corpus_dir).drop("text"),
            "doc_id",
        )

    long_text = generate_prose(1, 200_000)
    model = queries.train_toxicity_classifier(spark, corpus_dir)
    passage = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"][0].as_py()
    is_high_quality = (
        plain_scores.score_quality(
            long_text, queries.train_quality_classifier(spark, corpus_dir)
        )
        >= queries.MIN_QUALITY
    )
    assert (
        get_retained_ids(corpus_pipeline.keep_good_quality, long_text)
        == [0] * is_high_quality
    )
    filler = " ".join(map(str, range(200_000)))
    assert get_retained_ids(
        corpus_pipeline.drop_toxic,
        filler,
        f"{filler} {' '.join(model.lexicon.terms * 9)}",
    ) == [0]
    assert get_retained_ids(
        corpus_pipeline.keep_one_of_each_group,
        long_text,
        f"{long_text} more",
        f"{long_text} {filler}",
    ) == [0, 2]
    assert get_retained_ids(
        corpus_pipeline.drop_contaminated, filler, f"{filler} {passage}"
    ) == [0]
    [encoded] = corpus_pipeline.encode(
        spark, make_documents(spark, [long_text]), corpus_dir
    ).collect()
    assert encoded.token_ids == public_encoder.encode_ordinary(long_text)
