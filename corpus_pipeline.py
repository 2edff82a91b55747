"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data folder with the labels and the benchmark. The classifiers are trained on that
folder's labelled documents, so a document's score does not depend on the rest of the stage's input. All stages
but the last preserve their input columns, whatever their names, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.llm import queries
from barloom.llm.columns import filter_by
from barloom.llm.decontamination import find_contamination
from barloom.llm.quality import add_quality_score
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.toxicity import add_toxicity_score
from barloom.workspace import new_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    NULL text is treated as empty, and duplicates get the same result. Long texts are scored in full.
    """
    model = queries.train_quality_classifier(spark, sf_dir)
    return filter_by(
        docs,
        lambda texts: add_quality_score(texts, model),
        col("score") >= queries.MIN_QUALITY,
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects.

    NULL and empty texts are kept, and duplicates get the same result. Long texts are scanned in full.
    """
    model = queries.train_toxicity_classifier(spark, sf_dir)
    return filter_by(
        docs,
        lambda texts: add_toxicity_score(texts, model),
        col("score") < queries.MAX_TOXICITY,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of near duplicates.

    Texts without words form one group, and exact duplicates collapse to one row. Fingerprints use
    every shingle, regardless of text length.
    """
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text, regardless of length.

    NULL and empty texts are kept, and duplicates get the same result.
    """
    benchmark_df = queries.read_text_table(spark, sf_dir, "benchmark")

    def flag_contamination(texts: DataFrame) -> DataFrame:
        return find_contamination(texts, benchmark_df, window=queries.BENCHMARK_WINDOW)

    return filter_by(docs, flag_contamination, ~col("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded text.

    NULL and empty texts produce no tokens, duplicate rows are preserved, and long texts are never truncated.
    """
    return queries.tokenize(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared folder."""
    work_dir = new_work_folder(spark, "corpus")
    docs = queries.read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs
