"""Queries that run the operators with production settings on the text tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size

from barloom.llm.additive_model import AdditiveModel
from barloom.llm.alignment import add_link_agreement, align_tokens
from barloom.llm.bpe import Tokenizer, encode_and_decode
from barloom.llm.clustering import KMeans, cluster_vectors
from barloom.llm.decontamination import find_contamination
from barloom.llm.divergence import add_divergence, fit_reference_table
from barloom.llm.pseudo_likelihood import add_pseudo_likelihood, fit_masked_model
from barloom.llm.quality import add_quality_score, fit_quality_model
from barloom.llm.sharding import assign_shards
from barloom.llm.simhash import near_duplicate_groups
from barloom.llm.subwords import read_tokenizer
from barloom.llm.text_counts import add_text_counts
from barloom.llm.token_counts import add_token_counts
from barloom.llm.toxicity import ToxicityModel, add_toxicity_score, fit_toxicity_model
from barloom.llm.warc_reader import index_captures, read_captures
from barloom.llm.warc_writer import write_archives
from barloom.operators.distribution import broadcast_if_small
from barloom.sources.tables import table_path
from barloom.workspace import new_work_folder

MIN_QUALITY = 0.3
MAX_TOXICITY = 0.5
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
BENCHMARK_WINDOW = 10
SHARDS = 40
# Per-document storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 16
EMBEDDING_DIMENSIONS = 64
TOPICS = KMeans(clusters=40, iterations=5, seed=2, scale=256)
CONTEXT_TOKENS = 2048
RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
# DuckDB SQL reference implementations of some of the queries.
SQL_FOLDER = Path(__file__).parent / "sql"

_CLUSTER_ROW_BYTES = 128


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_classifier(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the documents and training labels in ``data_dir``."""
    return fit_quality_model(
        read_text_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
    )


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the documents and training labels in ``data_dir``."""
    return fit_toxicity_model(
        read_text_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    tokenizer = Tokenizer.read(tokenizer_path(RANKS_FILE, tokenizer_dir))
    return encode_and_decode(docs.select("doc_id", "text"), tokenizer).selectExpr(
        "doc_id",
        "bigint(length(packed_ids) DIV 4) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag short or repetitive documents as ``base_failed``; the rest are ``kept`` if typical of their language."""
    docs = read_text_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return add_divergence(add_text_counts(docs), fit_reference_table(docs)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "NOT (base_failed OR divergent) AS kept",
        "reference_language",
        "class_distance",
        "word_distance",
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the corpus."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return add_pseudo_likelihood(docs, fit_masked_model(docs), keep_text=False)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests to verify its token ids and the encode/decode round trip."""
    return tokenize(read_text_table(spark, data_dir, "documents")).drop("token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold to be kept."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return add_quality_score(docs, train_quality_classifier(spark, data_dir)).select(
        *_prediction_columns(MIN_QUALITY)
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared work directory, read them back and return their metadata."""
    path = new_work_folder(spark, "archives")
    write_archives(read_text_table(spark, data_dir, "pages"), path)
    return index_captures(read_captures(spark, path)).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(refers_to) AS refers_to",
        "fault",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with the count and digest of the matching items."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(
        docs, read_text_table(spark, data_dir, "benchmark"), window=BENCHMARK_WINDOW
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, whether it meets the threshold to be dropped, and its hit count."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = add_toxicity_score(docs, train_toxicity_classifier(spark, data_dir))
    return scored.select(
        *_prediction_columns(MAX_TOXICITY), size("hits").alias("n_hits")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count. Duplicate texts are shuffled like any others."""
    content = coalesce(col("text"), lit("")).cast("binary")
    docs = read_text_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "position",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the minimum id in its near-duplicate group."""
    docs = read_text_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's cluster, squared distance, cluster and total inertia, and centroid digest."""
    result = cluster_vectors(
        read_text_table(spark, data_dir, "embeddings"), EMBEDDING_DIMENSIONS, TOPICS
    )
    clusters = result.clusters.selectExpr(
        "cluster",
        "cluster_inertia",
        "inertia",
        "sha2(array_join(centroid, ','), 256) AS centroid_sha256",
    )
    assignments = result.members.join(
        broadcast_if_small(clusters, TOPICS.clusters, _CLUSTER_ROW_BYTES), "cluster"
    )
    return assignments.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte, token and processed chunk counts, and whether it exceeds the context window."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return add_token_counts(
        docs, read_tokenizer(tokenizer_path(WORD_TOKENIZER_FILE))
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
        "n_widenings",
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and return group, link and link-frequency statistics."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    byte_tokenizer = read_tokenizer(
        tokenizer_path(BYTE_TOKENIZER_FILE), special_strings=False
    )
    piece_tokenizer = read_tokenizer(tokenizer_path(PIECE_TOKENIZER_FILE))
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(
        docs,
        byte_tokenizer,
        piece_tokenizer,
        fields=[*count_cols, "groups", "id_pairs"],
    ).selectExpr(
        "doc_id",
        *count_cols,
        "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
        "id_pairs",
    )
    return add_link_agreement(aligned).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "labels").where(~is_held_out())


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        is_held_out().alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
