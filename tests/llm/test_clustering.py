import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from barloom.llm import queries
from barloom.llm.clustering import KMeans, cluster_vectors
from barloom.llm.va_file import CentroidSearch, QuantizationGrid
from barloom.operators import distribution
from tests.llm import plain_versions
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES

VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def make_blobs(count: int, dimensions: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(5, dimensions))
    return list(
        enumerate(
            (
                centres[rng.integers(5, size=count)]
                + rng.normal(0, 0.3, (count, dimensions))
            ).tolist()
        )
    )


@pytest.mark.parametrize("bits", [1, 3, 6, 8])
def test_quantized_distance_bounds_contain_exact_distances(bits):
    rng = np.random.default_rng(bits)
    vectors = rng.integers(-99, 100, (500, 7))
    centroids = rng.integers(-150, 150, (9, 7))
    inner_edges = np.sort(rng.integers(-99, 100, (7, 2**bits - 1)))
    grid = QuantizationGrid(
        np.column_stack([np.full(7, -99), inner_edges, np.full(7, 100)])
    )
    compressed = grid.compress(vectors)
    assert compressed.shape == (500, -(-7 * bits // 8))
    lower, upper = CentroidSearch(grid, centroids).intervals(compressed)
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()


def test_more_quantization_bits_fetch_fewer_vectors_with_same_results(
    spark, many_partitions
):
    rows, fetch_counts = make_blobs(600, 8), []
    expected, centroids = plain_versions.k_means(
        rows, 8, clusters=5, iterations=2, seed=1
    )
    for bits, num_partitions in ((1, 1), (6, 3)):
        vectors = spark.createDataFrame(rows, VECTOR_SCHEMA).repartition(num_partitions)
        result = cluster_vectors(
            vectors, 8, KMeans(clusters=5, iterations=2, seed=1, bits=bits)
        )
        assert sorted(result.members.drop("fetched").collect()) == expected
        assert [row.centroid for row in sorted(result.clusters.collect())] == centroids
        fetch_counts.append(result.members.where("fetched").count())
    assert fetch_counts[0] > 550 and 0 < fetch_counts[1] < 200


def test_handles_ties_duplicates_null_ids_and_conflicting_columns_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(distribution, "BROADCAST_LIMIT_BYTES", 0)
    rows = [
        (None, [0.0, 0.0]),
        (1, [-0.01, 0.0]),
        (2, [-0.01, 0.0]),
        (3, [0.01, 0.0]),
        (4, None),
        (5, [1.0]),
    ] * 2
    column_names = [
        *CONFLICTING_COLUMN_NAMES,
        "vector",
        "given",
        "cells",
        "cluster",
        "distance",
        "share",
    ]
    vectors = (
        spark.createDataFrame(rows, VECTOR_SCHEMA)
        .coalesce(2)
        .withColumns({name: lit(name) for name in column_names})
    )
    result = cluster_vectors(vectors, 2, KMeans(clusters=40, iterations=1))
    expected, _ = plain_versions.k_means(rows, 2, clusters=40, iterations=1, seed=0)
    assert Counter(result.members.drop("fetched").collect()) == Counter(expected)
    assert sorted(row.size for row in result.clusters.collect()) == [0] * 5 + [2, 2, 4]


def test_drops_vectors_too_large_for_exact_distances_and_nulls_inertia_on_overflow(
    spark,
):
    rows = [(index, [4e6 * (-1) ** index]) for index in range(20)]
    result = cluster_vectors(
        spark.createDataFrame([*rows, (20, [1e300])], VECTOR_SCHEMA),
        1,
        KMeans(clusters=1, iterations=1),
    )
    assert (
        sorted(result.members.drop("fetched").collect())
        == plain_versions.k_means(rows, 1, 1, 1, 0)[0]
    )
    assert result.clusters.collect() == [(0, [0], 20, None, None)]


def test_query_matches_reference_k_means(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    members, centroids = plain_versions.k_means(
        list(zip(table["vec_id"], table["embedding"])), 64, 40, 5, seed=2
    )
    inertias = [
        sum(
            distance
            for _, assigned_cluster, distance in members
            if assigned_cluster == cluster
        )
        for cluster in range(40)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*member, inertias[member[1]], sum(inertias), digests[member[1]])
        for member in sorted(members)
    ]
    assert sorted(queries.embedding_clusters(spark, corpus_dir).collect()) == expected
