"""Exact k-means on integer vectors, using a vector-approximation file (VA-file) for nearest-centroid search.

All arithmetic is on integers, so results are deterministic regardless of partitioning, summation order or
task retries. Vectors are never shuffled: tasks compute partial sums per cluster and shuffle only those.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    lit,
    percentile_approx,
    posexplode_outer,
    sha2,
    size,
    struct,
    when,
    zeroifnull,
)

from barloom.llm.columns import column, with_struct_fields
from barloom.llm.texts import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
)
from barloom.llm.va_file import CentroidSearch, QuantizationGrid
from barloom.models.samples import to_list_array
from barloom.operators.distribution import skew_aware_join
from barloom.workspace import materialize, materialize_to_parquet

# The squared distance between vectors with norms below this limit fits in 63 bits.
MAX_VECTOR_NORM = 2**30


@dataclass(frozen=True)
class KMeans:
    """K-means parameters. The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``.

    Each component x is quantized to ``floor(scale * x)``. The approximation uses ``bits`` bits per dimension,
    which affects how many full vectors are fetched but never the result.
    """

    clusters: int = 40
    iterations: int = 5
    seed: int = 0
    scale: int = 256
    bits: int = 6

    def __post_init__(self) -> None:
        if self.clusters < 1 or not 1 <= self.bits <= 8:
            raise ValueError(
                f"There must be a cluster, and from 1 to 8 bits per dimension: {self}."
            )


@dataclass(frozen=True)
class ClusteringResult:
    """The output of :func:`cluster_vectors`.

    ``members`` has each vector's id, its ``cluster``, its squared ``distance`` from the centroid, and whether
    the full vector was ``fetched`` because its approximation was ambiguous. ``clusters`` has each ``cluster``,
    its ``centroid``, ``size`` and ``cluster_inertia``, and the total ``inertia``. Both inertia columns are sums
    of squared distances and are NULL if the sum overflows 63 bits.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    df: DataFrame,
    dimensions: int,
    config: KMeans = KMeans(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> ClusteringResult:
    """Cluster all vectors with ``dimensions`` finite components and a scaled norm below ``MAX_VECTOR_NORM``.

    Other rows, such as NULL and empty vectors, are dropped. Each iteration assigns every vector to its nearest
    centroid, breaking ties by lowest cluster id, and updates each centroid to the floor of its members' mean.
    Empty clusters keep their centroid. Duplicate rows count separately, and each may seed a cluster. A NULL id
    is hashed as an empty string. The number of clusters is capped at the number of vectors, so empty input gives
    no clusters. Other columns are ignored.
    """
    vectors = _quantize_vectors(
        df.select(column(vec_id).alias("id"), column(vector).alias("given")),
        dimensions,
        config,
    )
    id_hash = sha2(
        concat(lit(f"{config.seed}:"), coalesce(col("id").cast("string"), lit(""))), 256
    )
    seed_rows = vectors.orderBy(id_hash, "vector").limit(config.clusters).collect()
    centroids = np.array([row.vector for row in seed_rows], np.int64).reshape(
        len(seed_rows), dimensions
    )

    grid = _fit_grid(vectors, dimensions, config.bits)
    indexed = materialize_to_parquet(
        vectors.withColumn("cells", _compress_vector(col("vector"), grid)), "vectors"
    )
    for _ in range(config.iterations):
        centroids = _update_centroids(
            _assign_clusters(indexed, CentroidSearch(grid, centroids)), centroids
        )

    spark = df.sparkSession
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    centroids_df = spark.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": to_list_array(centroids)})
    )
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assigned = _assign_clusters(indexed, CentroidSearch(grid, centroids)).withColumn(
        "share", F.abs(F.hash("id") % num_salts)
    )
    squared_diffs_sql = (
        "zip_with(vector, centroid, (own, mean) -> (own - mean) * (own - mean))"
    )
    members = materialize(
        skew_aware_join(
            assigned, centroids_df, "cluster", "share", centroids.nbytes
        ).selectExpr(
            "id",
            "cluster",
            f"aggregate({squared_diffs_sql}, 0L, (so_far, square) -> so_far + square) AS distance",
            "fetched",
        )
    )
    return ClusteringResult(
        members.withColumnRenamed("id", vec_id),
        _summarise_clusters(centroids_df, members),
    )


def _quantize_vectors(df: DataFrame, dimensions: int, config: KMeans) -> DataFrame:
    """Drop invalid vectors and quantize the rest. The norm check also rejects NULL, NaN and infinite components."""
    scaled_sql = f"transform(given, x -> double(x) * {config.scale})"
    norm_check_sql = f"aggregate({scaled_sql}, 0D, (so_far, x) -> so_far + x * x) < {float(MAX_VECTOR_NORM**2)}D"
    valid_df = df.where(f"size(given) = {dimensions} AND {norm_check_sql}")
    return valid_df.selectExpr(
        "id", f"transform({scaled_sql}, x -> try_cast(floor(x) AS INT)) AS vector"
    )


def _explode_components(vectors: DataFrame, *keys: str) -> DataFrame:
    """Return one row per component. No vector is empty, so an outer explode avoids recomputing each to check that."""
    return vectors.select(*keys, posexplode_outer("vector").alias("dimension", "value"))


def _fit_grid(vectors: DataFrame, dimensions: int, bits: int) -> QuantizationGrid:
    """Fit cell boundaries per dimension. The outer ones enclose every value; approximate quantiles suffice inside."""
    num_cells = 1 << bits
    approx_quantiles = percentile_approx(
        "value", [cell / num_cells for cell in range(1, num_cells)], 8 * num_cells
    )
    boundaries = np.zeros((dimensions, num_cells + 1), np.int64)
    stats = (
        _explode_components(vectors)
        .groupBy("dimension")
        .agg(F.min("value"), approx_quantiles, F.max("value"))
    )
    for dimension, min_value, quantiles, max_value in stats.collect():
        boundaries[dimension] = [min_value, *quantiles, max_value + 1]
    return QuantizationGrid(boundaries)


def _compress_vector(vector: Column, grid: QuantizationGrid) -> Column:
    def compress(vectors: pa.Array) -> pa.Array:
        packed = grid.compress(_to_matrix(vectors, len(grid.marks)))
        return binary_array(
            packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
        ).cast(pa.binary())

    return arrow_udf(compress, "BINARY")(vector)


def _assign_clusters(indexed: DataFrame, search: CentroidSearch) -> DataFrame:
    """Add ``cluster``. The UDFs receive every row's cells, but its full vector only if several candidates remain."""

    def find_candidates(cells: pa.Array) -> pa.Array:
        masks = search.candidates(
            to_bytes_and_offsets(cells)[0].reshape(len(cells), -1)
        )
        candidate_lists = (list_array(*np.nonzero(mask), len(mask)) for mask in masks)
        return pa.concat_arrays(list(candidate_lists)).cast(pa.list_(pa.int32()))

    def refine_candidates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for candidates, vectors in batches:
            counts = candidates.value_lengths().to_numpy()
            candidate_ids = candidates.flatten().to_numpy()
            clusters = candidate_ids[lengths_to_offsets(counts)[:-1]]
            ambiguous = counts > 1
            matrix = _to_matrix(vectors, len(search.grid.marks))
            clusters[ambiguous] = search.nearest(
                matrix,
                candidate_ids[ambiguous.repeat(counts)],
                lengths_to_offsets(counts[ambiguous])[:-1],
            )
            yield pa.array(clusters)

    candidates_df = with_struct_fields(
        indexed,
        struct(arrow_udf(find_candidates, "ARRAY<INT>")("cells").alias("candidates")),
    )
    needs_vector = size("candidates") > 1
    cluster = arrow_udf(refine_candidates, "INT")(
        "candidates", when(needs_vector, col("vector"))
    )
    return with_struct_fields(
        candidates_df, struct(cluster.alias("cluster"), needs_vector.alias("fetched"))
    )


def _update_centroids(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    sums = (
        _explode_components(assigned, "cluster")
        .groupBy("cluster", "dimension")
        .agg(F.sum("value"), count("*"))
        .toArrow()
    )
    clusters, dimensions, totals, sizes = (values.to_numpy() for values in sums.columns)
    new_centroids = centroids.copy()
    new_centroids[clusters, dimensions] = totals // sizes
    return new_centroids


def _summarise_clusters(centroids: DataFrame, members: DataFrame) -> DataFrame:
    exact_sum = F.sum(col("distance").cast("decimal(28)"))
    sums = materialize(
        members.groupBy("cluster").agg(
            count("*").alias("size"), exact_sum.alias("summed")
        )
    )
    return centroids.join(sums, "cluster", "left").select(
        "cluster",
        "centroid",
        zeroifnull("size").alias("size"),
        zeroifnull("summed").try_cast("long").alias("cluster_inertia"),
        sums.agg(F.sum("summed").try_cast("long")).scalar().alias("inertia"),
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per non-NULL vector."""
    return vectors.flatten().to_numpy().reshape(-1, dimensions)
