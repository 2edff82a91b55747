"""Approximate nearest neighbour search over the training rows of all series combined.

Hierarchical k-means partitions the training rows into small cells. Each test row probes the few
cells with the nearest centroids and is compared only with the training rows in those cells.
The cost is O(n log n), and no group is larger than two shards of one cell.

There is about one centroid per thousand training rows, so the centroids are broadcast to avoid shuffling the vectors
before the final search. Only levels with too many centroids to broadcast fall back to shuffling the rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

from barloom.functions.sql import (
    format_identifiers,
    to_aliased_columns,
    quoted,
    with_columns,
)
from barloom.models.neighbours import DEFAULT_K, nearest
from barloom.models.samples import ModelSpec, to_list_array, to_matrix
from barloom.operators.distribution import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    repartition_for_compute,
)
from barloom.operators.grouped import arrow_schema, to_schema_string, map_series
from barloom.operators.ranking import top_rows_by_key
from barloom.operators.series import Series
from barloom.workspace import materialize, materialize_to_parquet

# Approximate sample size per cell for fitting child centroids. All rows in the cell are then assigned to them.
_SAMPLE_ROWS = 2048
_KMEANS_ITERATIONS = 8
_CELL_STATS_ROW_BYTES = 128

# Maps each parent cell ID to a centroid matrix with one row per branch.
_LevelCentroids = dict[int, np.ndarray]


@dataclass(frozen=True)
class CellSearchParams:
    """Parameters controlling cell size and search breadth. Increasing ``probes`` improves recall."""

    cell_rows: int = 1024
    probes: int = 4
    max_branches: int = 64
    shard_rows: int = 8192


def find_approximate_neighbours(
    split_df: DataFrame,
    spec: ModelSpec,
    k: int = DEFAULT_K,
    search: CellSearchParams = CellSearchParams(),
) -> DataFrame:
    """Return ``k`` approximate nearest training rows per test row, from any series, with ``rank`` and exact ``distance``."""
    row_key = spec.series.row_key
    points = split_df.selectExpr(
        f"struct({format_identifiers(row_key)}) AS id",
        f"array({format_identifiers(spec.features)}) AS vector",
        "is_test",
    )
    points = _limit_duplicate_vectors(materialize_to_parquet(points, "points"), k)

    training = points.where("NOT is_test")
    training_count = training.count()
    num_levels = math.ceil(
        math.log(max(1, training_count / search.cell_rows), search.max_branches)
    )
    tree = _fit_upper_levels(
        training, training_count, num_levels, len(spec.features), k, search
    )
    points = _assign_cells(points, tree, search)
    for level in range(len(tree), num_levels):
        points = _descend(
            points, search.max_branches**level, num_levels - level, k, search
        )
        if level:
            points = top_rows_by_key(points, "id", ["distance", "cell"], search.probes)
        points = materialize(points.drop("distance"))

    candidates_df = _search_cells(points, search.max_branches**num_levels, k, search)
    neighbour_exprs = {
        f"neighbour_{name}": f"neighbour.{quoted(name)}" for name in row_key
    }
    top_k_df = top_rows_by_key(candidates_df, "id", ["distance", "neighbour"], k)
    return top_k_df.select(
        "id.*",
        col("position").alias("rank"),
        *to_aliased_columns(neighbour_exprs),
        "distance",
    )


def _limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each training vector.

    Clustering cannot separate identical vectors, and no query needs more than ``k`` of them.
    Only hashes and IDs are shuffled to detect duplicates.
    """
    hashed_df = (
        with_columns(points, {"copies": "xxhash64(vector)"})
        .where("NOT is_test")
        .select("copies", "id")
    )
    ranked_df = top_rows_by_key(hashed_df, "copies", ["id"], k + 1)
    cutoffs_df = materialize(
        ranked_df.where(f"position > {k:d}").selectExpr("copies", "id AS first_surplus")
    )
    num_groups = cutoffs_df.count()
    if not num_groups:
        return points
    keyed_df = with_columns(
        points, {"copies": "xxhash64(vector, IF(is_test, id, NULL))"}
    )
    joined_df = keyed_df.join(
        broadcast_if_small(cutoffs_df, num_groups, _CELL_STATS_ROW_BYTES),
        "copies",
        "left",
    )
    filtered_df = joined_df.where(
        "is_test OR first_surplus IS NULL OR id < first_surplus"
    ).select(*points.columns)
    return (
        filtered_df
        if num_groups * _CELL_STATS_ROW_BYTES <= BROADCAST_LIMIT_BYTES
        else materialize_to_parquet(filtered_df, "points")
    )


def _fit_upper_levels(
    training: DataFrame,
    rows: int,
    num_levels: int,
    width: int,
    k: int,
    search: CellSearchParams,
) -> list[_LevelCentroids]:
    """Fit centroids for up to ``num_levels`` levels, stopping before the tree could exceed the broadcast limit."""
    tree, num_cells, total_centroids = [], 1, 0
    for level in range(num_levels):
        max_centroids = min(
            num_cells * search.max_branches, num_cells + rows // search.cell_rows
        )
        if (total_centroids + max_centroids) * width * 8 > BROADCAST_LIMIT_BYTES:
            break
        assigned_df = _with_cell_layout(
            _assign_cells(training, tree, search), num_cells, num_levels - level, search
        )
        centroids = (
            _fit_centroids(assigned_df, k)
            .toArrow()
            .sort_by([("cell", "ascending"), ("branch", "ascending")])
        )
        parent_ids, offsets = np.unique(centroids["cell"].to_numpy(), return_index=True)
        tree.append(
            dict(
                zip(
                    parent_ids.tolist(),
                    np.split(to_matrix(centroids["centre"]), offsets[1:]),
                )
            )
        )
        num_cells = centroids.num_rows
        total_centroids = total_centroids + centroids.num_rows
    return tree


def _assign_cells(
    points: DataFrame, tree: list[_LevelCentroids], search: CellSearchParams
) -> DataFrame:
    """Return one row per point and assigned leaf ``cell`` of ``tree``, with the cell's distance rank as ``position``."""
    if not tree:
        return with_columns(points, {"position": "1", "cell": "0L"})
    broadcast_tree = points.sparkSession.sparkContext.broadcast(tuple(tree))

    def find_leaf_cells(vectors: pa.Array, is_test: pa.Array) -> pa.Array:
        return _walk(
            to_matrix(vectors),
            is_test.to_numpy(zero_copy_only=False),
            broadcast_tree.value,
            search,
        )

    cell_ids = arrow_udf(find_leaf_cells, "ARRAY<LONG>")("vector", "is_test")
    return with_columns(
        points.select("*", posexplode(cell_ids).alias("position", "cell")),
        {"position": "position + 1"},
    )


def _walk(
    vectors: np.ndarray,
    is_test: np.ndarray,
    tree: Sequence[_LevelCentroids],
    search: CellSearchParams,
) -> pa.ListArray:
    """Traverse ``tree`` and return the leaf cell IDs for each vector, nearest first."""
    row_idx = np.arange(len(vectors))
    cell_ids = np.zeros_like(row_idx)
    position = np.ones_like(row_idx)
    for level in tree:
        cell_order = np.argsort(cell_ids, kind="stable")
        assignments = []
        for members in np.split(
            cell_order, np.flatnonzero(np.diff(cell_ids[cell_order])) + 1
        ):
            parent_id = cell_ids[members[0]]
            rows = row_idx[members]
            routed_idx, _, branch, distance = _route_to_branches(
                vectors[rows],
                is_test[rows],
                position[members],
                level[parent_id],
                search,
            )
            assignments.append(
                (rows[routed_idx], parent_id * search.max_branches + branch, distance)
            )
        row_idx, cell_ids, distance = map(np.concatenate, zip(*assignments))
        sort_order = np.lexsort((cell_ids, distance, row_idx))
        row_idx = row_idx[sort_order]
        cell_ids = cell_ids[sort_order]
        position = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) + 1
        probe_mask = position <= search.probes
        row_idx = row_idx[probe_mask]
        cell_ids = cell_ids[probe_mask]
        position = position[probe_mask]
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(len(vectors) + 1)), cell_ids
    )


def _route_to_branches(
    vectors: np.ndarray,
    is_test: np.ndarray,
    position: np.ndarray,
    centroids: np.ndarray,
    search: CellSearchParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Assign one cell's rows to branches, returning row indices, zero-based ranks, branches and distances.

    Training rows are assigned to their nearest centroid; test rows may probe several.
    """
    # Probe fewer branches in lower-ranked cells, which are less likely to contain a test row's neighbours.
    probe_counts = np.where(is_test, np.ceil(search.probes / position), 1)
    indices, distances = nearest(vectors, centroids, int(probe_counts.max()))
    row_idx, rank = np.nonzero(np.arange(indices.shape[1]) < probe_counts[:, None])
    return row_idx, rank, indices[row_idx, rank], distances[row_idx, rank]


def _with_cell_layout(
    points: DataFrame, max_cells: int, levels_left: int, search: CellSearchParams
) -> DataFrame:
    """Add each cell's shard count, sample fraction and branch count, plus a row hash (``lot``) for sampling and sharding."""
    target_cells_expr = f"count_if(NOT is_test) / {search.cell_rows}"
    layout_exprs = {
        "shards": f"ceil(count(*) / {search.shard_rows})",
        "sample_share": f"{_SAMPLE_ROWS} / count_if(NOT is_test)",
        "branches": f"least({search.max_branches}, ceil(pow({target_cells_expr}, 1 / {levels_left})))",
    }
    cell_stats_df = broadcast_if_small(
        points.groupBy("cell").agg(*to_aliased_columns(layout_exprs)),
        max_cells,
        row_bytes=64,
    )
    return with_columns(
        points.join(cell_stats_df, "cell"), {"lot": "xxhash64(id, cell)"}
    )


def _descend(
    points: DataFrame,
    max_cells: int,
    levels_left: int,
    k: int,
    search: CellSearchParams,
) -> DataFrame:
    """Split each cell by cogrouping its rows with newly fitted child centroids. This shuffles the rows."""
    assigned_df = _with_cell_layout(points, max_cells, levels_left, search)
    schema_ddl = f"{to_schema_string(points, 'id', 'vector', 'is_test', 'cell', 'position')}, distance DOUBLE"
    schema = arrow_schema(schema_ddl)

    def route_shard(rows: pa.Table, branches: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return schema.empty_table()
        centroids = to_matrix(branches.sort_by("branch")["centre"])
        is_test = rows["is_test"].to_numpy()
        position = rows["position"].to_numpy()
        row_idx, rank, branch, distance = _route_to_branches(
            to_matrix(rows["vector"]), is_test, position, centroids, search
        )
        routed_columns = {
            name: rows[name].take(row_idx) for name in ("id", "vector", "is_test")
        }
        routed_columns["cell"] = rows["cell"][0].as_py() * search.max_branches + branch
        return pa.table(
            {**routed_columns, "position": rank + 1, "distance": distance},
            schema=schema,
        )

    sharded_df = assigned_df.selectExpr(
        "cell", "pmod(lot, shards) AS shard", "id", "vector", "is_test", "position"
    )
    centroids_df = _fit_centroids(assigned_df, k).selectExpr(
        "* EXCEPT (shards)", "explode(sequence(0L, shards - 1)) AS shard"
    )
    return (
        sharded_df.groupBy("cell", "shard")
        .cogroup(centroids_df.groupBy("cell", "shard"))
        .applyInArrow(route_shard, schema_ddl)
    )


def _fit_centroids(assigned_df: DataFrame, k: int) -> DataFrame:
    """Return one centroid (``centre``) per cell and ``branch``, fitted on the training rows with the lowest ``lot`` hashes."""

    def fit_cell(sample: pa.Table) -> dict:
        centroids = _kmeans(
            to_matrix(sample["vector"]), sample["branches"][0].as_py(), k
        )
        branch = np.arange(len(centroids))
        return {
            "branch": branch,
            "centre": to_list_array(centroids),
            "shards": pa.repeat(sample["shards"][0], len(centroids)),
        }

    sample_df = assigned_df.where(
        "NOT is_test AND lot / pow(2, 64) + 0.5D <= sample_share"
    )
    schema_ddl = "branch LONG, centre ARRAY<DOUBLE>, shards LONG"
    return map_series(
        sample_df,
        ["vector", "branches", "shards"],
        fit_cell,
        schema_ddl,
        Series(("cell",), "lot"),
    )


def _kmeans(sample: np.ndarray, count: int, min_cluster_size: int) -> np.ndarray:
    """Fit up to ``count`` centroids to a randomly ordered sample.

    Clusters smaller than ``min_cluster_size`` are dropped so that any single cell has enough neighbours
    for a query. If no cluster reaches that size, the largest are kept.
    """
    centroids = sample[:count]
    for _ in range(_KMEANS_ITERATIONS):
        labels = nearest(sample, centroids, 1)[0].ravel()
        centroids = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    cluster_sizes = np.bincount(
        nearest(sample, centroids, 1)[0].ravel(), minlength=len(centroids)
    )
    return centroids[cluster_sizes >= min(min_cluster_size, cluster_sizes.max())]


def _search_cells(
    points: DataFrame, max_cells: int, k: int, search: CellSearchParams
) -> DataFrame:
    """Find the exact nearest neighbours within each cell. Large cells are tiled into pairs of test and training shards."""
    split_predicates = {"test": "is_test", "training": "NOT is_test"}
    shard_exprs = {
        f"{split}_shards": f"ceil(count_if({predicate}) / {search.shard_rows})"
        for split, predicate in split_predicates.items()
    }
    cell_stats_df = (
        points.groupBy("cell")
        .agg(*to_aliased_columns(shard_exprs))
        .where("test_shards > 0 AND training_shards > 0")
    )
    tiled_df = points.join(
        broadcast_if_small(cell_stats_df, max_cells, row_bytes=64), "cell"
    )
    for split, predicate in split_predicates.items():
        hashed_shard = f"array(pmod(xxhash64(id), {split}_shards))"
        all_shards = f"sequence(0L, {split}_shards - 1)"
        tiled_df = with_columns(
            tiled_df,
            {
                f"{split}_shard": f"explode(IF({predicate}, {hashed_shard}, {all_shards}))"
            },
        )

    id_type = points.schema["id"].dataType.simpleString()
    schema_ddl = f"id {id_type}, neighbour {id_type}, distance DOUBLE"
    schema = arrow_schema(schema_ddl)

    def search_tile(tile: pa.Table) -> pa.Table:
        test = tile.filter(tile["is_test"])
        training = tile.filter(pc.invert(tile["is_test"]))
        if not (test.num_rows and training.num_rows):
            return schema.empty_table()
        indices, distances = nearest(
            to_matrix(test["vector"]), to_matrix(training["vector"]), k
        )
        row_idx = np.indices(indices.shape)[0].ravel()
        return pa.table(
            [
                test["id"].take(row_idx),
                training["id"].take(indices.ravel()),
                distances.ravel(),
            ],
            schema=schema,
        )

    # A test row mostly probes sibling cells. Colocating them lets its copies compress and prunes excess candidates locally.
    partition_expr = (
        f"cell DIV {search.max_branches}" if max_cells > search.max_branches else "cell"
    )
    partition_keys = ["family", "test_shard", "training_shard"]
    keyed_df = with_columns(tiled_df, {"family": partition_expr}).select(
        *partition_keys, "cell", "id", "vector", "is_test"
    )
    return (
        repartition_for_compute(keyed_df, *partition_keys)
        .groupBy(*partition_keys, "cell")
        .applyInArrow(search_tile, schema_ddl)
    )
