"""Exact k-nearest-neighbour classification within each series.

Uses Euclidean distance and uniform vote weights. Distance ties go to the earlier row, and a tied vote
predicts 0. A single search covers every k, and each task emits results for only the nearest pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.numeric import percent
from barloom.functions.sql import to_aliased_columns, quoted, with_columns
from barloom.models.samples import ModelSpec, Sample, to_list_array
from barloom.operators.grouped import to_schema_string, map_series
from barloom.operators.metrics import confusion_counts, with_scores

# The default (untuned) and maximum numbers of neighbours used in the study.
DEFAULT_K = 5
MAX_K = 29

MAJORITY_VOTE_SQL = "int(2 * up_votes > k)"

# The sweep result for a single k, as a SQL struct.
CANDIDATE_SQL = "struct(k, tn, fp, fn, tp, f1, auc)"
_CANDIDATE_TYPE = (
    "STRUCT<k: INT, tn: LONG, fp: LONG, fn: LONG, tp: LONG, f1: DOUBLE, auc: DOUBLE>"
)

_PAIRS_PER_BATCH = 1 << 17


def nearest(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest candidates, or all if there are fewer.

    A matrix product gives a fast estimate of all distances. Candidates up to the k-th estimate plus rounding
    error then have their distances recomputed directly, so the result is exact. Ties go to the lower index.
    """
    k = min(k, len(candidates))
    indices = np.empty((len(points), k), dtype=np.int64)
    sq_distances = np.empty((len(points), k))
    if not k:
        return indices, sq_distances
    sq_norms = np.square(candidates).sum(axis=1)
    scaled_candidates = -2.0 * candidates.T
    batch_size = max(1, _PAIRS_PER_BATCH // len(candidates))
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        estimates = batch @ scaled_candidates
        estimates += sq_norms
        kth_estimate = np.partition(estimates, k - 1, axis=1)[:, k - 1]
        cutoff = kth_estimate + 1e-12 * (
            np.abs(kth_estimate) + np.square(batch).sum(axis=1)
        )
        point_idx, candidate_idx = np.divmod(
            np.flatnonzero(~(estimates > cutoff[:, None])), len(candidates)
        )
        diffs = batch[point_idx] - candidates[candidate_idx]
        exact_sq_distances = np.einsum("ij,ij->i", diffs, diffs)
        sort_order = np.lexsort((exact_sq_distances, point_idx))
        top_k = sort_order[
            np.searchsorted(point_idx, np.arange(len(batch)))[:, None] + np.arange(k)
        ]
        (
            indices[start : start + batch_size],
            sq_distances[start : start + batch_size],
        ) = (candidate_idx[top_k], exact_sq_distances[top_k])
    return indices, np.sqrt(sq_distances)


def cumulative_votes(test: Sample, training: Sample, max_k: int) -> pa.ListArray:
    """Count the positive labels among each test row's nearest 1, 2, ... ``max_k`` training rows."""
    indices, _ = nearest(test.features, training.features, max_k)
    return to_list_array(training.labels[indices].cumsum(axis=1, dtype=np.int32))


def _leave_one_out_votes(training: Sample, max_k: int) -> pa.ListArray:
    """Compute :func:`cumulative_votes` for the training rows, excluding each row from its own neighbours."""
    indices, _ = nearest(training.features, training.features, max_k + 1)
    self_last_order = np.argsort(
        indices == np.arange(training.size)[:, None], axis=1, kind="stable"
    )
    neighbour_indices = np.take_along_axis(indices, self_last_order, axis=1)[:, :-1]
    return to_list_array(
        training.labels[neighbour_indices].cumsum(axis=1, dtype=np.int32)
    )


def find_nearest_neighbours(
    split_df: DataFrame, spec: ModelSpec, k: int = MAX_K
) -> DataFrame:
    """Return one row per test row and ``rank``, with the neighbour's ordering value, label and ``distance``."""
    order_column = spec.series.order

    def search(table: pa.Table) -> dict:
        training, test = spec.split(table)
        indices, distances = nearest(test.features, training.features, k)
        row_idx, rank_idx = np.indices(indices.shape)
        return {
            order_column: test.order.take(row_idx.ravel()),
            "rank": rank_idx.ravel() + 1,
            f"neighbour_{order_column}": training.order.take(indices.ravel()),
            "neighbour_rise": training.labels[indices.ravel()],
            "distance": distances.ravel(),
        }

    neighbour_field = to_schema_string(split_df, order_column, prefix="neighbour_")
    output_schema = f"{to_schema_string(split_df, order_column)}, rank INT, {neighbour_field}, neighbour_rise INT, distance DOUBLE"
    return map_series(
        split_df, [*spec.columns, "is_test"], search, output_schema, spec.series
    )


def classify_test_rows(
    split_df: DataFrame, spec: ModelSpec, k: int = DEFAULT_K
) -> DataFrame:
    """Return each test row's ``up_votes`` and ``prediction``. ``k`` is capped at the number of training rows."""
    votes_df = _compute_test_votes(split_df, spec, k).where("size(votes) > 0")
    counts_df = with_columns(
        votes_df, {"k": "size(votes)", "up_votes": "element_at(votes, -1)"}
    )
    return counts_df.select(
        *spec.series.row_key,
        spec.label,
        "k",
        "up_votes",
        *to_aliased_columns({"prediction": MAJORITY_VOTE_SQL}),
    )


def sweep_k(split_df: DataFrame, spec: ModelSpec, max_k: int = MAX_K) -> DataFrame:
    """Return confusion counts, ``f1`` and ``auc`` per ``k``, for series with both classes in training and test."""
    votes_df = _explode_votes_by_k(
        _compute_test_votes(split_df, spec, max_k).where("trained_on_both")
    )
    counts_df = confusion_counts(
        votes_df, [*spec.series.keys, "k"], quoted(spec.label), MAJORITY_VOTE_SQL
    )
    return with_scores(counts_df, "f1", "auc").where("auc IS NOT NULL")


def greedy_best_k_sql(candidate_sql: str = CANDIDATE_SQL) -> str:
    """Build a SQL aggregate that scans k in ascending order, updating the best only if both F1 and AUC improve.

    The selection is greedy, so it may not maximise either metric. The result is NULL if no k has both above 0.
    """
    improvement_condition = (
        "next.f1 > coalesce(held.f1, 0D) AND next.auc > coalesce(held.auc, 0D)"
    )
    return f"""aggregate(
        sort_array(collect_list({candidate_sql})),
        CAST(NULL AS {_CANDIDATE_TYPE}),
        (held, next) -> IF({improvement_condition}, next, held))"""


def choose_k(sweep_df: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Select each series' ``best_k`` using :func:`greedy_best_k_sql`, along with its ``f1`` and ``auc``."""
    best_df = sweep_df.groupBy(*keys).agg(
        *to_aliased_columns({"best": greedy_best_k_sql()})
    )
    return best_df.select(
        *keys,
        *to_aliased_columns({"best_k": "best.k", "f1": "best.f1", "auc": "best.auc"}),
    )


def validate_k(split_df: DataFrame, spec: ModelSpec, max_k: int = MAX_K) -> DataFrame:
    """Select each series' ``best_k`` by leave-one-out accuracy on its training rows, then evaluate on its test rows."""

    def compute_votes(table: pa.Table) -> dict | None:
        training, test = spec.split(table)
        if training.size < 2:
            return None
        votes = [
            _leave_one_out_votes(training, max_k),
            cumulative_votes(test, training, max_k),
        ]
        return {
            "is_test": np.repeat([False, True], [training.size, test.size]),
            "actual": np.concatenate([training.labels, test.labels]),
            "votes": pa.concat_arrays(votes),
        }

    keys = spec.series.keys
    output_schema = "is_test BOOLEAN, actual INT, votes ARRAY<INT>"
    accuracy_exprs = {
        name: percent(
            f"count_if({condition} AND actual = {MAJORITY_VOTE_SQL})",
            f"count_if({condition})",
        )
        for name, condition in (
            ("validation_accuracy", "NOT is_test"),
            ("test_accuracy", "is_test"),
        )
    }
    best_k_sql = "max_by(struct(k AS best_k, validation_accuracy, test_accuracy), struct(validation_accuracy, -k))"
    return (
        _explode_votes_by_k(
            map_series(
                split_df,
                [*spec.columns, "is_test"],
                compute_votes,
                output_schema,
                spec.series,
            )
        )
        .groupBy(*keys, "k")
        .agg(
            *to_aliased_columns({**accuracy_exprs, "validated": "bool_or(NOT is_test)"})
        )
        .where("validated")
        .groupBy(*keys)
        .agg(*to_aliased_columns({"best": best_k_sql}))
        .select(*keys, "best.*")
    )


def _compute_test_votes(split_df: DataFrame, spec: ModelSpec, max_k: int) -> DataFrame:
    order_column = spec.series.order

    def compute_votes(table: pa.Table) -> dict:
        training, test = spec.split(table)
        return {
            order_column: test.order,
            spec.label: test.labels,
            "votes": cumulative_votes(test, training, max_k),
            "trained_on_both": np.full(test.size, training.has_both_classes),
        }

    output_schema = f"{to_schema_string(split_df, order_column, spec.label)}, votes ARRAY<INT>, trained_on_both BOOLEAN"
    return map_series(
        split_df, [*spec.columns, "is_test"], compute_votes, output_schema, spec.series
    )


def _explode_votes_by_k(votes_df: DataFrame) -> DataFrame:
    return with_columns(
        votes_df.selectExpr("*", "posexplode(votes) AS (k, up_votes)"), {"k": "k + 1"}
    )
