"""Distributed logistic regression for training sets that do not fit in a single task.

Rows are packed into blocks within their existing partitions, with no shuffle by key. Each Newton
iteration computes a second-order expansion of every block's loss and sums the expansions in Spark,
so the task that updates a model receives a few hundred values regardless of the row count.
All models are updated together, and their state is never collected to the driver.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from barloom.functions.sql import to_aliased_columns, quoted, with_columns
from barloom.models import newton
from barloom.models.logistic import build_model_table
from barloom.models.samples import to_matrix
from barloom.operators.distribution import skew_aware_join
from barloom.operators.grouped import arrow_schema, to_schema_string
from barloom.workspace import materialize

# Mirrors the fields of ``newton.Search``.
_OPTIMISER_STATE_TYPE = (
    "STRUCT<coefficients ARRAY<DOUBLE>, objective DOUBLE, trial ARRAY<DOUBLE>, move ARRAY<DOUBLE>,"
    " unsettled ARRAY<DOUBLE>, stretch DOUBLE, converged BOOLEAN>"
)


def fit_pooled_logistic(
    training: DataFrame,
    features: Sequence[str],
    label: str,
    c: float = newton.DEFAULT_C,
) -> DataFrame:
    """Train one model on all rows of ``training``. The model table has one row, or none if a class is absent."""
    return fit_logistic_in_blocks(
        training.withColumn("_pool", lit(0)), "_pool", features, label, c
    ).drop("_pool")


def fit_logistic_in_blocks(
    training: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    c: float = newton.DEFAULT_C,
    tolerance: float = 1e-10,
    max_passes: int = 100,
) -> DataFrame:
    """Train one model per ``key`` and return the model table described in :mod:`barloom.models.logistic`.

    See :meth:`newton.Search.advance` for ``tolerance``. A model that fails or does not converge within
    ``max_passes`` has NULL weights and does not block the others.
    """
    # Shard by source partition, so one task's blocks stay together and separate from the key's other blocks.
    blocks = materialize(
        _pack_blocks(training, key, features, label, c).withColumn(
            "shard", spark_partition_id()
        )
    )
    states = (
        blocks.groupBy(key)
        .agg(*to_aliased_columns({"train_rows": "sum(rows)", "rises": "sum(rises)"}))
        .where("rises > 0 AND rises < train_rows")
        .select(
            key,
            "train_rows",
            *to_aliased_columns(
                {"search": f"CAST(NULL AS {_OPTIMISER_STATE_TYPE})", "ended": "false"}
            ),
        )
    )
    expansions, finished_states = blocks, []
    for _ in range(max_passes):
        states = materialize(
            _advance(states, expansions, key, len(features) + 1, c, tolerance)
        )
        finished_states.append(states.where("ended"))
        states = states.where("NOT ended")
        num_active = states.count()
        if not num_active:
            break
        trials = states.select(key, "search.trial")
        trial_bytes = num_active * (8 * len(features) + 100)
        expansions = _evaluate_trial_losses(
            skew_aware_join(
                blocks.drop("expansion"), trials, key, "shard", trial_bytes
            ),
            key,
        )
    result_exprs = {
        name: f"IF(search.converged, search.{name}, NULL)"
        for name in ("coefficients", "objective")
    }
    return build_model_table(
        with_columns(
            reduce(DataFrame.unionByName, finished_states, states), result_exprs
        ),
        [key],
        features,
    )


def _pack_blocks(
    training: DataFrame, key: str, features: Sequence[str], label: str, c: float
) -> DataFrame:
    """Pack the rows into one serialised matrix per key and Arrow batch, with the labels in the last column."""
    schema_ddl = f"{to_schema_string(training, key)}, rows LONG, rises LONG, values BINARY, expansion ARRAY<DOUBLE>"
    schema = arrow_schema(schema_ddl)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack(
                [column.to_numpy() for column in batch.columns[1:]]
            ).astype(float, copy=False)
            runs = pc.run_end_encode(batch[key])
            blocks = [
                matrix[start:end]
                for start, end in pairwise([0, *runs.run_ends.to_pylist()])
            ]
            yield pa.record_batch(
                {
                    key: runs.values,
                    "rows": [len(block) for block in blocks],
                    "rises": [int(block[:, -1].sum()) for block in blocks],
                    "values": [block.tobytes() for block in blocks],
                    "expansion": [
                        _flatten_expansion(
                            _initial_loss_expansion(block[:, :-1], block[:, -1], c)
                        )
                        for block in blocks
                    ],
                },
                schema=schema,
            )

    return (
        training.selectExpr(*map(quoted, [key, *features, label]))
        .sortWithinPartitions(key)
        .mapInArrow(pack, schema_ddl)
    )


def _initial_loss_expansion(
    features: np.ndarray, labels: np.ndarray, c: float
) -> newton.LossExpansion:
    """Approximate a block's loss by a quadratic around its own optimum, expressed at zero coefficients.

    One Newton step on the sum of these gives the precision-weighted average of the block optima.
    This warm start is close to the global optimum and saves most of the passes.
    """
    block_optimum = np.zeros(features.shape[1] + 1)
    if 0 < labels.sum() < len(labels):
        block_optimum = np.nan_to_num(newton.minimise(features, labels, c)[0])
    _, gradient, gradient_scale, hessian = newton.compute_loss_expansion(
        features, labels, block_optimum
    )
    # An approximation cannot establish convergence, so zero the scale to make the relative gradient check fail.
    return newton.LossExpansion(
        len(labels) * np.log(2),
        gradient - hessian @ block_optimum,
        np.zeros_like(gradient_scale),
        hessian,
    )


def _evaluate_trial_losses(blocks: DataFrame, key: str) -> DataFrame:
    schema_ddl = f"{to_schema_string(blocks, key)}, expansion ARRAY<DOUBLE>"
    schema = arrow_schema(schema_ddl)

    def compute_expansions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expansions = []
            for num_rows, values, trial in zip(
                batch["rows"], batch["values"], batch["trial"]
            ):
                block = np.frombuffer(values.as_buffer()).reshape(num_rows.as_py(), -1)
                expansions.append(
                    _flatten_expansion(
                        newton.compute_loss_expansion(
                            block[:, :-1], block[:, -1], trial.values.to_numpy()
                        )
                    )
                )
            yield pa.record_batch(
                {key: batch[key], "expansion": expansions}, schema=schema
            )

    return blocks.mapInArrow(compute_expansions, schema_ddl)


def _advance(
    states: DataFrame,
    expansions: DataFrame,
    key: str,
    num_coefficients: int,
    c: float,
    tolerance: float,
) -> DataFrame:
    """Sum the blocks' loss expansions per model and run one optimiser step for each model."""
    schema_ddl = to_schema_string(states, *states.columns)
    schema = arrow_schema(schema_ddl)

    def update_state(row: dict, total_expansion: np.ndarray) -> dict:
        state = newton.Search.starting_at(np.zeros(num_coefficients))
        if row["search"]:
            state = newton.Search(
                **{name: np.array(value)[()] for name, value in row["search"].items()}
            )
        state = state.advance(
            _unflatten_expansion(total_expansion, num_coefficients), c, tolerance
        )
        return row | {
            "search": state._asdict(),
            "ended": state.converged or state.failed,
        }

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns("expansion").to_pylist()
            sums = to_matrix(batch["expansion"])
            yield pa.RecordBatch.from_pylist(
                list(map(update_state, rows, sums)), schema
            )

    sums = (
        expansions.selectExpr(quoted(key), "posexplode(expansion) AS (place, value)")
        .groupBy(key, "place")
        .agg(*to_aliased_columns({"value": "sum(value)"}))
        .groupBy(key)
        .agg(
            *to_aliased_columns(
                {"expansion": "sort_array(collect_list(struct(place, value))).value"}
            )
        )
    )
    return states.join(sums.hint("merge"), key).mapInArrow(update_batches, schema_ddl)


def _flatten_expansion(expansion: newton.LossExpansion) -> np.ndarray:
    return np.concatenate(list(map(np.ravel, expansion)))


def _unflatten_expansion(
    values: np.ndarray, num_coefficients: int
) -> newton.LossExpansion:
    gradient, gradient_scale, *hessian = values[1:].reshape(-1, num_coefficients)
    return newton.LossExpansion(values[0], gradient, gradient_scale, np.array(hessian))
