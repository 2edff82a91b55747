"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

The cipher operates on pairs in the smallest square domain that covers all rows, and cycle walking maps
the few out-of-range values back into range (Black and Rogaway, 2002). The mapping is invertible, so
converting between a row number and its shard and slot needs no lookup table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from barloom.llm.columns import column, let, unique_column_name, with_struct_fields
from barloom.operators.slices import assign_range_slices, add_global_row_number


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers from 0 to ``size - 1``."""

    size: int
    seed: int = 0
    steps: int = 8

    def forward(self, row_number: Column) -> Column:
        """Return the position of ``row_number`` in the shuffled order."""
        return self._walk(row_number, self._encipher)

    def backward(self, position: Column) -> Column:
        """Return the original row number for a shuffled ``position``."""
        return self._walk(position, self._decipher)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def _walk(self, start: Column, cipher: Callable[[Column], Column]) -> Column:
        """Apply ``cipher`` repeatedly until the result is in range (cycle walking).

        Each out-of-range value is visited at most once, so the walk always ends within the loop bound.
        There are fewer than ``2 * side`` such values, and at most that many rows enter the loop.
        """

        def cycle_walk(initial: Column) -> Column:
            iterations = array_repeat(initial, self._side**2 - self.size)
            return aggregate(
                iterations,
                initial,
                lambda acc, _: when(acc < self.size, acc).otherwise(cipher(acc)),
            )

        return let(
            cipher(start.cast("long")),
            lambda x: when(x < self.size, x).otherwise(cycle_walk(x)),
        )

    def _encipher(self, value: Column) -> Column:
        def apply_round(pair: Column, round_index: Column) -> Column:
            left, right = self._halves(pair)
            return (
                right * self._side + (left + self._mix(right, round_index)) % self._side
            )

        return aggregate(sequence(lit(1), lit(self.steps)), value, apply_round)

    def _decipher(self, value: Column) -> Column:
        def invert_round(pair: Column, round_index: Column) -> Column:
            left, right = self._halves(pair)
            return (
                pmod(right - self._mix(left, round_index), lit(self._side)) * self._side
                + left
            )

        return aggregate(sequence(lit(self.steps), lit(1)), value, invert_round)

    def _halves(self, pair: Column) -> tuple[Column, Column]:
        return call_function("div", pair, lit(self._side)), pair % self._side

    def _mix(self, half: Column, round_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("long"), round_index, half), lit(self._side)
        )


def assign_shards(
    df: DataFrame, num_shards: int, *, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number`` (zero-based, sorted by ``order``), its shuffled ``position``, ``shard`` and ``slot``.

    Each position equals ``slot * num_shards + shard``, so shard sizes differ by at most one and slots
    are contiguous. The result depends on the data and the seed, not on partitioning. NULLs sort first
    in ``order``. Ties are broken by a hash of the whole row, and each duplicate row gets its own slot.
    Empty input produces empty output.

    The input is range-partitioned and checkpointed once, so pass only the required columns.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    keyed = df.select(
        struct("*").alias("row"), struct(*map(column, order)).alias("key")
    )
    # Duplicate rows are interchangeable, so any unique id can be used to distribute them across slices.
    keyed = keyed.withColumns(
        {
            "tie": xxhash64(col("row").cast("string")),
            "copy": monotonically_increasing_id(),
        }
    )
    sort_cols = ["key", "tie", "copy"]
    sliced = assign_range_slices(keyed, sort_cols)
    row_num_col = unique_column_name(df, "_number")
    numbered = add_global_row_number(sliced, sort_cols, row_num_col).select(
        "row.*", row_num_col
    )

    def build_fields(position: Column) -> Column:
        return struct(
            (col(row_num_col) - 1).alias("row_number"),
            position.alias("position"),
            (position % num_shards).cast("int").alias("shard"),
            call_function("div", position, lit(num_shards)).alias("slot"),
        )

    permutation = FeistelPermutation(sliced.count(), seed)
    return with_struct_fields(
        numbered, let(permutation.forward(col(row_num_col) - 1), build_fields)
    ).drop(row_num_col)
