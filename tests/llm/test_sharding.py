from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from barloom.llm.sharding import FeistelPermutation, assign_shards


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1025])
def test_feistel_permutation_covers_range_and_is_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    ids, positions, restored_ids = zip(
        *permuted_df.withColumn("back", permutation.backward(col("position"))).collect()
    )
    assert sorted(positions) == list(ids) == list(restored_ids)


def test_feistel_permutation_scales_to_trillion_rows_without_lookup_table(spark):
    permutation = FeistelPermutation(10**12 + 1)
    sample_df = spark.range(10**12 - 99, 10**12 + 1).withColumn(
        "position", permutation.forward(col("id"))
    )
    assert (
        sample_df.where(permutation.backward(sample_df.position) == sample_df.id)
        .where(sample_df.position <= 10**12)
        .count()
        == 100
    )


def test_shards_are_balanced_contiguous_shuffled_and_independent_of_partitioning(
    spark, many_partitions
):
    docs = spark.range(1003).selectExpr("id * id AS doc_id")
    rows = sorted(assign_shards(docs, 10).collect())
    assert [row.row_number for row in rows] == list(range(1003))
    assert {(row.shard, row.slot) for row in rows} == {
        (position % 10, position // 10) for position in range(1003)
    }
    assert abs(np.corrcoef([row.position for row in rows], range(1003))[0, 1]) < 0.1
    assert sorted(assign_shards(docs.repartition(5), 10).collect()) == rows
    assert (
        sum(map(tuple.__eq__, sorted(assign_shards(docs, 10, seed=1).collect()), rows))
        < 10
    )


def test_null_ids_ties_and_duplicate_rows_get_unique_positions(spark, many_partitions):
    rows = [(None, "a"), (None, None), (1, "a"), (1, "b"), *[(2, "same")] * 30]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    sharded_rows = assign_shards(docs, 40).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert sorted(row.shard for row in sharded_rows) == list(range(34))
    assert Counter(assign_shards(docs.repartition(3), 40).collect()) == Counter(
        sharded_rows
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(spark.range(1), 0, order=["id"])
