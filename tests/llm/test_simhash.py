import random
from collections import Counter

import numpy as np
import pytest

from barloom.llm import ball_hashing
from barloom.llm.ball_hashing import Ball, link_fingerprints
from barloom.llm.components import connected_components
from barloom.llm.simhash import (
    add_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from barloom.llm.skew import salted_left_join
from tests.llm import plain_versions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered_column,
    generate_prose,
)


def make_near_duplicate_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints, most at Hamming distance 1-7 from a previously generated one."""
    rng = random.Random(0)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints[-9:]) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_are_bitwise_majority_of_shingle_hashes(spark, width):
    texts = [*EDGE_CASE_TEXTS, "an even number of shingles", generate_prose(0, 5000)]
    fingerprints = collect_ordered_column(
        add_fingerprints(make_documents(spark, texts), shingle_words=width),
        "fingerprint",
    )
    assert [value % 2**64 for value in fingerprints] == [
        plain_versions.compute_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 5])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, many_partitions, radius
):
    fingerprints = make_near_duplicate_fingerprints(300)
    edges_df = link_fingerprints(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint LONG"),
        radius,
    )
    expected = plain_versions.hamming_components(
        {value: value for value in fingerprints}, radius
    )
    assert plain_versions.least_reachable(fingerprints, edges_df.collect()) == expected


def test_large_cell_yields_same_edges_across_multiple_passes(monkeypatch):
    fingerprints = np.array(make_near_duplicate_fingerprints(100), np.int64).view(
        np.uint64
    )
    ball = Ball.of(4, len(fingerprints))
    cells = (
        ball_hashing._fold_bits(fingerprints, ball.cell_bits)[:, None] ^ ball.moves
    ).ravel()

    def collect_edges_per_pass() -> list[set]:
        return [
            set(zip(*endpoints))
            for endpoints in ball.links(cells, np.repeat(fingerprints, len(ball.moves)))
        ]

    [single_pass_edges] = collect_edges_per_pass()
    monkeypatch.setattr(ball_hashing, "VARIANTS_AT_ONCE", 20_000)
    assert (len(ball.masks), len(ball.moves)) == (2081, 79)
    assert (
        len(collect_edges_per_pass()) > 3
        and set().union(*collect_edges_per_pass()) == single_pass_edges
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints = Ball.of(4, 0).masks.view(np.int64).tolist()
    edges_df = link_fingerprints(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint LONG"),
        4,
    )
    assert len(fingerprints) - 1 <= edges_df.count() <= 8 * len(fingerprints)


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 501),
        (501, 500),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (7, 7), (600, 600), (601, None)], "low LONG, high LONG"
    )
    expected = plain_versions.least_reachable(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_salted_join_spreads_hot_key_across_partitions(spark, setting, many_partitions):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id < 2900, 0, nullif(id, 2999)) AS key"
    )
    joined_df = salted_left_join(
        skewed_df, spark.sql("SELECT 0L AS key, 'hot' AS value"), "key", "id"
    )
    assert dict(joined_df.groupBy("value").count().collect()) == {
        "hot": 2900,
        None: 100,
    }
    assert (
        max(
            Counter(
                joined_df.selectExpr("spark_partition_id()", "value").collect()
            ).values()
        )
        < 1500
    )


def test_deduplication_handles_near_duplicates_duplicate_rows_and_null_ids(spark):
    long_text = generate_prose(1, 3000)
    other_text = generate_prose(2, 300)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, " "),
        (4, "unlike"),
    ]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    groups = [
        (row.doc_id, row.component_id) for row in near_duplicate_groups(docs).collect()
    ]
    assert sorted(groups, key=str) == [
        (3, 3),
        (4, 4),
        (5, 3),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 8),
        (None, 3),
    ]
    assert sorted(drop_near_duplicates(docs).collect()) == [
        rows[1],
        rows[7],
        rows[3],
        rows[5],
    ]


def test_deduplication_keeps_unique_document_with_null_id(spark):
    docs = spark.createDataFrame([(None, "alone")], "doc_id LONG, text STRING")
    assert drop_near_duplicates(docs).collect() == [(None, "alone")]
