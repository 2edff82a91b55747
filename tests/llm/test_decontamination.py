import random
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.benchmark_index import BenchmarkIndex, index_benchmark
from barloom.llm.decontamination import find_contamination, search_texts
from barloom.llm.texts import to_bytes_and_offsets
from barloom.llm.wu_manber import PatternSet
from tests.llm import plain_versions
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose

# Synthetic benchmark items: long, short, overlapping, duplicate, empty, and with a null ID.
BENCHMARK_ITEMS = [
    (1, generate_prose(1, 40)),
    (10, generate_prose(1, 25)),
    (2, generate_prose(2, 10)),
    (2, "a second text, same id"),
    (3, "Two words"),
    (3, "Two words"),
    (4, "a a"),
    (5, "one"),
    (6, None),
    (7, "?!"),
    (None, "b c"),
]


def make_pattern_set(patterns: list[str]) -> PatternSet:
    data, offsets = to_bytes_and_offsets(pa.array(patterns, pa.string()))
    return PatternSet.of(data, offsets[:-1], np.diff(offsets))


def make_benchmark_index(
    items: list[tuple[int | None, str | None]], window: int
) -> BenchmarkIndex:
    ids = pa.array([item_id for item_id, _ in items], pa.int64()).cast(pa.string())
    texts = pa.array([text or "" for _, text in items], pa.string())
    return BenchmarkIndex.of(pa.table({"item_id": ids, "text": texts}), window)


@settings(max_examples=150, deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=40), max_size=8),
    st.lists(st.text("ab", max_size=150), max_size=6),
)
def test_finds_all_pattern_occurrences(patterns, fillers):
    patterns = sorted(patterns)
    text = "".join(map("".join, zip(fillers, patterns * 3)))
    matches = make_pattern_set(patterns).find(np.frombuffer(text.encode(), np.uint8))
    candidates = product(range(len(text)), range(len(patterns)))
    expected = [
        (offset, index)
        for offset, index in candidates
        if text.startswith(patterns[index], offset)
    ]
    assert sorted(zip(*matches)) == expected


def test_most_blocks_allow_maximum_shift():
    [tables] = make_pattern_set(
        [generate_prose(seed, 10) for seed in range(100)]
    ).groups
    assert (
        tables.shifts.max() >= 17
        and np.mean(tables.shifts == tables.shifts.max()) > 0.9
    )


def test_index_stores_words_once_across_overlapping_windows():
    items = pa.table(
        {
            "item_id": list("abcde"),
            "text": [generate_prose(seed, 10_000) for seed in range(5)],
        }
    )
    windows = BenchmarkIndex.of(items, 10).windows
    assert windows.data.nbytes <= items.nbytes < windows.lengths.sum() / 9


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.sampled_from([None, 1, 2, 10]), st.text("ab ", max_size=12)),
            max_size=3,
        ),
        max_size=4,
    ),
    st.lists(st.lists(st.text("aB ,", max_size=30), max_size=4), max_size=4),
    st.integers(0, 200),
)
def test_serialized_indexes_match_reference_regardless_of_batching(
    blocks, batches, buffer_bytes
):
    indexes = [
        BenchmarkIndex.unpack(make_benchmark_index(block, 2).pack()) for block in blocks
    ]
    results = search_texts(
        (pa.array(texts, pa.string()) for texts in batches), indexes, buffer_bytes
    )
    rows = [
        row
        for result in results
        for row in zip(*(values.to_pylist() for values in result.columns()))
    ]
    assert rows == [
        plain_versions.contamination(text, list(chain(*blocks)), 2)
        for text in chain(*batches)
    ]


def test_small_batches_are_buffered_to_share_index_passes():
    class IterationCountingList(list):
        passes = 0

        def __iter__(self):
            self.passes += 1
            return super().__iter__()

    indexes = IterationCountingList([make_benchmark_index(BENCHMARK_ITEMS, 10)])
    results = list(search_texts([pa.array(["one " * 200])] * 100, indexes, 25_000))
    assert len(results) == 100 and indexes.passes == 4


def test_task_caches_only_indexes_within_memory_budget(spark):
    benchmark = spark.createDataFrame(
        [(seed, generate_prose(seed, 200)) for seed in range(6)],
        "item_id LONG, text STRING",
    )
    indexes = index_benchmark(benchmark, 10, 500, 200_000)
    sizes = [len(index.pack()) for index in indexes]
    num_cached = len(indexes.resident)
    assert len(sizes) == 6 and 0 < sum(sizes[:num_cached]) <= 200_000 < sum(
        sizes[: num_cached + 1]
    )
    assert [first is second for first, second in zip(indexes, indexes)] == [
        True
    ] * num_cached + [False] * (6 - num_cached)


@pytest.mark.parametrize(
    ("block_bytes", "resident_bytes"), [(1 << 20, 0), (250, 1 << 30), (40, 300_000)]
)
def test_single_scan_matches_reference_regardless_of_block_size(
    spark, block_bytes, resident_bytes
):
    passage = BENCHMARK_ITEMS[0][1].split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(3, 4000)} {' -- '.join(passage[5:17]).replace('a', 'A')} {generate_prose(4, 50)} {BENCHMARK_ITEMS[2][1]}",
        " ".join(passage[:9]),
        # A single window split across two adjacent rows.
        " ".join(passage[20:25]),
        " ".join(passage[25:30]),
        "x" + " ".join(passage[30:40]),
        "someone, oneself, one",
        " ".join(random.Random(0).choices("abc", k=2000)),
    ]
    docs = make_documents(spark, texts).union(
        make_documents(spark, texts).selectExpr("nullif(doc_id, 3)", "text")
    )
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id LONG, text STRING")
    result_df = find_contamination(
        docs, benchmark, block_bytes=block_bytes, resident_bytes=resident_bytes
    )
    input_plan, result_plan = (
        df._jdf.queryExecution().executedPlan().toString() for df in (docs, result_df)
    )
    assert all(
        result_plan.count(node) == input_plan.count(node)
        for node in ("Scan", "Exchange", "Join")
    )
    rows = result_df.collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert (
            row.n_words,
            row.hit_words,
            row.item_ids,
        ) == plain_versions.contamination(row.text, BENCHMARK_ITEMS, 10)
        assert row.contaminated == bool(row.hit_words)
    assert any({"1", "10", "2"} <= set(row.item_ids) for row in rows)


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        make_documents(spark, ["some words"]),
        spark.createDataFrame([], "item_id LONG, text STRING"),
    )
    assert result_df.first()[2:] == (2, [], [], False)
