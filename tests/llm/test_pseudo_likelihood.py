import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import pseudo_likelihood, queries
from barloom.llm.pseudo_likelihood import (
    TrainingConfig,
    add_pseudo_likelihood,
    build_vocabulary,
    fit_masked_model,
    top_k_by_count,
)
from barloom.llm.window_network import Architecture, WindowNetwork
from tests.llm import plain_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered_column,
    generate_prose,
)
from tests.llm.plain_versions import split_on_whitespace

THOROUGH_TRAINING = TrainingConfig(
    epochs=2, mask_rate=1.0, shard_words=8000, batch_words=128
)


def generate_paired_words(seed: int) -> str:
    """Generate synthetic text of random word pairs in which each opening word determines its closing word."""
    return " ".join(
        f"open{index} close{index}"
        for index in random.Random(seed).choices(range(10), k=40)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        make_documents(spark, [generate_paired_words(seed) for seed in range(200)]),
        training=THOROUGH_TRAINING,
    )


@pytest.fixture(params=[3, 4], ids=["odd embedding", "even embedding"])
def network(request) -> WindowNetwork:
    """Return a randomly initialized network with 11 tokens, a padding token, and bucket IDs 12 to 14."""
    architecture = Architecture(reach=2, embedding=request.param, hidden=4)
    base_network = WindowNetwork.initial(
        np.arange(11, 0, -1), architecture, seed=0, bucket_tokens=[4, 4, 9]
    )
    return replace(
        base_network,
        weights=np.random.default_rng(0).normal(size=len(base_network.weights)),
    )


def test_token_probabilities_at_a_position_sum_to_one(network):
    def score_middle_token(token: int) -> float:
        return network.log_probabilities(
            *network.pad(np.array([3, token, 7]), np.zeros(3, int))
        )[1]

    assert np.exp(list(map(score_middle_token, range(11)))).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "chosen", [range(8), [5, 6, 0, 2, 3, 2]], ids=["all in order", "scattered runs"]
)
def test_gradient_matches_finite_differences(network, chosen):
    sequence, positions = network.pad(
        np.array([0, 10, 12, 4, 12, 14, 1, 2]), np.array([0, 0, 0, 0, 0, 1, 1, 3])
    )
    positions = positions[list(chosen)]

    def compute_loss(delta: np.ndarray) -> float:
        return (
            -replace(network, weights=network.weights + delta)
            .log_probabilities(sequence, positions)
            .sum()
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.weights))
    ]
    gradient = network.gradient(sequence, positions)
    bucket_gradients = np.zeros((3, network.architecture.embedding))
    bucket_gradients[gradient.buckets] = gradient.nuances
    assert list(gradient.buckets) == [0, 2]
    np.testing.assert_allclose(
        np.append(gradient.shared, bucket_gradients), numerical_gradient, atol=1e-6
    )


def test_vocabulary_counts_every_word(spark):
    texts = [generate_prose(seed, 300) for seed in range(10)]
    counts = Counter(word for text in texts for word in text.split())
    vocabulary = build_vocabulary(make_documents(spark, texts).select("text"), 30)
    assert (
        vocabulary.words.to_pylist()
        == sorted(counts, key=lambda word: (-counts[word], word.encode()))[:30]
    )
    assert vocabulary.counts.sum() == counts.total() + 256


@pytest.mark.parametrize("wanted", [0, 1, 3, 40, 500])
def test_top_k_is_exact_with_ties_at_cutoff(spark, many_partitions, wanted):
    totals = list(
        enumerate([2**62, 2**62 + 1, *(1 + 100 // rank for rank in range(1, 200))])
    )
    actual = top_k_by_count(
        spark.createDataFrame(totals, "key INT, count LONG"), wanted
    ).collect()
    assert actual == sorted(totals, key=lambda row: (-row[1], row[0]))[:wanted]


def test_unseen_text_is_scored_with_bidirectional_context(spark, model):
    fluent = generate_paired_words(999)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 80))
    texts = [fluent, shuffled, fluent.replace("close", "qxzjk")]
    means = collect_ordered_column(
        add_pseudo_likelihood(make_documents(spark, texts), model),
        "mean_log_likelihood",
    )
    # With unidirectional context, every other word would be a 1-in-10 guess, for a mean log-likelihood of -1.15.
    assert means[0] > -0.3 and means[1] < -3 and means[2] < means[1]


def test_score_covers_full_text_and_ignores_adjacent_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_paired_words(seed) for seed in range(500)),
    ]
    rows = sorted(add_pseudo_likelihood(make_documents(spark, texts), model).collect())
    assert [row.n_tokens for row in rows] == [
        len(split_on_whitespace(text)) for text in texts
    ]
    assert rows[0][2:] == rows[1][2:] == rows[2][2:] == (0, 0.0, None)
    unbatched_scores = [
        model.score(pa.array([text or ""]))["log_likelihood"][0] for text in texts
    ]
    assert [row.log_likelihood for row in rows] == pytest.approx(
        unbatched_scores, rel=1e-4
    )


def test_model_is_independent_of_partitioning(spark, model, many_partitions):
    docs = make_documents(
        spark, [generate_paired_words(seed) for seed in reversed(range(200))]
    ).repartition(3)
    np.testing.assert_array_equal(
        fit_masked_model(docs, training=THOROUGH_TRAINING).network.weights,
        model.network.weights,
    )


def test_repeated_tail_words_are_scored_by_frequency(spark):
    # Synthetic anagrams with the same last letter, plus one 81-byte word.
    common = "stone"
    rare = "tonse"
    singleton = "notse"
    unseen = "tsnoe"
    long_word = "ston" * 20 + "e"
    counts = {common: 12, rare: 3, long_word: 2, singleton: 1}
    corpus = make_documents(
        spark,
        [f"a a {word} a a" for word, count in counts.items() for _ in range(count)],
    )
    # With one bucket per class, these words are identical as context, so only their own probabilities differ.
    model = fit_masked_model(corpus, frequent_words=1, context_buckets=0)
    texts = [
        f"a a {word} a a {word} a a"
        for word in (common, rare, long_word, singleton, unseen)
    ]
    scores = (
        np.array(
            collect_ordered_column(
                add_pseudo_likelihood(make_documents(spark, texts), model),
                "log_likelihood",
            )
        )
        / 2
    )
    assert np.exp(scores[:3] - scores[0]) == pytest.approx(
        [1, 3 / 12, 2 / 12], rel=1e-3
    )
    assert scores[3] == pytest.approx(scores[4]) and scores[4] < scores[2] - 5
    assert dict(model.vocabulary.tail.collect()) == {common: 12, rare: 3, long_word: 2}
    [token], _ = model.vocabulary.encode(pa.array([common]))
    assert (
        model.vocabulary.counts[token] == 12 + 3 + 2 + model.vocabulary.unseen[ord("e")]
    )


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(), TrainingConfig(epochs=3, mask_rate=0.1, shard_words=50)],
)
def test_every_position_is_a_training_target(spark, monkeypatch, training):
    class TargetCountingNetwork(WindowNetwork):
        """Test double with one weight per token, incremented whenever that token is a training target."""

        def trained(self, sequence, batches, learning_rate):
            targets = sequence[[position for batch in batches for position in batch]]
            return replace(
                self,
                weights=self.weights
                + np.bincount(targets, minlength=len(self.weights)),
            )

    def make_counting_network(counts, architecture, *_):
        return TargetCountingNetwork(
            len(counts), architecture, counts * 0, np.arange(len(counts) + 1)
        )

    monkeypatch.setattr(WindowNetwork, "initial", make_counting_network)
    texts = [
        " ".join(f"w{length}x{position}" for position in range(length))
        for length in (1, 2, 7, 19, 31, 340)
    ]
    model = fit_masked_model(make_documents(spark, texts * 2), training=training)
    tokens, _ = model.vocabulary.encode(pa.array(" ".join(texts).split()))
    assert len(set(tokens)) == 400 and (model.network.weights[tokens] > 0).all()


def test_words_in_same_class_are_distinguished_as_context(spark):
    # Synthetic words with the same last byte, each of which determines the next word.
    rng = random.Random(0)
    phrases = [f"{letter}{index}x {letter}" for letter in "ab" for index in range(4)]
    corpus = make_documents(
        spark, [" ".join(rng.choices(phrases, k=40)) for _ in range(100)]
    )
    model = fit_masked_model(corpus, frequent_words=2, training=THOROUGH_TRAINING)
    assert sorted(model.vocabulary.words.to_pylist()) == ["a", "b"]
    correct_score, swapped_score = model.score(
        pa.array(["a0x a b0x b a1x a", "b0x a a0x b a1x a"])
    )["log_likelihood"]
    assert correct_score > swapped_score + 4


def test_scores_are_independent_of_tail_broadcast_size(spark):
    docs = make_documents(spark, [generate_prose(seed, 300) for seed in range(20)])
    model = fit_masked_model(docs, frequent_words=5, training=TrainingConfig(epochs=1))
    no_broadcast, partial_broadcast, full_broadcast = (
        collect_ordered_column(
            add_pseudo_likelihood(docs, model, travelling_words=size), "log_likelihood"
        )
        for size in (0, 99, 10**6)
    )
    assert no_broadcast == pytest.approx(
        full_broadcast, rel=1e-12
    ) and partial_broadcast == pytest.approx(full_broadcast, rel=1e-12)


def test_tree_aggregation_matches_flat_weight_averaging(spark, monkeypatch):
    docs = make_documents(spark, [generate_paired_words(seed) for seed in range(50)])
    config = TrainingConfig(epochs=1, shard_words=900)
    flat_weights = fit_masked_model(
        docs, context_buckets=4000, training=config
    ).network.weights
    monkeypatch.setattr(pseudo_likelihood, "_FAN_IN", 2)
    tree_weights = fit_masked_model(
        docs, context_buckets=4000, training=config
    ).network.weights
    np.testing.assert_allclose(tree_weights, flat_weights, atol=2.0**-14)


def test_query_matches_reference_scores(spark, corpus_dir, corpus):
    network = fit_masked_model(
        queries.read_text_table(spark, corpus_dir, "documents")
    ).network
    expected = plain_scores.log_likelihoods(
        list(corpus.values()), network.layers(network.weights.astype(float))
    )
    actual = dict(
        queries.pseudo_likelihoods(spark, corpus_dir)
        .select("doc_id", "log_likelihood")
        .collect()
    )
    assert actual == pytest.approx(dict(zip(corpus, expected)), rel=1e-5)
