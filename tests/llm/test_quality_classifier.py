import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.additive_model import BoostingConfig, fit_additive_model, grow_tree
from barloom.llm.labelled import labelled_sample
from barloom.llm.quality import add_quality_score, fit_quality_model, text_features
from tests.llm.corpus import make_documents, collect_ordered_column, generate_prose

LABEL_SCHEMA = "doc_id LONG, quality INT"


def test_tree_splits_where_residuals_change():
    bin_values, gain = grow_tree(
        np.array([[-1.0, -1, 4, 4, 4, 0], np.ones(6)]), leaves=3, penalty=1e-9
    )
    assert bin_values == pytest.approx([-1, -1, 4, 4, 4, 0]) and gain == pytest.approx(
        50 - 100 / 6
    )


def test_interaction_needs_pairwise_term_but_nonlinear_main_effect_does_not():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    interaction_labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    nonlinear_labels = (np.abs(features[:, 2]) > 0.7).astype(float)

    def compute_holdout_accuracy(labels: np.ndarray, num_pairs: int) -> float:
        model = fit_additive_model(
            features[:4000], labels[:4000], BoostingConfig(pairs=num_pairs)
        )
        assert [term.features for term in model.terms[4:]] == [(1, 3)] * num_pairs
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    assert compute_holdout_accuracy(nonlinear_labels, 0) > 0.98
    assert (
        compute_holdout_accuracy(interaction_labels, 0) < 0.6
        and compute_holdout_accuracy(interaction_labels, 1) > 0.95
    )


def test_features_for_short_and_empty_texts():
    features = text_features(pa.array(["", "go go NOW!\ngo go NOW!\n\n42", "42"]))
    assert not any(values[0] for values in features.values())
    expected = {
        "words": 7,
        "capitals": 6 / 25,
        "stutters": 2 / 7,
        "repeated_words": 4 / 7,
        "repeated_lines": 1 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)
    assert features["stutters"][2] == 0


def test_separates_corrupted_text_from_prose_on_holdout_set(spark):
    # Every fourth synthetic text is deliberately corrupted.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 80,
    ]
    texts = [
        (
            corruptions[seed % 3](generate_prose(seed, 90))
            if seed % 4 == 0
            else generate_prose(seed, 90)
        )
        for seed in range(300)
    ]
    docs = make_documents(spark, texts)
    labels = [(seed, int(seed % 4 > 0)) for seed in range(300)]
    model = fit_quality_model(docs, spark.createDataFrame(labels[:200], LABEL_SCHEMA))
    scores = collect_ordered_column(add_quality_score(docs, model), "score")
    assert [int(score > 0.5) for score in scores[200:]] == [
        label for _, label in labels[200:]
    ]
    retrained_model = fit_quality_model(
        docs.repartition(5), spark.createDataFrame(labels[:200][::-1], LABEL_SCHEMA)
    )
    assert (
        collect_ordered_column(add_quality_score(docs, retrained_model), "score")
        == scores
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, None), (None, 1)], 0.5), ([(0, 1), (1, 1)], 0.75)],
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = make_documents(spark, [None, "words"])
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert collect_ordered_column(
        add_quality_score(docs, model), "score"
    ) == pytest.approx([score, score])


def test_sample_size_is_bounded_with_duplicate_join_keys(spark):
    docs = spark.range(900).selectExpr("id % 30 AS doc_id", "string(id) AS text")
    labels = spark.range(90).selectExpr("id % 30 AS doc_id", "int(id % 2) AS quality")
    assert labelled_sample(docs, labels, "quality", 12).count() == 12
