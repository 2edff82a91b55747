"""Text quality classifier based on character, word, line and repetition statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive_model
from barloom.llm.labelled import labelled_sample
from barloom.llm.texts import (
    WHITE_SPACE,
    Fields,
    Words,
    make_translation_table,
    count_distinct_pairs,
    to_bytes_and_offsets,
    lengths_to_parent_indices,
    map_text_batches,
    with_text_fields,
)

# Byte categories. The fraction of a text's bytes in each category is a feature.
BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "white_space": WHITE_SPACE,
    "non_ascii": bytes(range(0x80, 0x100)),
}
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20

_CASE_PRESERVING_TABLE = make_translation_table(WHITE_SPACE, lower=False)


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each text's features, keyed by name in the model's feature order. All are 0 for an empty text."""
    words = Words.of(texts, _CASE_PRESERVING_TABLE)
    return (
        _byte_features(texts)
        | _word_features(words)
        | _repetition_features(words)
        | _line_features(texts, words)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_labels: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Train a model to predict ``label`` from text, on a :func:`labelled_sample` of at most ``max_labels`` documents.

    Features are computed on the executors, so the texts are never collected. The model does not depend on row
    order. With no labels it scores every text 0.5, and with a single class it is biased towards that class.
    """
    feature_names = list(text_features(pa.array([""])))

    def extract_features(batch: pa.RecordBatch) -> Iterator[Fields]:
        yield {"label": batch["label"], **text_features(batch["text"])}

    sample = labelled_sample(
        docs, labels, label, max_labels, doc_id=doc_id, text=text
    ).drop("doc_id")
    features = map_text_batches(
        sample,
        extract_features,
        ", ".join(["label INT", *(f"{name} DOUBLE" for name in feature_names)]),
    )
    matrix = np.column_stack(
        [values.to_numpy() for values in features.toArrow().columns]
    )
    matrix = matrix[np.lexsort(matrix.T)]
    return fit_additive_model(matrix[:, 1:], matrix[:, 0], boosting)


def add_quality_score(
    docs: DataFrame, model: AdditiveModel, *, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a ``score`` column with the probability that the label is 1, computed from the full text alone.

    NULL texts are scored as empty strings. Rows are scored independently, without a shuffle, so identical texts
    get identical scores, duplicate rows are preserved and empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> Fields:
        return {
            score: model.probabilities(
                np.column_stack(list(text_features(texts).values()))
            )
        }

    return with_text_fields(docs, text, score_batch, f"`{score}` DOUBLE")


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    counts = np.bincount(
        lengths_to_parent_indices(sizes) * 256 + data, minlength=len(texts) * 256
    ).reshape(-1, 256)
    return {
        name: _safe_ratio(counts[:, list(byte_values)].sum(axis=1), sizes)
        for name, byte_values in BYTE_KINDS.items()
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    def mean(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(words.per_text(values), words.counts)

    lengths = words.lengths
    return {
        "words": words.counts.astype(np.float64),
        "word_length": mean(lengths),
        "word_length_variance": mean(lengths**2) - mean(lengths) ** 2,
        "short_words": mean(lengths <= SHORT_WORD_BYTES),
        "long_words": mean(lengths >= LONG_WORD_BYTES),
        "sentence_ends": mean(np.isin(words.data[words.gaps[1:] - 1], list(b".!?"))),
    }


def _repetition_features(words: Words) -> dict[str, np.ndarray]:
    _, word_indices = words.distinct()
    text_indices, _, occurrences = count_distinct_pairs(words.owners, word_indices)
    max_repeats = np.zeros_like(words.counts)
    np.maximum.at(max_repeats, text_indices, occurrences - 1)
    is_consecutive_repeat = (np.diff(word_indices, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return {
        "repeated_words": _safe_ratio(
            np.bincount(text_indices, occurrences - 1, len(words.counts)), words.counts
        ),
        "commonest_word": _safe_ratio(max_repeats, words.counts),
        "stutters": _safe_ratio(words.per_text(is_consecutive_repeat), words.counts),
    }


def _line_features(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    is_non_empty = pc.binary_length(lines).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[is_non_empty]
    unique_line_text_indices, _, _ = count_distinct_pairs(
        text_indices, lines.dictionary_encode().indices.to_numpy()[is_non_empty]
    )
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return {
        "words_per_line": _safe_ratio(words.counts, line_counts),
        "repeated_lines": _safe_ratio(
            line_counts - np.bincount(unique_line_text_indices, minlength=len(texts)),
            line_counts,
        ),
    }
