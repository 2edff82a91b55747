"""Lexicon-based toxicity scoring with fuzzy term matching and context weighting."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from barloom.llm.additive_model import logistic
from barloom.llm.labelled import labelled_sample
from barloom.llm.levenshtein import NO_TERM, WILDCARD, FuzzyMatcher
from barloom.llm.lexicon import (
    Lexicon,
    LexiconRules,
    count_terms,
    learn_lexicon,
    normalise_and_split_words,
    find_punctuated_words,
)
from barloom.llm.texts import (
    Fields,
    Words,
    list_array,
    map_text_batches,
    with_text_fields,
)
from barloom.models import newton
from barloom.workspace import materialize

# Words that indicate reported speech or discussion of a term, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote called calling quote quoted word words term terms insult slur"
    " sagte schrieb nannte zitat wort begriff beleidigung"
    " dit écrit traité citation mot terme insulte"
    " dijo escribió llamó palabra término insulto".split()
)
# Second-person words that address the reader, in the same languages.
ADDRESSING_WORDS = frozenset(
    "you your yourself bist dich dein ihr tu toi vous tú eres usted".split()
)

# Prior coefficients for log(1 + evidence), log(1 + word count) and the intercept. With these defaults, one
# unadjusted hit is enough to classify a sentence as toxic, and two are enough for a page.
DEFAULT_COEFFICIENTS = (8.0, -1.0, -2.0)
# Priors for log(1 + ambiguous evidence) and the intercept. Before fitting, ambiguous hits never make a text toxic.
DEFAULT_DOUBT_COEFFICIENTS = (0.0, -4.0)

_HITS_SCHEMA = "ARRAY<STRUCT<place: INT, word: STRING, term: STRING, edits: INT, weight: DOUBLE, doubtful: BOOLEAN>>"
_OPEN_QUOTE = re.compile(r"""(?<!\w)(["'`])(?:(?!\1(?!\w)).)*$""")
_FOLDS = 3
# Strength of the L2 penalty towards the default coefficients, in documents' worth of loss curvature.
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ContextRules:
    """Weight multipliers for lexicon hits. Each hit starts at 1 and is scaled by every applicable factor.

    The context window spans ``reach`` words on either side of the hit, within the same line. ``quoted`` applies
    if quotation marks in the window enclose the hit, and ``reported`` if a reporting word precedes it. If neither
    does, ``addressed`` applies when the window addresses the reader. ``misspelled`` applies once per edit.
    """

    reach: int = 8
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 1.5
    misspelled: float = 0.7
    reporting_words: frozenset[str] = REPORTING_WORDS
    addressing_words: frozenset[str] = ADDRESSING_WORDS

    def weigh(self, before: str, after: str) -> float:
        """Return the context multiplier for a hit, given the text before and after it."""
        before = before.rpartition("\n")[2]
        after = after.partition("\n")[0]
        open_quote = _OPEN_QUOTE.search(before)
        is_quoted = bool(open_quote and re.search(open_quote[1] + r"(?!\w)", after))
        is_reported = not self.reporting_words.isdisjoint(re.findall(r"\w+", before))
        if is_quoted or is_reported:
            return self.quoted**is_quoted * self.reported**is_reported
        return (
            1.0
            if self.addressing_words.isdisjoint(re.findall(r"\w+", f"{before} {after}"))
            else self.addressed
        )


@dataclass(frozen=True)
class SpellingRules:
    """Rules that distinguish obfuscated terms from similar but unrelated words, such as "scam" and "scum".

    A misspelling counts as obfuscation if it differs in a way ordinary words rarely do: a digit, a symbol other
    than an apostrophe, a transposition, or a doubled letter not in ``often_doubled``. It also counts if the term
    has at least ``long_term`` letters and shares a prefix with it, since such near matches are rarely accidental.
    """

    long_term: int = 8
    often_doubled: str = "elos"

    def is_disguise(self, word: str, term: str) -> bool:
        """Return whether the first difference between ``word`` and ``term`` indicates obfuscation."""
        stem = term.removesuffix(WILDCARD)
        pos = len(commonprefix([word, stem]))
        is_non_alpha = word[pos : pos + 1] not in ("", "'") and not word[pos].isalpha()
        is_transposed = word.startswith(
            stem[:pos] + stem[pos : pos + 2][::-1] + stem[pos + 2 :]
        )
        is_doubled = (
            pos > 0
            and word.startswith(stem[:pos] + stem[pos - 1 :])
            and word[pos] not in self.often_doubled
        )
        return (
            is_non_alpha
            or is_transposed
            or is_doubled
            or (pos > 0 and len(stem) >= self.long_term)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, hit weighting rules, and two logistic models that map evidence (summed hit weights) to a score.

    A fuzzy hit is ambiguous (``doubtful``) unless it is obfuscated or within the context window of an exact or
    obfuscated hit. Confident and ambiguous hits are scored by separate models, and the higher score is used.
    """

    lexicon: Lexicon
    context: ContextRules = ContextRules()
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS
    doubt_coefficients: tuple[float, ...] = DEFAULT_DOUBT_COEFFICIENTS
    spelling: SpellingRules = SpellingRules()

    def find_hits(
        self, texts: pa.Array, matcher: FuzzyMatcher
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each text's hits and log1p features: confident evidence, word count and ambiguous evidence."""
        normalised, words = normalise_and_split_words(texts)
        spellings, vocab_ids = words.distinct()
        term_ids, edits, is_hit = self._match(spellings, matcher)
        is_matched = is_hit[vocab_ids]
        positions = np.flatnonzero(is_matched)
        matches = [
            [
                positions,
                positions,
                term_ids[vocab_ids[positions]],
                edits[vocab_ids[positions]],
            ]
        ]
        matched_spellings = [spellings.take(vocab_ids[positions])]
        for num_symbols in range(1, self.lexicon.max_edits + 1):
            starts, spellings = find_punctuated_words(normalised, words, num_symbols)
            term_ids, edits, is_hit = self._match(spellings, matcher)
            # Drop overlapping matches so that each word belongs to at most one hit.
            for index in np.flatnonzero(is_hit):
                span_matched = is_matched[
                    starts[index] : starts[index] + num_symbols + 1
                ]
                is_hit[index] = not span_matched.any()
                span_matched |= is_hit[index]
            matches.append(
                [
                    starts[is_hit],
                    starts[is_hit] + num_symbols,
                    term_ids[is_hit],
                    edits[is_hit],
                ]
            )
            matched_spellings.append(spellings.filter(is_hit))
        matches = np.hstack(matches)
        order = np.argsort(matches[0])
        positions, last_positions, term_ids, edits = matches[:, order]
        text_ids = words.owners[positions]
        windows = _iter_context_windows(
            normalised, words, positions, last_positions, self.context.reach
        )
        weights = (
            np.array([self.context.weigh(*window) for window in windows])
            * self.context.misspelled**edits
        )
        hit_words = pa.concat_arrays(matched_spellings).take(order)
        hit_terms = pa.array(self.lexicon.terms, pa.string()).take(term_ids)
        is_confident = edits == 0
        for index in np.flatnonzero(edits):
            is_confident[index] = self.spelling.is_disguise(
                hit_words[index].as_py(), hit_terms[index].as_py()
            )
        # Pad the positions between texts so that a context window never crosses a text boundary.
        offsets = positions + text_ids * self.context.reach
        radius = self.context.reach
        is_ambiguous = offsets[is_confident].searchsorted(offsets - radius) == offsets[
            is_confident
        ].searchsorted(offsets + radius, "right")
        hits = {
            "place": positions - words.firsts[text_ids],
            "word": hit_words,
            "term": hit_terms,
            "edits": edits,
            "weight": weights,
            "doubtful": is_ambiguous,
        }
        evidence, ambiguous_evidence = (
            np.bincount(text_ids, weights * mask, len(texts))
            for mask in (~is_ambiguous, is_ambiguous)
        )
        features = np.log1p(
            np.column_stack([evidence, words.counts, ambiguous_evidence])
        )
        return (
            list_array(text_ids, pa.record_batch(hits).to_struct_array(), len(texts)),
            features,
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic. A text without evidence scores 0."""

        def predict_proba(
            inputs: np.ndarray, coefficients: tuple[float, ...]
        ) -> np.ndarray:
            return np.where(
                inputs[:, 0] > 0,
                logistic(newton.compute_margins(inputs, np.array(coefficients))),
                0.0,
            )

        return np.maximum(
            predict_proba(features[:, :2], self.coefficients),
            predict_proba(features[:, 2:], self.doubt_coefficients),
        )

    def _match(
        self, spellings: pa.Array, matcher: FuzzyMatcher
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's nearest term and edit distance, and a hit mask that excludes allowlisted words."""
        term_ids, edits = matcher.match(spellings)
        is_hit = term_ids != NO_TERM
        allowlist = pa.array(self.lexicon.harmless, pa.string())
        candidates = spellings.filter(is_hit)
        is_allowed = pc.or_(
            pc.is_in(candidates, allowlist),
            pc.is_in(self.lexicon.misspellings(candidates, matcher), allowlist),
        )
        is_hit[np.flatnonzero(is_hit)] = ~is_allowed.to_numpy(zero_copy_only=False)
        return term_ids, edits, is_hit


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_labels: int = 30_000,
    seed_lexicon: Lexicon = Lexicon(),
    rules: LexiconRules = LexiconRules(),
    context: ContextRules = ContextRules(),
    spelling: SpellingRules = SpellingRules(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on a :func:`labelled_sample` of at most ``max_labels`` documents.

    ``seed_lexicon``, empty by default, is extended using the full sample. A lexicon overfits its training texts,
    so the logistic models are calibrated on a held-out third of the sample, using a lexicon learned from the
    rest. The sample is deduplicated by text and label. With no toxic labels, only the seed terms are used.
    """
    sample = (
        labelled_sample(docs, labels, label, max_labels, doc_id=doc_id, text=text)
        .drop("doc_id")
        .distinct()
    )
    sample = materialize(
        sample.select("label", "text", pmod(F.hash("text"), lit(_FOLDS)).alias("fold"))
    )
    term_counts = count_terms(sample, rules, seed_lexicon.max_edits)
    train_lexicon = learn_lexicon(
        sample.where("fold > 0"), term_counts.where("fold > 0"), seed_lexicon, rules
    )
    calibrated = _calibrate(
        ToxicityModel(train_lexicon, context, spelling=spelling),
        sample.where("fold = 0"),
    )
    return replace(
        calibrated, lexicon=learn_lexicon(sample, term_counts, seed_lexicon, rules)
    )


def add_toxicity_score(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    score: str = "score",
    hits: str = "hits",
) -> DataFrame:
    """Add a ``score`` column (0 to 1) and its contributing ``hits``, computed only from each row's full text.

    Each hit has a zero-based word position (``place``), the ``word``, the matched ``term``, the edit distance
    (``edits``), a ``weight`` and an ambiguity flag (``doubtful``). Ties in edit distance are broken by lexicon
    order. Texts without hits, including NULL and empty ones, score 0. Long words are compared only up to the
    length of the longest term. Rows are scored independently, without a shuffle, so identical texts get identical
    scores, duplicate rows are preserved and empty input produces empty output.
    """
    matcher = model.lexicon.matcher()

    def score_batch(texts: pa.Array) -> Fields:
        batch_hits, features = model.find_hits(texts, matcher)
        return {score: model.scores(features), hits: batch_hits}

    return with_text_fields(
        docs, text, score_batch, f"`{score}` DOUBLE, `{hits}` {_HITS_SCHEMA}"
    )


def _iter_context_windows(
    texts: pa.Array,
    words: Words,
    first_positions: np.ndarray,
    last_positions: np.ndarray,
    radius: int,
) -> Iterator[tuple[str, str]]:
    """Yield the text before and after each word span, up to ``radius`` words plus surrounding punctuation."""
    text_ids = words.owners[first_positions]
    starts = words.ends - words.lengths
    before_window = first_positions - radius - 1
    after_window = last_positions + radius + 1
    left_bounds = np.where(
        before_window >= words.firsts[text_ids],
        words.ends.take(before_window, mode="clip"),
        0,
    )
    text_lengths = pc.binary_length(texts).to_numpy()
    right_bounds = np.where(
        after_window < words.firsts[text_ids + 1],
        starts.take(after_window, mode="clip"),
        text_lengths[text_ids],
    )
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    for text_id, left, start, end, right in zip(
        text_ids,
        left_bounds,
        starts[first_positions],
        words.ends[last_positions],
        right_bounds,
    ):
        yield encoded_texts[text_id][left:start].decode(), encoded_texts[text_id][
            end:right
        ].decode()


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit one logistic model on labelled texts with confident hits, and the other on those with only ambiguous hits."""
    matcher = model.lexicon.matcher()

    def extract_features(batch: pa.RecordBatch) -> Iterator[Fields]:
        _, features = model.find_hits(batch["text"], matcher)
        yield {
            **dict(zip(("evidence", "words", "doubts"), features.T)),
            "label": batch["label"],
        }

    features_df = map_text_batches(
        sample,
        extract_features,
        "evidence DOUBLE, words DOUBLE, doubts DOUBLE, label INT",
    )
    rows_with_hits = features_df.where("evidence + doubts > 0").toArrow()
    matrix = np.column_stack([column.to_numpy() for column in rows_with_hits.columns])
    matrix = matrix[np.lexsort(matrix.T)]
    confident_rows = matrix[matrix[:, 0] > 0]
    ambiguous_rows = matrix[matrix[:, 0] == 0]
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            confident_rows[:, :2], confident_rows[:, 3], model.coefficients
        ),
        doubt_coefficients=_fit_logistic_regression(
            ambiguous_rows[:, 2:3], ambiguous_rows[:, 3], model.doubt_coefficients
        ),
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, defaults: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit a logistic regression with an L2 penalty that shrinks the coefficients towards ``defaults``."""
    design = np.column_stack([features, np.ones(len(labels))])
    prior = np.array(defaults)
    # Using an upper bound on the Hessian ensures every step reduces the loss (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(
        design.T @ design / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    )
    coefficients, step = prior, np.inf
    while np.abs(step).max() > 1e-4:
        residuals = logistic(design @ coefficients) - labels
        step = inv_hessian_bound @ (
            design.T @ residuals + _PRIOR_STRENGTH * (coefficients - prior)
        )
        coefficients = coefficients - step
    return tuple(coefficients.tolist())
