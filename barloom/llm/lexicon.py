"""Learn a lexicon of abusive terms from labelled documents."""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    flatten,
    monotonically_increasing_id,
)

from barloom.llm.levenshtein import NO_TERM, WILDCARD, FuzzyMatcher, LexiconTrie
from barloom.llm.texts import (
    NOT_ALPHANUMERIC,
    Fields,
    Words,
    binary_array,
    make_translation_table,
    count_distinct_pairs,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    map_text_batches,
)
from barloom.operators.distribution import broadcast_if_small
from barloom.workspace import materialize

_LETTERS_AND_DIGITS = make_translation_table(NOT_ALPHANUMERIC, lower=False)
# (pattern, replacement) pairs for typographic quotes, zero-width characters, and other non-ASCII symbols
# and whitespace.
_PUNCTUATION_REPLACEMENTS = (
    ("[“”„«»]", '"'),
    ("[‘’‚]", "'"),
    (r"\p{Cf}", ""),
    (r"[^\x00-\x7F\p{L}\p{M}\p{N}\p{Z}\p{Cc}]", "~"),
    (r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "),
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class Lexicon:
    """Lowercase ``terms`` and an allowlist of ``harmless`` words within one edit of a term, like "closer" for "loser".

    See :class:`LexiconTrie` for stems and edit budgets. Even the shortest term allows one edit.
    A harmless entry may be a prefix: "moro*" prevents that prefix from counting as a misspelling of "moron*".
    """

    terms: tuple[str, ...] = ()
    harmless: tuple[str, ...] = ()
    max_edits: int = 1

    def matcher(self) -> FuzzyMatcher:
        """Build a new matcher for the terms."""
        return FuzzyMatcher(LexiconTrie(self.terms, self.max_edits, min_edits=1))

    def misspellings(self, words: pa.Array, matcher: FuzzyMatcher) -> pa.Array:
        """Replace each word that misspells a stem with its shortest matching prefix plus the wildcard."""
        is_stem = np.array([*(term.endswith(WILDCARD) for term in self.terms), False])
        term_ids, edits = matcher.match(words)
        forms = words.to_pylist()
        pending = np.flatnonzero(is_stem[term_ids] & (edits > 0))
        length = 0
        while len(pending):
            matches_stem = is_stem[
                matcher.match(
                    pc.utf8_slice_codeunits(words.take(pending), 0, length + 1)
                )[0]
            ]
            for index in pending[matches_stem]:
                forms[index] = forms[index][:length] + WILDCARD
            pending = pending[~matches_stem]
            length = length + 1
        return pa.array(forms, pa.string())


@dataclass(frozen=True)
class LexiconRules:
    """Thresholds for selecting lexicon terms.

    A word is a candidate if it occurs in at least ``min_documents`` toxic documents, regardless of sample size,
    and at least ``min_precision`` of its documents are toxic. A stem with a length in ``stem_lengths`` also needs
    several suffixes, and enough toxic documents that drawing that many in a row has a probability below ``stem_chance``.

    Candidates are selected greedily in score order if their marginal coverage gain reaches ``min_gain``. A
    document contributes 1 if no selected term covers it, 1/2 if one does, and so on, and 0 once
    ``terms_per_document`` do. This excludes spuriously correlated words, as well as ordinary words from
    heavily duplicated toxic texts.
    """

    min_documents: int = 2
    min_precision: float = 0.75
    min_gain: float = 1.5
    terms_per_document: int = 3
    stem_lengths: tuple[int, ...] = (4, 5, 6, 7)
    stem_chance: float = 1e-4


def normalise_and_split_words(texts: pa.Array) -> tuple[pa.Array, Words]:
    """Lowercase the texts and normalise punctuation to ASCII. Return the result and its alphanumeric words."""
    normalised = pc.utf8_lower(texts)
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS:
        normalised = pc.replace_substring_regex(normalised, pattern, replacement)
    return normalised, Words.of(normalised, _LETTERS_AND_DIGITS)


def find_punctuated_words(
    normalised: pa.Array, words: Words, num_separators: int
) -> tuple[np.ndarray, pa.Array]:
    """Find words joined by ``num_separators`` single punctuation marks, like "id!ot".

    Takes the output of :func:`normalise_and_split_words`. Returns each match's first word index and its text.
    """
    data, offsets = to_bytes_and_offsets(normalised)
    ends = words.ends + offsets[words.owners]
    lengths = words.lengths
    links = np.flatnonzero(_IS_PUNCTUATION[data[ends[:-1]]])
    is_adjacent = ends[links + 1] - lengths[links + 1] == ends[links] + 1
    first_indices = links = links[
        is_adjacent & (words.owners[links] == words.owners[links + 1])
    ]
    for step in range(1, num_separators):
        first_indices = first_indices[np.isin(first_indices + step, links)]
    starts = ends[first_indices] - lengths[first_indices]
    sizes = ends[first_indices + num_separators] - starts
    return first_indices, binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    ).cast(pa.string())


def count_terms(
    sample: DataFrame, rules: LexiconRules, max_separators: int = 1
) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents containing each word, punctuated word and stem, per ``fold``."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Fields]:
        labels = batch["label"].to_numpy()
        folds = batch["fold"].to_numpy()
        for vocabulary, doc_indices, term_ids in _iter_term_occurrences(
            batch["text"], rules.stem_lengths, max_separators
        ):
            for fold in np.unique(folds):
                toxic_counts, clean_counts = (
                    np.bincount(
                        term_ids[((folds == fold) & (labels == label))[doc_indices]],
                        minlength=len(vocabulary),
                    )
                    for label in (1, 0)
                )
                seen_ids = np.flatnonzero(toxic_counts + clean_counts)
                counts = {
                    "toxic": toxic_counts[seen_ids],
                    "clean": clean_counts[seen_ids],
                }
                yield {
                    "term": vocabulary.take(seen_ids),
                    "fold": np.full(len(seen_ids), fold),
                    **counts,
                }

    batch_counts = map_text_batches(
        sample, count_batch, "term STRING, fold INT, toxic LONG, clean LONG"
    )
    return materialize(_totals(batch_counts, "term", "fold"))


def learn_lexicon(
    sample: DataFrame, counts: DataFrame, seed_lexicon: Lexicon, rules: LexiconRules
) -> Lexicon:
    """Extend ``seed_lexicon`` using a bounded ``sample`` of ``label`` and ``text`` and its :func:`count_terms` output.

    Each candidate is scored on all its documents. Candidates are ranked in Spark and fetched one partition at a time.
    """
    totals = _totals(counts, "term")
    toxic_docs = sample.where("label = 1")
    candidates = _filter_candidates(
        totals, *sample.selectExpr("count_if(label = 1)", "count(*)").first(), rules
    )
    terms = tuple(
        dict.fromkeys(
            [
                *seed_lexicon.terms,
                *_select_covering_terms(
                    _rank_candidates(candidates, toxic_docs, rules).toLocalIterator(),
                    rules,
                ),
            ]
        )
    )
    harmless = _find_harmless_neighbours(
        totals, Lexicon(terms, max_edits=seed_lexicon.max_edits), rules
    )
    return Lexicon(
        terms,
        tuple(dict.fromkeys([*seed_lexicon.harmless, *harmless])),
        seed_lexicon.max_edits,
    )


def _totals(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _iter_term_occurrences(
    texts: pa.Array, stem_lengths: Sequence[int], max_separators: int = 0
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the vocabulary and distinct (document, term) index pairs for punctuated words, words and each stem length."""
    normalised, words = normalise_and_split_words(texts)
    for num_separators in range(1, max_separators + 1):
        first_indices, terms = find_punctuated_words(normalised, words, num_separators)
        encoded = terms.dictionary_encode()
        yield encoded.dictionary, *count_distinct_pairs(
            words.owners[first_indices], encoded.indices.to_numpy()
        )[:2]
    terms, term_ids = words.distinct()
    doc_indices, term_ids, _ = count_distinct_pairs(words.owners, term_ids)
    yield terms, doc_indices, term_ids
    lengths = pc.utf8_length(terms).to_numpy()[term_ids]
    for length in stem_lengths:
        stems = pc.utf8_slice_codeunits(terms, 0, length).dictionary_encode()
        has_suffix = lengths > length
        stem_doc_indices, stem_ids, _ = count_distinct_pairs(
            doc_indices[has_suffix], stems.indices.to_numpy()[term_ids[has_suffix]]
        )
        yield pc.binary_join_element_wise(
            stems.dictionary, WILDCARD, ""
        ), stem_doc_indices, stem_ids


def _filter_candidates(
    totals: DataFrame, toxic_count: int, labelled_count: int, rules: LexiconRules
) -> DataFrame:
    """Filter ``totals`` to the words and stems that qualify as candidates."""
    min_stem_documents = max(
        rules.min_documents,
        math.log(rules.stem_chance, (toxic_count + 1) / (labelled_count + 2)),
    )
    candidates = materialize(
        totals.where(
            f"toxic >= IF(endswith(term, '{WILDCARD}'), {min_stem_documents}, {rules.min_documents})"
        )
        .where(f"toxic >= {rules.min_precision} * (toxic + clean)")
        .where(~col("term").rlike(r"\p{Punct}."))
    )
    # Drop stems dominated by a single longer candidate, as they would only be a less specific form of it.
    stems_sql = ", ".join(
        [
            "term",
            *(f"left(term, {length}) || '{WILDCARD}'" for length in rules.stem_lengths),
        ]
    )
    exploded_stems = candidates.selectExpr(
        f"explode(array_remove(array({stems_sql}), term)) AS term", "toxic"
    )
    max_extension_counts = exploded_stems.groupBy("term").agg(
        F.max("toxic").alias("longer")
    )
    return (
        candidates.join(max_extension_counts, "term", "left")
        .where("longer IS NULL OR toxic > 1.5 * longer")
        .drop("longer")
    )


def _rank_candidates(
    candidates: DataFrame, toxic_docs: DataFrame, rules: LexiconRules
) -> DataFrame:
    """Return each candidate ``term`` with its ``clean`` count and toxic ``documents``, sorted by descending score."""

    def build_postings(batch: pa.RecordBatch) -> Iterator[Fields]:
        for vocabulary, doc_indices, term_ids in _iter_term_occurrences(
            batch["text"], rules.stem_lengths
        ):
            order = np.argsort(term_ids)
            doc_ids = batch["document"].take(doc_indices[order])
            yield {
                "term": vocabulary,
                "documents": list_array(term_ids[order], doc_ids, len(vocabulary)),
            }

    docs_with_ids = toxic_docs.select(
        "text", monotonically_increasing_id().alias("document")
    )
    candidate_bytes = candidates.selectExpr(
        "coalesce(sum(64 + octet_length(term)), 0)"
    ).first()[0]
    return (
        map_text_batches(
            docs_with_ids, build_postings, "term STRING, documents ARRAY<LONG>"
        )
        .join(broadcast_if_small(candidates, candidate_bytes, row_bytes=1), "term")
        .groupBy("term", "toxic", "clean")
        .agg(flatten(collect_list("documents")).alias("documents"))
        .orderBy(
            desc(expr("toxic * pow(toxic / (toxic + clean + 1), 4)")),
            desc(F.length("term")),
            "term",
        )
        .drop("toxic")
    )


def _select_covering_terms(
    ranked_candidates: Iterable[tuple[str, int, list[int]]], rules: LexiconRules
) -> list[str]:
    """Greedily select candidates that meet the gain and precision thresholds on documents not yet fully covered."""
    coverage, terms = Counter(), {}
    for term, clean_count, doc_ids in ranked_candidates:
        if term.endswith(WILDCARD) and any(
            stem in terms for stem in _wildcard_stems(term, rules)
        ):
            continue
        cover_counts = sorted(
            coverage[doc_id]
            for doc_id in doc_ids
            if coverage[doc_id] < rules.terms_per_document
        )
        is_precise = len(cover_counts) >= rules.min_precision * (
            len(cover_counts) + clean_count
        )
        if (
            is_precise
            and sum(1 / (1 + count) for count in cover_counts) >= rules.min_gain
        ):
            coverage.update(doc_ids)
            terms[term] = None
    return list(terms)


def _wildcard_stems(term: str, rules: LexiconRules) -> set[str]:
    return {term[:length] + WILDCARD for length in rules.stem_lengths} - {term}


def _find_harmless_neighbours(
    totals: DataFrame, lexicon: Lexicon, rules: LexiconRules
) -> list[str]:
    """Find words and prefixes that match as misspellings of a term but occur mostly in clean documents."""
    matcher = lexicon.matcher()

    def find_near_matches(batch: pa.RecordBatch) -> Iterator[Fields]:
        term_ids, edits = matcher.match(batch["text"])
        yield {
            "text": lexicon.misspellings(
                batch["text"].filter((term_ids != NO_TERM) & (edits > 0)), matcher
            )
        }

    clean_words = totals.where(
        f"clean >= toxic AND NOT endswith(term, '{WILDCARD}')"
    ).selectExpr("term AS text")
    return sorted(
        row.text
        for row in map_text_batches(clean_words, find_near_matches, "text STRING")
        .distinct()
        .collect()
    )
