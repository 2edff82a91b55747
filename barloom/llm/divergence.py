"""Quality rule that measures how far a document's character and word distributions diverge from its language's.

The character class and common word histograms are compared with a per-language reference using the base-2
Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint). Uses only built-in Spark functions.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    find_in_set,
    from_json,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from barloom.llm.columns import (
    column,
    let,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from barloom.llm.skew import salted_left_join
from barloom.operators import distribution
from barloom.operators.slices import assign_range_slices, running_sums
from barloom.workspace import materialize

# Bins of the character histogram. An extra final bin counts all other characters.
CHARACTER_CLASSES = {
    "letter": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "space": r"\s\p{Z}",
    "capital": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r".,;:!?'\x22()\-\p{Pi}\p{Pf}\p{Pd}¿¡…。、，",
}
LETTERS = r"[\p{L}\p{M}]+"

_COMMON_CHARACTERS = string.ascii_lowercase + " "
# Per-document frequencies are summed in fixed point so that the result does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24
# Frequencies are quantised to this many steps before taking the median, which bounds per-task memory.
_MEDIAN_STEPS = 1 << 12
_REFERENCE_SCHEMA = (
    "STRUCT<language STRING, class_shares ARRAY<DOUBLE>, words ARRAY<STRING>, word_shares ARRAY<DOUBLE>,"
    " class_noise DOUBLE, word_noise DOUBLE>"
)
# Upper bounds on the overhead per reference and per word, excluding the strings themselves.
_REFERENCE_BYTES = 256
_WORD_BYTES = 32
# Sentinels that cannot collide with a real word. They carry the weight of all words in a text and of a single word.
_ALL_WORDS, _ONE_WORD = "*", "1"


@dataclass(frozen=True)
class LanguageReference:
    """Expected relative frequencies of the character classes and top ``words``, each ending in a remainder bin.

    The noise fields give the uncertainty of the frequencies as the reciprocal of the effective sample size.
    """

    language: str | None
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]
    class_noise: float = 0.0
    word_noise: float = 0.0


@dataclass(frozen=True)
class DivergenceLimits:
    """Thresholds for flagging a document as divergent.

    A histogram with fewer than ``min_chars`` or ``min_words`` observations is unreliable and is skipped. Short
    documents and references fitted on little data are still subject to sampling error, so the threshold on the
    squared distance is raised by ``chance_factor`` times the expected divergence between two such samples.
    """

    max_class_distance: float = 0.18
    max_word_distance: float = 0.25
    min_chars: int = 200
    min_words: int = 50
    chance_factor: float = 2.0


def fit_reference_table(
    docs: DataFrame,
    *,
    common_words: int = 20,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Fit one row of :class:`LanguageReference` fields for each language with at least one non-empty text.

    All documents are used and weighted equally, regardless of length. The NULL language gets a
    reference only if no other language does. Ties between words are broken by sort order. Sums are
    partially aggregated in each task before the shuffle.
    """
    texts = docs.select(
        column(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    )
    class_medians = materialize(_class_medians(texts))
    has_language = col("language").isNotNull()
    if not class_medians.where(has_language).isEmpty():
        class_medians = class_medians.where(has_language)
        texts = texts.where(has_language)
    word_totals = _word_totals(texts, common_words).withColumnRenamed(
        "language", "counted"
    )
    top_words = coalesce("commonest", array())
    return materialize(
        class_medians.join(
            word_totals, col("language").eqNullSafe(col("counted")), "left"
        ).select(
            "language",
            _normalise_totals(col("medians")).alias("class_shares"),
            top_words["word"].alias("words"),
            _normalise_totals(
                _append_remainder(top_words["weight"], coalesce("everything", lit(1)))
            ).alias("word_shares"),
            "class_noise",
            coalesce("word_noise", lit(1.0)).alias("word_noise"),
        )
    )


def fit_references(docs: DataFrame, **options: int | str) -> list[LanguageReference]:
    """Collect the rows of :func:`fit_reference_table`, sorted by language, for inspection or editing."""
    rows = fit_reference_table(docs, **options).orderBy("language").collect()
    return [LanguageReference(*row) for row in rows]


def add_divergence(
    docs: DataFrame,
    references: DataFrame | Sequence[LanguageReference],
    limits: DivergenceLimits = DivergenceLimits(),
    *,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add ``reference_language``, ``class_distance``, ``word_distance`` and the ``divergent`` flag.

    A document with a NULL language is compared with the nearest reference, with a penalty for noisy references.
    The same applies if its language has no reference, but then only the character distance is evaluated, since
    word frequencies do not transfer between languages. Ties are broken by character distance, then language name.
    A distance is NULL and ignored if it does not apply, the text is too short (including NULL and empty
    texts) or there are no references.

    Each row is scored independently on its full text, so duplicates are preserved and empty input gives empty
    output. No shuffle is needed if ``references``, one per language, is small enough to broadcast. Otherwise rows
    are joined on language, and only unmatched rows search the other references, one block at a time.
    """
    if not isinstance(references, DataFrame):
        reference_array = from_json(
            lit(json.dumps(list(map(asdict, references)))),
            f"ARRAY<{_REFERENCE_SCHEMA}>",
        )
        references = docs.sparkSession.range(1).select(inline(reference_array))
    ref_col = unique_column_name(docs, "_own")
    candidates_col = unique_column_name(docs, "_offered")
    doc_language = column(language).cast("string")
    ref_language = col(ref_col).language
    ref_bytes = (
        _REFERENCE_BYTES
        + octet_length(concat_ws("", "language", "words"))
        + _WORD_BYTES * size("words")
    )
    ref_struct = struct(*(field.name for field in fields(LanguageReference)))
    ref_df = references.select(ref_struct.alias(ref_col), ref_bytes.alias("size"))
    if (
        ref_df.agg(zeroifnull(F.sum("size"))).first()[0]
        <= distribution.BROADCAST_LIMIT_BYTES
    ):
        fallback_refs = when(
            col(ref_col).isNull(), ref_df.agg(collect_list(ref_col)).scalar()
        )
        joined = docs.join(
            broadcast(ref_df.select(ref_col)), doc_language == ref_language, "left"
        ).withColumn(candidates_col, fallback_refs)
    else:
        join_key = unique_column_name(docs, "_language")
        row_id_col = unique_column_name(docs, "_row")
        keyed_docs = materialize(
            docs.withColumns(
                {join_key: doc_language, row_id_col: monotonically_increasing_id()}
            )
        )
        joined = salted_left_join(
            keyed_docs,
            ref_df.select(ref_col, ref_language.alias(join_key)),
            join_key,
            row_id_col,
        ).drop(join_key, row_id_col)
        unmatched = _add_nearest_reference(
            joined.where(col(ref_col).isNull()),
            ref_df.withColumnRenamed(ref_col, "one"),
            candidates_col,
            text,
        )
        joined = (
            joined.where(col(ref_col).isNotNull())
            .withColumn(candidates_col, lit(None))
            .union(unmatched)
        )

    def score_profile(profile: Column) -> Column:
        candidates = coalesce(col(candidates_col), array(ref_col))
        nearest = array_min(
            transform(
                candidates, lambda reference: _compare_to_reference(profile, reference)
            )
        )
        return let(
            nearest,
            lambda match: _evaluate_divergence(
                profile, match, doc_language.isNull() | col(ref_col).isNotNull(), limits
            ),
        )

    return with_struct_fields(
        joined, let(let(sanitize_text(text), _build_text_profile), score_profile)
    ).drop(ref_col, candidates_col)


def jensen_shannon_distance(counts: Column, total: Column, expected: Column) -> Column:
    """Compute the Jensen-Shannon distance between ``counts``, which sum to ``total``, and the ``expected`` distribution."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    observed = transform(counts, lambda count: count / greatest(total, lit(1)))
    terms = zip_with(observed, expected, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(
        greatest(aggregate(terms, lit(0.0), lambda acc, term: acc + term) / 2, lit(0.0))
    )


def _add_nearest_reference(
    docs: DataFrame, references: DataFrame, candidates_col: str, text: str
) -> DataFrame:
    """Add ``candidates_col``, an array holding the nearest reference, in one pass per block of (``one``, ``size``) rows."""
    order_by = ["one.language"]
    with_offsets = running_sums(
        assign_range_slices(references, order_by),
        [],
        order_by,
        {"before": "size"},
        inclusive=False,
    )
    blocks = materialize(
        with_offsets.selectExpr(
            "one", f"before DIV {max(distribution.BROADCAST_LIMIT_BYTES, 1)} AS block"
        )
    )

    def select_nearest(profile: Column) -> Column:
        scored = transform(
            candidates_col,
            lambda ref: struct(
                _compare_to_reference(profile, ref).alias("match"), ref.alias("one")
            ),
        )
        return array(array_min(scored)["one"])

    docs = docs.withColumn(candidates_col, array().cast(f"ARRAY<{_REFERENCE_SCHEMA}>"))
    for (block,) in blocks.select("block").distinct().collect():
        block_refs = (
            blocks.where(col("block") == block).agg(collect_list("one")).scalar()
        )
        with_candidates = docs.withColumn(
            candidates_col, concat(candidates_col, block_refs)
        )
        docs = materialize(
            with_candidates.withColumn(
                candidates_col,
                let(let(sanitize_text(text), _build_text_profile), select_nearest),
            )
        )
    return docs


def _class_counts(content: Column) -> Column:
    """Count characters per class, skipping Unicode lookups for spaces and a-z, which make up most of a text."""

    def combine_counts(space_count: Column, other_chars: Column) -> Column:
        common_counts = array(
            octet_length(content) - octet_length(other_chars) - space_count, space_count
        )
        return zip_with(
            _count_classes_sequentially(other_chars, *CHARACTER_CLASSES.values()),
            common_counts,
            lambda other, common: other + zeroifnull(common),
        )

    space_count_expr = octet_length(content) - octet_length(replace(content, lit(" ")))
    return let(
        space_count_expr,
        lambda space_count: let(
            _remove_characters(content, _COMMON_CHARACTERS),
            lambda other_chars: combine_counts(space_count, other_chars),
        ),
    )


def _count_classes_sequentially(characters: Column, *classes: str) -> Column:
    """Count and remove each character class in turn, then append the number of unmatched characters."""
    if not classes:
        return array(length(characters))

    def build_counts(remaining: Column) -> Column:
        return concat(
            array(length(characters) - length(remaining)),
            _count_classes_sequentially(remaining, *classes[1:]),
        )

    return let(_remove_characters(characters, classes[0]), build_counts)


def _remove_characters(characters: Column, char_class: str) -> Column:
    return regexp_replace(characters, f"[{char_class}]+", "")


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts,
        lambda bins: array_append(
            bins, aggregate(bins, total, lambda remainder, count: remainder - count)
        ),
    )


def _extract_words(content: Column) -> Column:
    return regexp_extract_all(lower(content), lit(LETTERS), 0)


def _build_text_profile(content: Column) -> Column:
    """Build a struct of the text's length, character class counts, word count and words."""

    def build_profile(words: Column) -> Column:
        return struct(
            length(content).alias("chars"),
            _class_counts(content).alias("classes"),
            size(words).alias("words"),
            words.alias("spellings"),
        )

    return let(_extract_words(content), build_profile)


def _compare_to_reference(profile: Column, reference: Column) -> Column:
    """Compute both distances to a reference. Results sort by noise-penalised word distance, as words identify a language."""

    def filter_common_words(word_csv: Column) -> Column:
        return F.filter(
            profile["spellings"], lambda word: find_in_set(word, word_csv) > 0
        )

    def count_occurrences(words: Column) -> Column:
        return transform(
            reference["words"],
            lambda word: size(words) - size(array_remove(words, word)),
        )

    counts = let(
        let(array_join(reference["words"], ","), filter_common_words), count_occurrences
    )
    word_counts = _append_remainder(counts, profile["words"])

    def build_match(word_distance: Column) -> Column:
        return struct(
            (
                word_distance * word_distance
                + size(reference["word_shares"]) * reference["word_noise"]
            ).alias("remoteness"),
            jensen_shannon_distance(
                profile["classes"], profile["chars"], reference["class_shares"]
            ).alias("classes"),
            reference["language"].alias("language"),
            word_distance.alias("words"),
            size(reference["words"]).alias("word_bins"),
            *(
                reference[noise_field].alias(noise_field)
                for noise_field in ("class_noise", "word_noise")
            ),
        )

    return let(
        jensen_shannon_distance(
            word_counts, profile["words"], reference["word_shares"]
        ),
        build_match,
    )


def _evaluate_divergence(
    profile: Column, match: Column, use_word_distance: Column, limits: DivergenceLimits
) -> Column:
    def exceeds_limit(
        distance: Column,
        limit: float,
        degrees_of_freedom: Column,
        sample_size: Column,
        noise: Column,
    ) -> Column:
        expected_divergence = (
            degrees_of_freedom
            / (8 * math.log(2))
            * (1 / greatest(sample_size, lit(1)) + noise)
        )
        return coalesce(
            distance * distance > limit**2 + limits.chance_factor * expected_divergence,
            lit(False),
        )

    class_distance = when(
        profile["chars"] >= max(limits.min_chars, 1), match["classes"]
    )
    word_distance = when(
        use_word_distance & (profile["words"] >= max(limits.min_words, 1)),
        match["words"],
    )
    class_bins = lit(len(CHARACTER_CLASSES))
    classes_diverge = exceeds_limit(
        class_distance,
        limits.max_class_distance,
        class_bins,
        profile["chars"],
        match["class_noise"],
    )
    words_diverge = exceeds_limit(
        word_distance,
        limits.max_word_distance,
        match["word_bins"],
        profile["words"],
        match["word_noise"],
    )
    return struct(
        when(
            coalesce(class_distance, word_distance).isNotNull(), match["language"]
        ).alias("reference_language"),
        class_distance.alias("class_distance"),
        word_distance.alias("word_distance"),
        (classes_diverge | words_diverge).alias("divergent"),
    )


def _class_medians(texts: DataFrame) -> DataFrame:
    """Compute each character class's median frequency per language, which is robust to a minority of junk documents."""
    content = col("text")
    class_indices = range(len(CHARACTER_CLASSES) + 1)
    char_stats = struct(
        length(content).alias("chars"), let(content, _class_counts).alias("counts")
    )
    medians = (
        expr(f"percentile(counts[{index}] * {_MEDIAN_STEPS}L DIV chars, 0.5)")
        for index in class_indices
    )
    # The variance of a median is pi / 2 times that of a mean.
    noise = expr(
        f"pi() / 2 * sum(greatest({_FIXED_POINT_SCALE}L DIV chars, 1)) / {_FIXED_POINT_SCALE} / pow(count(*), 2)"
    )
    non_empty = with_struct_fields(texts, char_stats).where("chars > 0")
    return non_empty.groupBy("language").agg(
        array(*medians).alias("medians"), noise.alias("class_noise")
    )


def _word_totals(texts: DataFrame, common_words: int) -> DataFrame:
    """Aggregate the total word weight (``everything``), weighted top words (``commonest``) and noise per language."""
    is_word = f"word NOT IN ('{_ALL_WORDS}', '{_ONE_WORD}')"
    rank_window = Window.partitionBy("language").orderBy(
        expr(is_word), desc("weight"), "word"
    )
    return (
        with_struct_fields(texts, struct(_extract_words(col("text")).alias("words")))
        .selectExpr("language", "size(words) AS length", "words")
        .where("length > 0")
        .selectExpr(
            "language",
            "length",
            f"explode(concat(words, array('{_ALL_WORDS}', '{_ONE_WORD}'))) AS word",
        )
        .groupBy("language", "word")
        .agg(
            expr(
                f"sum(greatest({_FIXED_POINT_SCALE}L DIV length, 1) * IF(word = '{_ALL_WORDS}', length, 1))"
            ).alias("weight")
        )
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= common_words + 2)
        .groupBy("language")
        .agg(
            expr(f"max(weight) FILTER (WHERE word = '{_ALL_WORDS}') AS everything"),
            expr(f"max(weight) FILTER (WHERE word = '{_ONE_WORD}') AS one_each"),
            expr(
                f"sort_array(collect_list(struct(rank, word, weight)) FILTER (WHERE {is_word})) AS commonest"
            ),
        )
        .withColumn(
            "word_noise", col("one_each") / F.pow("everything", 2) * _FIXED_POINT_SCALE
        )
    )


def _normalise_totals(totals: Column) -> Column:
    grand_total = aggregate(totals, lit(0.0), lambda acc, total: acc + total)
    return transform(totals, lambda total: zeroifnull(try_divide(total, grand_total)))
