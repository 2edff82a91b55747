"""Word, symbol and repetition counts computed with built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from barloom.llm.columns import let, sanitize_text, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def add_text_counts(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add five count columns computed over the full text. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any trigram that occurs more than once.

    All counts are 0 for NULL or empty text. Rows are processed independently, so duplicates are preserved
    and empty input produces empty output. Time complexity is O(n log n) for a text of n words.
    """

    def build_counts(content: Column, words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(content, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(content),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_and_count(content: Column) -> Column:
        return let(_split_words(content), lambda words: build_counts(content, words))

    return with_struct_fields(docs, let(sanitize_text(text), split_and_count))


def _split_words(content: Column) -> Column:
    """Return the matches of ``WORD_PATTERN`` by splitting on spaces, which is twice as fast as regex extraction."""
    return array_remove(split(regexp_replace(content, r"[\x09-\x0D]", " "), " "), "")


def _count_duplicate_lines(content: Column) -> Column:
    non_blank_lines = F.filter(
        split(content, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, using hashes as a cheap prefilter before comparing text."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    duplicate_starts = _duplicate_text_starts(
        words, _duplicate_hash_starts(words, starts)
    )
    word_indices = transform(
        duplicate_starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(word_indices)))


def _duplicate_hash_starts(words: Column, starts: Column) -> Column:
    """Return the start indices of n-grams that share a hash.

    Each n-gram is packed into a long, with its hash in the high 32 bits and its start index in the low 32.
    """

    def pack_ngram(start: Column) -> Column:
        return shiftleft(F.hash(*_ngram_at(words, start)).cast("long"), 32).bitwiseOR(
            start
        )

    def find_adjacent_duplicates(entries: Column) -> Column:
        def has_same_hash(entry: Column, i: Column) -> Column:
            return shiftright(entry.bitwiseXOR(get(entries, i)), 32) == 0

        return F.filter(
            entries,
            lambda entry, i: has_same_hash(entry, i - 1) | has_same_hash(entry, i + 1),
        )

    candidates = let(
        sort_array(transform(starts, pack_ngram)), find_adjacent_duplicates
    )
    return transform(candidates, lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int"))


def _duplicate_text_starts(words: Column, starts: Column) -> Column:
    """Return the start indices of n-grams with identical text.

    Each n-gram is serialised with its start index as a suffix, so sorting makes duplicates adjacent.
    """

    def find_adjacent_duplicates(entries: Column) -> Column:
        def filter_entries(ngrams: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: ngrams[i].isin(get(ngrams, i - 1), get(ngrams, i + 1)),
            )

        return let(
            transform(
                entries, lambda entry: substring_index(entry, " ", REPEAT_WINDOW)
            ),
            filter_entries,
        )

    serialised = transform(
        starts,
        lambda start: concat_ws(" ", *_ngram_at(words, start), start.cast("string")),
    )
    duplicates = let(sort_array(serialised), find_adjacent_duplicates)
    return transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [
        words[start],
        *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
    ]
