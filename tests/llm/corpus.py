"""Sample texts and DataFrame helpers for the tests. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "du", "é", "ßa"]
COMMON_WORDS = ["the", "of", "and", "to", "a", "in", "is", "it"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "a b c",
    "a a a a",
    "same line\nsame line\n\n\n \n \nsame line\r\n",
    "İstanbul ǅ ſ ΣΑΣ é  no break  \x85 \x1c 😀😀 𐐀 漢字かな",
    "nul\x00inside #*$%&|<> it's we'LL 12345 ½ <|endoftext|>",
    "x" * 3000,
]

# Text fragments whose tokenization depends on the surrounding context.
EDGE_CASE_FRAGMENTS = [
    *"a s l 7 ' ! < | > İ ß 😀 漢 각 ▁ ﬁ".split(),
    *"'s 'll 're the ing <|endoftext|> <|startoftext|> <|endof <s> <0x41>".split(),
    *" \t\n\r\x00\x1c\x85\xa0\u180e\u2003\u3000",
    *"\u0301\u0323\u0338\u0344\u0958\u09be\u09c7\u1100\u1161\u11a8\u212b",
    " ",
    "    ",
    "x" * 40,
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.1] * 63,
    [0.1] * 65,
    *([0.1] * 63 + [last] for last in (None, float("nan"), float("inf"), -1e6, -1e-9)),
    *[[0.0] * 64] * 30,
]

# Names that collide with the operators' internal helper columns or need quoting.
CONFLICTING_COLUMN_NAMES = "_fields _FIELDS_ _key _more _salt _slice _number _row _totals row key id a.b c`d".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic prose that mimics natural language, with stop words, sentences and line breaks."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        is_common = rng.random() < 0.3
        word = (
            rng.choice(COMMON_WORDS)
            if is_common
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 7, 6, 2])[0])
    return "".join(parts).strip()


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id LONG, text STRING"
    ).coalesce(2)


def collect_ordered_column(df: DataFrame, name: str) -> list:
    """Collect one column's values, sorted by ``doc_id``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
