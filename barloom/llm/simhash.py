"""Near-duplicate document detection using SimHash (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    min_by,
    struct,
    xxhash64,
)

from barloom.llm.ball_hashing import link_fingerprints
from barloom.llm.columns import column, unique_column_name
from barloom.llm.components import connected_components
from barloom.llm.skew import salted_left_join
from barloom.llm.texts import (
    WHITE_SPACE,
    Words,
    make_translation_table,
    lengths_to_parent_indices,
    concat_ranges,
    with_text_fields,
)
from barloom.operators.distribution import broadcast_if_small
from barloom.workspace import materialize

HASH_SEED = 42

_NORMALISATION_TABLE = make_translation_table(WHITE_SPACE, lower=True)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_KEY_ROW_BYTES = 96


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text; see :func:`add_fingerprints`."""
    words = Words.of(texts, _NORMALISATION_TABLE)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    text_indices = lengths_to_parent_indices(shingle_counts)
    starts = concat_ranges(words.firsts[:-1], shingle_counts)
    spans = zip(
        memoryview(words.gaps[starts] + 1),
        memoryview(words.gaps[starts + shingle_sizes[text_indices]]),
    )
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(text_indices),
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def add_fingerprints(
    docs: DataFrame, *, shingle_words: int = 4, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` computed over each document's full text.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words`` words is
    joined with spaces and hashed with XXH64. A bit is set if it is set in more than half of the hashes, so
    ties give 0. Shorter texts form a single shingle. NULL, empty and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")
    return with_text_fields(
        docs,
        text,
        lambda texts: {"fingerprint": compute_fingerprints(texts, shingle_words)},
        "fingerprint LONG",
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, with no false negatives.
    Texts without words have fingerprint 0 and are linked like any other. Duplicate rows are preserved.
    Rows with a NULL id are also linked, but ``component_id`` is NULL only if every id in the group is NULL.
    Empty input produces empty output.

    The text is read once and never shuffled. Fingerprints are deduplicated before the search, and
    component ids are assigned with salted joins to distribute large groups across tasks.
    """
    texts = docs.select(column(doc_id).alias("id"), column(text).alias("text"))
    doc_fingerprints = materialize(
        add_fingerprints(texts, shingle_words=shingle_words).drop("text")
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("first"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        link_fingerprints(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = materialize(
        distinct.join(roots, "fingerprint", "left")
        .where("root IS NOT NULL OR copies > 1")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    min_ids = duplicates.groupBy("root").agg(F.min("first").alias("leader"))
    component_lookup = salted_left_join(
        duplicates, min_ids, "root", "fingerprint"
    ).select("fingerprint", "leader")
    return salted_left_join(
        doc_fingerprints, component_lookup, "fingerprint", "id"
    ).select(
        col("id").alias(doc_id),
        "fingerprint",
        coalesce("leader", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each group from :func:`near_duplicate_groups`, with all columns.

    Rows that share an id, including NULL, are versions of one document. If that id is the minimum in any
    version's group, one version is kept, chosen by row hash. Only those versions are shuffled, provided
    the set of ids to drop is small enough to broadcast.
    """
    key_col = unique_column_name(docs, "_key")
    # Wrap the id in a struct to make the join null-safe.
    null_safe_key = struct(column(doc_id).alias("id")).alias(key_col)
    groups = near_duplicate_groups(
        docs,
        shingle_words=shingle_words,
        max_distance=max_distance,
        doc_id=doc_id,
        text=text,
    )
    dup_ids = materialize(
        groups.groupBy(null_safe_key)
        .agg(
            bool_or(column(doc_id).eqNullSafe(col("component_id"))).alias("leads"),
            count("*").alias("versions"),
        )
        .where("NOT leads OR versions > 1")
    )
    num_dup_ids, num_canonical = dup_ids.agg(count("*"), count_if("leads")).first()
    keyed = docs.select("*", null_safe_key)
    unique_docs = keyed.join(
        broadcast_if_small(dup_ids.select(key_col), num_dup_ids, _KEY_ROW_BYTES),
        key_col,
        "left_anti",
    ).drop(key_col)
    if not num_canonical:
        return unique_docs
    row = struct(*map(column, docs.columns))
    versions = keyed.join(
        broadcast_if_small(
            dup_ids.where("leads").select(key_col), num_canonical, _KEY_ROW_BYTES
        ),
        key_col,
    )
    deduplicated = versions.groupBy(key_col).agg(
        min_by(row, xxhash64(row.cast("string"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
