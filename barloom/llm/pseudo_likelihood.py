"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

A window network trained on the corpus itself predicts each word from its left and right context. The sum
of those log-probabilities is high for fluent text and low for noise. For all but the most frequent words,
the network predicts a word class, and a count table of all repeated words gives the word's probability
within that class. When used as context, those words are mapped to hash buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    try_divide,
    unhex,
    xxhash64,
    zeroifnull,
)

from barloom.llm.columns import unique_column_name, sanitize_text
from barloom.llm.skew import salted_left_join
from barloom.llm.texts import (
    SPACE,
    WHITE_SPACE,
    Fields,
    Words,
    binary_array,
    make_translation_table,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    release_memory,
    map_text_batches,
    with_text_fields,
)
from barloom.llm.window_network import Architecture, WindowNetwork
from barloom.workspace import materialize, materialize_to_parquet

_CASE_PRESERVING_TABLE = make_translation_table(WHITE_SPACE, lower=False)
# Values of the ``kind`` column in the corpus counts.
_WORD, _LAST_BYTE, _ANY_BYTE = range(3)
_COUNTS_SCHEMA = "kind TINYINT, key BINARY, count LONG"
# Bytes of counts to buffer and pre-aggregate in Python before returning them to Spark.
_MAX_BUFFER_BYTES = 12 << 20
# Weight and score deltas are quantised to multiples of this, so sums do not depend on summation order.
_RESOLUTION = 2.0**-16
# Counts have 63 bits, so their log-scale histogram has at most about a thousand bins.
_BANDS_PER_DOUBLING = 16
# Number of consecutive words masked one at a time in the same epoch and batch, so they can share lookups.
_RUN_WORDS = 64
# Weight deltas are sent in parts of _WEIGHTS_PER_PART weights. A task averages one part across _FAN_IN shards.
_WEIGHTS_PER_PART = 1 << 15
_FAN_IN = 64
_WEIGHT_DELTA_SCHEMA = "part LONG, shard LONG, words LONG, steps BINARY"
# The shifts and multipliers of SplitMix64's finaliser.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the network.

    The whole corpus is partitioned into shards of about ``shard_words`` words. In each epoch, one task per
    shard trains a replica of the network, and the replicas are averaged. Masking rotates over runs of words:
    each run is masked in ``ceil(mask_rate * epochs)`` epochs, so every word is a target at least once.
    """

    epochs: int = 2
    mask_rate: float = 0.5
    shard_words: int = 4_000_000
    first_batch_words: int = 2048
    batch_words: int = 32_768
    learning_rate: float = 0.1
    seed: int = 0

    def batches(
        self, positions: np.ndarray, epoch: int, shard: int
    ) -> Iterator[np.ndarray]:
        """Yield this epoch's masked positions, shuffled by run. Batch size grows with gradient noise (Smith, 2018)."""
        runs = np.arange(math.ceil(len(positions) / _RUN_WORDS))
        runs = runs[
            (runs + epoch) % self.epochs < math.ceil(self.mask_rate * self.epochs)
        ]
        starts = (
            np.random.default_rng([self.seed, epoch, shard]).permutation(runs)
            * _RUN_WORDS
        )
        masked = positions[
            concat_ranges(starts, np.minimum(len(positions) - starts, _RUN_WORDS))
        ]
        offset = 0
        while offset < len(masked):
            batch_size = min(
                max(offset // 16, self.first_batch_words), self.batch_words
            )
            yield masked[offset : offset + batch_size]
            offset += batch_size


@dataclass(frozen=True)
class Vocabulary:
    """All repeated words in a corpus: the frequent ``words``, plus a ``tail`` table of ``word`` and ``count``.

    The network has one token per frequent word and groups all other words into classes by last byte. ``ids``
    holds the token id of each of the ``words``, then of each byte. ``counts`` is indexed by token id and sorted
    in descending order. A ``tail`` word's probability within its class is proportional to its count. Words that
    occurred once supply each class's ``unseen`` count, reserved for out-of-vocabulary words. The remaining bytes
    of such a word, plus a terminating space, are scored with the log-probabilities in ``byte_costs``. Every
    possible word therefore has a probability, and unknown words are always penalised.

    ``buckets`` holds the number of hash buckets per token: zero for a word, and roughly proportional to
    frequency for a class.
    """

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray
    unseen: np.ndarray
    byte_costs: np.ndarray
    buckets: np.ndarray
    tail: DataFrame | None

    def head(self) -> "Vocabulary":
        """Return a copy without ``tail`` to send to tasks. Its size does not grow with the corpus."""
        return replace(self, tail=None)

    def encode(self, word_strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token id and whether it is a class token."""
        data, offsets = to_bytes_and_offsets(word_strings)
        last_bytes = data[offsets[1:] - 1].astype(np.int64)
        vocab_indices = pc.index_in(word_strings, self.words).fill_null(-1).to_numpy()
        return (
            self.ids[
                np.where(
                    vocab_indices >= 0, vocab_indices, len(self.words) + last_bytes
                )
            ],
            vocab_indices < 0,
        )

    def symbols(self, tokens: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Map tokens and :func:`hash_words` hashes to network inputs: a frequent word's token, or a hash bucket."""
        bucket_counts = self.buckets[tokens]
        bucket_starts = len(self.counts) + 1 + lengths_to_offsets(self.buckets)[tokens]
        return np.where(
            bucket_counts > 0,
            bucket_starts + hashes % np.maximum(bucket_counts, 1),
            tokens,
        ).astype(self.symbol_type)

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest dtype that can hold every symbol."""
        return np.min_scalar_type(len(self.counts) + self.buckets.sum())

    def spell(self, word_strings: pa.Array) -> np.ndarray:
        """Return each word's log pseudo-count under the byte-level fallback for out-of-vocabulary words."""
        data, offsets = to_bytes_and_offsets(word_strings)
        last_bytes = data[offsets[1:] - 1]
        log_probs = (
            np.add.reduceat(self.byte_costs[data], offsets[:-1])
            - self.byte_costs[last_bytes]
            + self.byte_costs[SPACE]
        )
        return np.log(self.unseen)[last_bytes] + log_probs


@dataclass(frozen=True)
class MaskedModel:
    """A vocabulary and the network over its tokens. The vocabulary's tail grows with the corpus and stays in Spark."""

    vocabulary: Vocabulary
    network: WindowNetwork

    def score(self, texts: pa.Array) -> Fields:
        """Return the :func:`add_pseudo_likelihood` columns for a small array of texts. Triggers Spark jobs."""
        table = pa.table({"place": np.arange(len(texts)), "text": texts})
        scored = add_pseudo_likelihood(
            self.vocabulary.tail.sparkSession.createDataFrame(table), self
        )
        return (
            scored.toArrow()
            .sort_by("place")
            .drop_columns(table.column_names)
            .to_pydict()
        )


def fit_masked_model(
    docs: DataFrame,
    *,
    frequent_words: int = 8000,
    context_buckets: int = 1 << 15,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
    text: str = "text",
) -> MaskedModel:
    """Build the vocabulary and train on all of ``docs``. Words are split on ASCII whitespace, preserving case.

    Texts are deduplicated for training, so a large group of duplicates neither skews a shard nor biases the
    network. Shards are assigned by content hash, which makes the model independent of partitioning and task
    retries. If the corpus has no words, the untrained model is returned.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    vocabulary = build_vocabulary(texts, frequent_words, context_buckets)
    head = vocabulary.head()

    def encode(batch: pa.RecordBatch) -> Iterator[Fields]:
        words = Words.of(batch["text"], _CASE_PRESERVING_TABLE)
        unique_words, word_indices = words.distinct()
        symbols = head.symbols(head.encode(unique_words)[0], hash_words(unique_words))
        yield {
            "symbols": binary_array(
                symbols[word_indices], words.firsts * symbols.itemsize
            )
        }

    shards = math.ceil(vocabulary.counts.sum() / training.shard_words)
    encoded_docs = map_text_batches(texts, encode, "symbols BINARY").distinct()
    encoded_docs = encoded_docs.withColumn(
        "shard", pmod(xxhash64("symbols"), lit(shards)).cast("int")
    )
    encoded_docs = materialize(encoded_docs.repartitionById(shards, "shard"))
    network = WindowNetwork.initial(
        vocabulary.counts,
        architecture,
        training.seed,
        lengths_to_parent_indices(vocabulary.buckets),
    )
    for epoch in range(training.epochs):
        deltas = _average_weight_deltas(
            _train_shard_replicas(
                network, encoded_docs, head.symbol_type, training, epoch
            ),
            shards,
        )
        network = replace(
            network, weights=(network.weights + deltas).astype(np.float32)
        )
    return MaskedModel(vocabulary, network)


def add_pseudo_likelihood(
    docs: DataFrame,
    model: MaskedModel,
    *,
    text: str = "text",
    keep_text: bool = True,
    travelling_words: int = 1 << 19,
) -> DataFrame:
    """Add ``n_tokens`` and the sum and mean of the tokens' conditional log-probabilities, in nats.

    Every word of the text is masked, one at a time. NULL and empty texts have no tokens, a
    ``log_likelihood`` of 0 and a NULL ``mean_log_likelihood``. Identical texts get identical scores, duplicate
    rows are preserved and empty input returns no rows.

    Inference runs map-side, with up to ``travelling_words`` of the most frequent tail words broadcast at 16
    bytes each. Only rarer words are shuffle-joined to the rest of the tail, so that join has no hot keys.
    ``travelling_words`` does not affect the scores. Rows are materialized and shuffled once, without their
    text unless ``keep_text`` is set.
    """
    head = model.vocabulary.head()
    network = model.network
    tail = materialize_to_parquet(_tail_gains(model.vocabulary), "vocabulary")
    thresholds = [
        min_count
        for min_count, num_rows in _cumulative_count_histogram(tail)
        if num_rows <= travelling_words
    ]
    is_broadcast = col("count") >= thresholds[-1] if thresholds else lit(False)
    broadcast_tail = (
        tail.where(is_broadcast).select("key", "gain").toArrow().sort_by("key")
    )
    lookup_keys, lookup_gains = (
        np.append(values.to_numpy(), np.iinfo(np.int64).max)
        for values in broadcast_tail.columns
    )
    row_id_col, digest_col, length_col, total_col, rare_col, scores_col = (
        unique_column_name(docs, name)
        for name in ("_row", "_digest", "_length", "_total", "_rare", "_scores")
    )

    def compute_partial_scores(texts: pa.Array) -> Fields:
        words = Words.of(texts, _CASE_PRESERVING_TABLE)
        unique_words, word_indices = words.distinct()
        (tokens, is_class), hashes = head.encode(unique_words), hash_words(unique_words)
        lookup_indices = np.empty(len(hashes), np.int64)
        order = np.argsort(hashes)
        lookup_indices[order] = lookup_keys.searchsorted(hashes[order])
        is_matched = lookup_keys[lookup_indices] == hashes
        log_counts = (
            head.spell(unique_words)
            + is_matched * lookup_gains[lookup_indices] * _RESOLUTION
        )
        in_class_log_probs = np.where(
            is_class, log_counts - np.log(head.counts)[tokens], 0.0
        )
        token_log_probs = network.log_probabilities(
            *network.pad(head.symbols(tokens, hashes)[word_indices], words.owners)
        )
        unmatched_positions = np.flatnonzero((is_class & ~is_matched)[word_indices])
        return {
            length_col: words.counts,
            total_col: words.per_text(
                token_log_probs + in_class_log_probs[word_indices]
            ),
            rare_col: list_array(
                words.owners[unmatched_positions],
                hashes[word_indices[unmatched_positions]],
                len(texts),
            ),
        }

    scored = with_text_fields(
        docs,
        text,
        compute_partial_scores,
        f"{length_col} LONG, {total_col} DOUBLE, {rare_col} ARRAY<LONG>",
    )
    scored = scored.withColumns(
        {
            digest_col: unhex(sha2(sanitize_text(text), 256)),
            row_id_col: monotonically_increasing_id(),
        }
    )
    scored = materialize(scored if keep_text else scored.drop(text))
    rare_word_gains = (
        scored.select(row_id_col, explode(rare_col).alias("key"))
        .join(tail.where(~is_broadcast).hint("shuffle_hash"), "key")
        .groupBy(row_id_col)
        .agg(F.sum("gain").alias("gain"))
    )
    log_likelihood = col(total_col) + zeroifnull("gain") * _RESOLUTION
    fields = {
        "n_tokens": col(length_col),
        "log_likelihood": log_likelihood,
        "mean_log_likelihood": try_divide(log_likelihood, length_col),
    }
    # Rounding depends on a text's position in its batch, so use the minimum score across duplicates of a text.
    scores_by_digest = (
        scored.select(row_id_col, digest_col, length_col, total_col)
        .join(rare_word_gains, row_id_col, "left")
        .groupBy(digest_col)
        .agg(
            F.min(struct(*(value.alias(name) for name, value in fields.items()))).alias(
                scores_col
            )
        )
    )
    joined = salted_left_join(
        scored.drop(length_col, total_col, rare_col),
        scores_by_digest,
        digest_col,
        row_id_col,
    )
    return joined.withColumns({name: col(scores_col)[name] for name in fields}).drop(
        row_id_col, digest_col, scores_col
    )


def hash_words(word_strings: pa.Array) -> np.ndarray:
    """Hash each word to a 64-bit tail lookup key by mixing every byte with its position and summing the results."""
    data, offsets = to_bytes_and_offsets(word_strings)
    mixed = (
        concat_ranges(np.ones(len(word_strings), np.int64), np.diff(offsets)) << 8
        | data
    ).view(np.uint64)
    for shift, multiplier in _HASH_MIX_STEPS:
        mixed ^= mixed >> shift
        mixed *= multiplier
    return np.add.reduceat(mixed, offsets[:-1]).view(np.int64)


def build_vocabulary(
    texts: DataFrame,
    frequent_words: int,
    context_buckets: int = 0,
    max_word_bytes: int = 64,
) -> Vocabulary:
    """Build a vocabulary from exact word counts over all ``texts``. Ties are broken lexicographically.

    Every word that occurs more than once is kept. The top ``frequent_words`` words of at most
    ``max_word_bytes`` bytes get their own tokens, and the rest form the tail. Each class gets one hash bucket
    plus a proportional share of ``context_buckets``.
    """
    totals = materialize_to_parquet(
        map_text_batches(texts, _count_batch, _COUNTS_SCHEMA, _merge_counts)
        .groupBy("kind", "key")
        .agg(F.sum("count").alias("count"))
        .where(f"kind <> {_WORD} OR count > 1"),
        "word-counts",
    )
    repeated_words = totals.where(f"kind = {_WORD}").selectExpr(
        "string(key) AS key", "count"
    )
    top_words = top_k_by_count(
        repeated_words.where(octet_length("key") <= max_word_bytes), frequent_words
    ).toArrow()
    words = top_words["key"].combine_chunks().cast(pa.string())
    word_counts = top_words["count"].to_numpy()

    def count_bytes(batch: pa.RecordBatch) -> Iterator[Fields]:
        return _byte_count_rows(batch["text"], batch["count"].to_numpy())

    def select_tail_words(batch: pa.RecordBatch) -> Iterator[Fields]:
        tail_batch = batch.filter(pc.invert(pc.is_in(batch["text"], words)))
        yield {"word": tail_batch["text"], "count": tail_batch["count"]}

    repeated_words = repeated_words.withColumnRenamed("key", "text")
    all_last_counts, all_byte_counts = _byte_totals(totals.where(f"kind <> {_WORD}"))
    repeated_last_counts, repeated_byte_counts = _byte_totals(
        map_text_batches(repeated_words, count_bytes, _COUNTS_SCHEMA)
    )
    singleton_last_counts = all_last_counts - repeated_last_counts
    fallback_counts = all_byte_counts - repeated_byte_counts - singleton_last_counts + 1
    fallback_counts[SPACE] += singleton_last_counts.sum()
    class_counts = all_last_counts - _byte_counts(words, word_counts)[0] + 1
    counts = np.concatenate([word_counts, class_counts])
    buckets = np.concatenate(
        [
            0 * word_counts,
            1 + (context_buckets * class_counts / class_counts.sum()).astype(int),
        ]
    )
    order = np.argsort(-counts, kind="stable")
    tail = map_text_batches(
        repeated_words, select_tail_words, "word STRING, count LONG"
    )
    byte_log_probs = np.log(fallback_counts / fallback_counts.sum())
    return Vocabulary(
        words,
        np.argsort(order),
        counts[order],
        singleton_last_counts + 1,
        byte_log_probs,
        buckets[order],
        tail,
    )


def top_k_by_count(totals: DataFrame, wanted: int) -> DataFrame:
    """Return the top ``wanted`` rows by positive ``count`` in descending order, breaking ties by ``key``.

    A plain limit would merge that many rows from every partition in a single task. Instead, a histogram of the
    counts gives a lower bound on the cutoff, and only rows at or above it are ranked. Scans ``totals`` twice.
    """
    threshold = next(
        (
            min_count
            for min_count, num_rows in _cumulative_count_histogram(totals)
            if num_rows >= wanted
        ),
        0,
    )
    return (
        totals.where(col("count") >= threshold)
        .orderBy(desc("count"), "key")
        .limit(wanted)
    )


def _cumulative_count_histogram(totals: DataFrame) -> list[tuple[int, int]]:
    """Return descending thresholds, each paired with the number of rows whose ``count`` is at or above it."""
    bin_index = floor(log2("count") * _BANDS_PER_DOUBLING)
    bins = sorted(
        totals.groupBy(bin_index).agg(F.min("count"), F.count("*")).collect(),
        reverse=True,
    )
    return list(
        zip(
            (min_count for _, min_count, _ in bins),
            accumulate(num_rows for *_, num_rows in bins),
        )
    )


def _tail_gains(vocabulary: Vocabulary) -> DataFrame:
    """Compute each tail word's log-probability gain over the byte-level fallback, with its hash as ``key``."""
    head = vocabulary.head()

    def compute_gains(batch: pa.RecordBatch) -> Iterator[Fields]:
        gains = np.rint(
            (np.log(batch["count"].to_numpy()) - head.spell(batch["text"]))
            / _RESOLUTION
        )
        yield {
            "key": hash_words(batch["text"]),
            "count": batch["count"],
            "gain": gains.astype(np.int64),
        }

    return map_text_batches(
        vocabulary.tail.withColumnRenamed("word", "text"),
        compute_gains,
        "key LONG, count LONG, gain LONG",
    )


def _count_batch(batch: pa.RecordBatch) -> Iterator[Fields]:
    unique_words, word_indices = Words.of(
        batch["text"], _CASE_PRESERVING_TABLE
    ).distinct()
    counts = np.bincount(word_indices)
    yield {"kind": np.full(len(counts), _WORD), "key": unique_words, "count": counts}
    yield from _byte_count_rows(unique_words, counts)


def _merge_counts(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sum_word_counts(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        words = table.filter(is_word := pc.equal(table["kind"], _WORD))
        keys = words["key"].combine_chunks().dictionary_encode()
        totals = np.bincount(keys.indices.to_numpy(), words["count"].to_numpy()).astype(
            np.int64
        )
        yield pa.record_batch(
            [np.full(len(totals), _WORD, np.int8), keys.dictionary, totals],
            schema=table.schema,
        )
        yield from table.filter(pc.invert(is_word)).combine_chunks().to_batches()

    buffer = []
    for batch in counts:
        buffer.append(batch)
        if (
            sum(buffered.get_total_buffer_size() for buffered in buffer)
            >= _MAX_BUFFER_BYTES
        ):
            yield from sum_word_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_word_counts(buffer)
    buffer.clear()
    release_memory()


def _byte_count_rows(word_strings: pa.Array, counts: np.ndarray) -> Iterator[Fields]:
    single_bytes = [bytes([byte]) for byte in range(256)]
    for kind, totals in zip(
        (_LAST_BYTE, _ANY_BYTE), _byte_counts(word_strings, counts)
    ):
        yield {
            "kind": np.full(256, kind),
            "key": single_bytes,
            "count": totals.astype(np.int64),
        }


def _byte_totals(rows: DataFrame) -> np.ndarray:
    """Sum the output of :func:`_byte_count_rows` into a 2 x 256 array: last-byte counts, then overall byte counts."""
    totals = np.zeros((2, 256))
    for kind, key, count in rows.groupBy("kind", "key").sum("count").collect():
        totals[kind - _LAST_BYTE, key[0]] = count
    return totals


def _byte_counts(
    word_strings: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count how often each byte ends a word and how often it occurs overall, weighted by ``counts``."""
    data, offsets = to_bytes_and_offsets(word_strings)
    return np.bincount(data[offsets[1:] - 1], counts, 256), np.bincount(
        data, np.repeat(counts, np.diff(offsets)), 256
    )


def _train_shard_replicas(
    network: WindowNetwork,
    encoded_docs: DataFrame,
    symbol_type: np.dtype,
    config: TrainingConfig,
    epoch: int,
) -> DataFrame:
    """Train a replica on each shard (one per partition) and return its weight deltas as ``_WEIGHT_DELTA_SCHEMA``."""

    def train_shard(texts: pa.Array, shard: int) -> Iterator[pa.RecordBatch]:
        data, offsets = to_bytes_and_offsets(texts)
        text_indices = np.arange(len(texts), dtype=np.int32).repeat(
            np.diff(offsets) // symbol_type.itemsize
        )
        sequence, positions = network.pad(data.view(symbol_type), text_indices)
        masked_batches = list(config.batches(positions, epoch, shard))
        deltas = (
            network.trained(sequence, masked_batches, config.learning_rate).weights
            - network.weights
        )
        quantised_deltas = np.rint(deltas / _RESOLUTION).astype("<i4")
        num_words = sum(map(len, masked_batches))
        for start in range(0, len(quantised_deltas), _WEIGHTS_PER_PART):
            yield _weight_delta_row(
                start // _WEIGHTS_PER_PART,
                shard,
                num_words,
                quantised_deltas[start : start + _WEIGHTS_PER_PART],
            )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            texts = pa.concat_arrays([batch["symbols"] for batch in batches]).sort()
            yield from train_shard(texts, batches[0]["shard"][0].as_py())
            release_memory()

    return encoded_docs.mapInArrow(train_partition, _WEIGHT_DELTA_SCHEMA)


def _average_weight_deltas(deltas: DataFrame, shards: int) -> np.ndarray | float:
    """Average the shards' deltas, weighted by word count, using a deterministic tree reduction with bounded fan-in."""

    def merge(group: pa.Table) -> pa.Table:
        rows = group.sort_by("shard").to_pylist()
        total_words = sum(row["words"] for row in rows)
        mean = sum(
            np.frombuffer(row["steps"], "<i4") * (row["words"] / max(total_words, 1))
            for row in rows
        )
        return pa.table(
            _weight_delta_row(
                rows[0]["part"],
                rows[0]["shard"] // _FAN_IN,
                total_words,
                np.rint(mean).astype("<i4"),
            )
        )

    while shards > _FAN_IN:
        branches = deltas.withColumn("branch", expr(f"shard DIV {_FAN_IN}")).groupBy(
            "part", "branch"
        )
        deltas = branches.applyInArrow(merge, _WEIGHT_DELTA_SCHEMA)
        shards = math.ceil(shards / _FAN_IN)
    parts = (
        deltas.groupBy("part")
        .applyInArrow(merge, _WEIGHT_DELTA_SCHEMA)
        .toArrow()
        .sort_by("part")["steps"]
        .to_pylist()
    )
    return np.frombuffer(b"".join(parts), "<i4") * _RESOLUTION if parts else 0.0


def _weight_delta_row(
    part: int, shard: int, words: int, steps: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": [part], "shard": [shard], "words": [words], "steps": [steps.tobytes()]}
    )
