"""Plain Python reference implementations of the operators."""

import hashlib
import math
import re
import string
import struct
from collections import Counter
from collections.abc import Hashable, Iterable
from itertools import accumulate, combinations, pairwise

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_simhash(text: str | None, width: int = 4) -> int:
    words = split_on_whitespace((text or "").translate(_LOWER))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def feistel_position(index: int, size: int, seed: int = 0) -> int:
    modulus = math.ceil(math.sqrt(size))
    left, right = divmod(index, modulus)
    for round_number in range(1, 9):
        # Spark hashes multiple values in sequence, seeding each hash with the previous result.
        round_hash = 42
        for value in (
            struct.pack("<q", seed),
            struct.pack("<i", round_number),
            struct.pack("<q", right),
        ):
            round_hash = xxhash.xxh64_intdigest(value, round_hash)
        left, right = right, (left + round_hash - (round_hash >> 63 << 64)) % modulus
    position = left * modulus + right
    return position if position < size else feistel_position(position, size, seed)


def least_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (src, dst)
        for (src, left), (dst, right) in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    )
    return least_reachable(fingerprints, edges)


def contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, list[int], list[str]]:
    def tokenize(content: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").translate(_LOWER)
        )

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(len(item), ngram_size)
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def k_means(
    rows: list[tuple], dimensions: int, clusters: int, iterations: int, seed: int
) -> tuple[list, list]:
    """Run k-means and return (id, cluster, squared distance) for each valid vector, along with the centroids."""
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def sampling_key(row: tuple) -> tuple:
        return (
            hashlib.sha256(
                f"{seed}:{'' if row[0] is None else row[0]}".encode()
            ).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [vector for _, vector in sorted(vectors, key=sampling_key)[:clusters]]
    for _ in range(iterations):
        assignments = [find_nearest_centroid(vector)[0] for _, vector in vectors]
        for cluster in set(assignments):
            members = [
                vector
                for (_, vector), assignment in zip(vectors, assignments)
                if assignment == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
    ], centroids


def alignment(
    a_lengths: list[int], b_lengths: list[int]
) -> tuple[list[tuple[slice, slice]], list[tuple[int, int]]]:
    """Align two token sequences by byte length. Return the aligned groups and the index pairs of overlapping tokens."""
    a_ends, b_ends = (
        {end: index for index, end in enumerate(accumulate(x, initial=0))}
        for x in (a_lengths, b_lengths)
    )
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    groups = [
        (slice(a_ends[start], a_ends[end]), slice(b_ends[start], b_ends[end]))
        for start, end in pairwise(boundaries)
    ]
    byte_to_token = (
        [index for index, length in enumerate(x) for _ in range(length)]
        for x in (a_lengths, b_lengths)
    )
    return groups, sorted(set(zip(*byte_to_token)))
