"""Reference model and rule scores, computed per text and per word. Only learned parameters come from barloom."""

import math
import statistics
import string
from bisect import bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import regex

from tests.llm.plain_versions import split_on_whitespace, text_counts

CHARACTER_CLASSES = [
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"[\t-\r\p{Z}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:!?'"()\p{Pi}\p{Pf}\p{Pd}¿¡…。、，]""",
]


def sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2


def distance(counts: list[int], ref_probs: list[float]) -> float:
    observed_probs = [count / sum(counts) for count in counts]
    pairs = [*zip(observed_probs, ref_probs), *zip(ref_probs, observed_probs)]
    return math.sqrt(
        max(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p > 0) / 2, 0)
    )


def compute_divergence_results(
    texts: list[str | None], languages: list[str | None]
) -> list[tuple]:
    """Return each text's keep flag, reference language, and character-class and word Jensen-Shannon distances."""

    def count_classes(text: str) -> list[int]:
        counts = [len(regex.findall(pattern, text)) for pattern in CHARACTER_CLASSES]
        return [*counts, len(text) - sum(counts)]

    def count_words(text: str) -> Counter:
        return Counter(regex.findall(r"[\p{L}\p{M}]+", text.lower()))

    def build_reference(docs: list[str]) -> tuple:
        medians = list(
            map(
                statistics.median,
                zip(
                    *(
                        [4096 * n // len(text) for n in count_classes(text)]
                        for text in docs
                    )
                ),
            )
        )
        bags = [bag for bag in map(count_words, docs) if bag]
        word_probs = Counter()
        for bag, size in zip(bags, map(Counter.total, bags)):
            word_probs.update(
                {word: count / size / len(bags) for word, count in bag.items()}
            )
        top_words = {
            word: word_probs[word]
            for word in sorted(word_probs, key=lambda word: (-word_probs[word], word))[
                :20
            ]
        }
        class_noise = math.pi / 2 * sum(1 / len(text) for text in docs) / len(docs) ** 2
        word_noise = sum(1 / bag.total() for bag in bags) / len(bags) ** 2
        return (
            [median / sum(medians) for median in medians],
            top_words,
            class_noise,
            word_noise,
        )

    def evaluate(text: str, ref_lang: str) -> tuple:
        (class_probs, top_words, class_noise, word_noise), bag = references[
            ref_lang
        ], count_words(text)
        counts = [bag[word] for word in top_words]
        size = bag.total()
        word_probs = [*top_words.values(), 1 - sum(top_words.values())]
        word_dist = (
            distance([*counts, size - sum(counts)], word_probs)
            if size
            else math.sqrt(0.5)
        )
        adjusted_divergence = word_dist**2 + len(word_probs) * word_noise
        word_dist = word_dist if size >= 50 else None
        class_dist = distance(count_classes(text), class_probs) if text[199:] else None
        is_outlier = word_dist and word_dist**2 > 0.25**2 + len(top_words) * (
            1 / size + word_noise
        ) / math.log(16)
        is_outlier = is_outlier or (
            class_dist
            and class_dist**2
            > 0.18**2 + 5 * (1 / len(text) + class_noise) / math.log(16)
        )
        n_words, *_, n_repeat_words = text_counts(text)
        passes_filter = (
            n_words >= 50 and 2 * n_repeat_words <= n_words and not is_outlier
        )
        return (
            adjusted_divergence,
            passes_filter,
            None if word_dist is class_dist is None else ref_lang,
            class_dist,
            word_dist,
        )

    known_langs = set(languages) - {None}
    references = {
        ref_lang: build_reference(
            [t for t, lang in zip(texts, languages) if t and lang == ref_lang]
        )
        for ref_lang in known_langs
    }
    return [
        min(
            evaluate(t or "", ref_lang)
            for ref_lang in ([lang] if lang else known_langs)
        )[1:]
        for t, lang in zip(texts, languages)
    ]


def log_likelihoods(
    texts: list[str | None], layers, max_vocab: int = 8000, n_buckets: int = 1 << 15
) -> list[float]:
    """Return each text's log-likelihood under the network ``layers``, using a vocabulary built from all ``texts``."""
    texts = [[word.encode() for word in split_on_whitespace(text)] for text in texts]
    counts = Counter(word for words in texts for word in words)
    vocab = sorted(
        (w for w in counts if counts[w] > 1 and len(w) <= 64),
        key=lambda w: (-counts[w], w),
    )[:max_vocab]
    # A token is either a frequent word or the last byte of an out-of-vocabulary (OOV) word.
    token_counts = {word: counts[word] for word in vocab} | dict.fromkeys(range(256), 1)
    singleton_counts = Counter(range(256))
    byte_counts = Counter(range(256))
    for word in counts.keys() - token_counts.keys():
        token_counts[word[-1]] += counts[word]
        if counts[word] == 1:
            singleton_counts[word[-1]] += 1
            byte_counts.update(word[:-1] + b" ")
    ids = {
        token: rank
        for rank, token in enumerate(
            sorted(token_counts, key=lambda token: -token_counts[token])
        )
    }
    total_oov = sum(map(token_counts.get, range(256)))
    total_bytes = byte_counts.total()
    bucket_counts = {
        token: 1 + n_buckets * token_counts[token] // total_oov
        for token in ids
        if isinstance(token, int)
    }
    bucket_offsets = dict(
        zip(bucket_counts, accumulate(bucket_counts.values(), initial=0))
    )

    @cache
    def embed(word: bytes | None) -> np.ndarray:
        if word is None or word in ids:
            return layers.embeddings[ids.get(word, len(ids))]
        bucket = bucket_offsets[word[-1]] + _hash_word(word) % bucket_counts[word[-1]]
        return layers.embeddings[ids[word[-1]]] + layers.nuances[bucket]

    def score_word(far_left, left, word: bytes, right, far_right) -> float:
        inputs = np.concatenate(list(map(embed, (far_left, left, right, far_right))))
        hidden = np.tanh(inputs @ layers.mixing + layers.shifts)
        node = ids.get(word, ids[word[-1]])
        log_prob = 0.0
        for level in (2, 1, 0):
            parent = math.isqrt(node)
            start, stop = (parent**2, (parent + 1) ** 2) if level else (0, None)
            exp_logits = np.exp(
                layers.outputs[level][start:stop] @ hidden
                + layers.biases[level][start:stop]
            )
            log_prob = log_prob + math.log(exp_logits[node - start] / exp_logits.sum())
            node = parent
        if word in ids:
            return log_prob
        if counts[word] > 1:
            return log_prob + math.log(counts[word] / token_counts[word[-1]])
        spelling_log_prob = sum(
            math.log(byte_counts[byte] / total_bytes) for byte in word[:-1] + b" "
        )
        return (
            log_prob
            + math.log(singleton_counts[word[-1]] / token_counts[word[-1]])
            + spelling_log_prob
        )

    padded = ([None, None, *words, None, None] for words in texts)
    return [
        sum(score_word(*words[start : start + 5]) for start in range(len(words) - 4))
        for words in padded
    ]


def _hash_word(word: bytes) -> int:
    total = 0
    for position, byte in enumerate(word, 1):
        x = position * 256 + byte
        x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        x = (x ^ x >> 27) * 0x94D049BB133111EB % 2**64
        total += x ^ x >> 31
    return (total + 2**63) % 2**64 - 2**63


def score_quality(text: str | None, model) -> float:
    data = (text or "").encode()
    words = data.split()
    lines = [line.strip() for line in data.split(b"\n") if line.strip()]
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        ".,;:'\"()-",
        "!?",
    ]
    char_classes += [
        set(string.punctuation) - set(char_classes[3] + char_classes[4]),
        string.whitespace,
        map(chr, range(0x80, 0x100)),
    ]

    def per_word(total: int) -> float:
        return total / max(len(words), 1)

    mean_length = per_word(sum(map(len, words)))
    features = [
        *(
            sum(data.count(ord(char)) for char in char_class) / max(len(data), 1)
            for char_class in char_classes
        ),
        len(words),
        mean_length,
        per_word(sum(len(word) ** 2 for word in words)) - mean_length * mean_length,
        per_word(sum(len(word) <= 3 for word in words)),
        per_word(sum(len(word) >= 20 for word in words)),
        per_word(sum(word[-1] in b".!?" for word in words)),
        per_word(len(words) - len(set(words))),
        per_word(max(Counter(words).values(), default=1) - 1),
        per_word(sum(left == right for left, right in pairwise(words))),
        len(words) / max(len(lines), 1),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    log_odds = model.intercept
    for term in model.terms:
        log_odds += term.table[
            *(
                bisect_right(bin_edges, features[i])
                for i, bin_edges in zip(term.features, term.cuts)
            )
        ]
    return sigmoid(log_odds)


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    costs = [edit_distance(one[1:], other) + 1, edit_distance(one, other[1:]) + 1]
    costs.append(edit_distance(one[1:], other[1:]) + (one[0] != other[0]))
    if len(one) > 1 and one[:2] == other[:2][::-1]:
        costs.append(edit_distance(one[2:], other[2:]) + 1)
    return min(costs)


def learn_lexicon_terms(toxic: list[str], clean: list[str]) -> tuple[str, ...]:
    """Learn lexicon terms using the default rules. Assumes deduplicated texts of ASCII words."""

    def get_stems(word: str) -> set[str]:
        return {word[:length] + "*" for length in (4, 5, 6, 7)} - {word}

    def build_inverted_index(texts: list[str]) -> defaultdict[str, set[int]]:
        postings = defaultdict(set)
        for doc_id, text in enumerate(texts):
            for word in regex.findall("[a-z0-9]+", text):
                for term in {word} | get_stems(word) - {word + "*"}:
                    postings[term].add(doc_id)
        return postings

    toxic_index = build_inverted_index(toxic)
    clean_index = build_inverted_index(clean)
    min_stem_support = max(
        2, math.log(1e-4) / math.log((len(toxic) + 1) / (len(toxic + clean) + 2))
    )
    frequent = {
        term: len(toxic_index[term])
        for term in toxic_index
        if len(toxic_index[term]) >= (min_stem_support if "*" in term else 2)
    }
    candidates = {
        term: count
        for term, count in frequent.items()
        if count >= 3 * len(clean_index[term])
    }
    pruned_stems = {
        stem
        for term in candidates
        for stem in get_stems(term)
        if candidates.get(stem, 0) <= 1.5 * candidates[term]
    }
    scores = {
        term: n * (n / (n + len(clean_index[term]) + 1)) ** 4
        for term, n in candidates.items()
        if term not in pruned_stems
    }
    terms, coverage = [], Counter()
    for term in sorted(scores, key=lambda term: (-scores[term], -len(term), term)):
        gains = [
            1 / (1 + coverage[doc_id])
            for doc_id in toxic_index[term]
            if coverage[doc_id] < 3
        ]
        if (
            sum(gains) >= 1.5
            and len(gains) >= 3 * len(clean_index[term])
            and not ("*" in term and get_stems(term) & set(terms))
        ):
            terms.append(term)
            coverage.update(toxic_index[term])
    return tuple(terms)


@cache
def _find_nearest_term(word: str, terms: tuple[str, ...]) -> tuple[int, str] | None:
    """Return (edit distance, term) for the nearest term within one edit, or None. Stems match proper prefixes only."""

    def count_edits(term: str) -> int:
        stem = term.removesuffix("*")
        if len(set(stem) - set(word[: len(stem) + 1])) > 1 or (
            stem == term and abs(len(word) - len(term)) > 1
        ):
            return 2
        if stem == term:
            return edit_distance(word, term)
        return min(
            edit_distance(word[:length], stem)
            for length in range(min(len(word), len(stem) + 2))
        )

    nearest = min(terms, key=count_edits, default=None)
    return (
        (count_edits(nearest), nearest)
        if nearest and count_edits(nearest) <= 1
        else None
    )


def _match(word: str, lexicon) -> tuple[int, str] | None:
    nearest = _find_nearest_term(word, lexicon.terms)
    forms = {word}
    if nearest and nearest[0] and nearest[1].endswith("*"):
        prefix_matches = (
            _find_nearest_term(word[: length + 1], lexicon.terms)
            for length in range(len(word))
        )
        forms.add(
            word[
                : next(
                    i
                    for i, match in enumerate(prefix_matches)
                    if match and match[1].endswith("*")
                )
            ]
            + "*"
        )
    return nearest if forms.isdisjoint(lexicon.harmless) else None


def _is_confident_match(word: str, term: str, edits: int) -> bool:
    stem = term.removesuffix("*")
    obfuscations = [f"{stem[:i]}[^\\p{{L}}']" for i in range(len(stem) + 1)]
    obfuscations += [
        stem[:i] + stem[i + 1] + stem[i] + stem[i + 2 :] for i in range(len(stem) - 1)
    ]
    obfuscations += [
        stem[: i + 1] + stem[i:] for i in range(len(stem)) if stem[i] not in "elos"
    ]
    return (
        not edits
        or bool(regex.match("|".join(obfuscations), word))
        or (len(stem) >= 8 and word[0] == stem[0])
    )


def _context_weight(before: str, after: str, rules) -> float:
    before, after = before.split("\n")[-1], after.split("\n")[0]
    opening_quotes = regex.finditer(r"""(?<!\w)["'`]""", before)
    unclosed = [
        quote[0]
        for quote in opening_quotes
        if not regex.search(rf"{quote[0]}(?!\w)", before[quote.end() :])
    ]
    quoted = unclosed and regex.search(rf"{unclosed[0]}(?!\w)", after)
    reported = rules.reporting_words & set(regex.findall(r"\w+", before))
    addressed = rules.addressing_words & set(regex.findall(r"\w+", f"{before} {after}"))
    return (
        (0.2 if quoted else 1)
        * (0.4 if reported else 1)
        * (1.5 if addressed and not (quoted or reported) else 1)
    )


def score_toxicity(text: str | None, model) -> tuple[float, list[tuple]]:
    """Return a text's toxicity score and lexicon hits, using the default context and spelling rules."""
    text = regex.sub(
        r"\p{Cf}",
        "",
        (text or "").lower().translate(str.maketrans("“”„«»‘’‚", '"""""' + "'''")),
    )
    text = regex.sub(
        r"[^\0-\x7f\p{L}\p{M}\p{N}]",
        lambda match: " " if match[0].isspace() else "~",
        text,
    )
    words = list(regex.finditer(r"[^\0-/:-`{-\x7f]+", text))
    spans = {}
    for first, word in enumerate(words):
        if _match(word[0], model.lexicon):
            spans[first] = first
    for first, (left, right) in enumerate(pairwise(words)):
        joined_by_punctuation = (
            right.start() == left.end() + 1 and text[left.end()] in string.punctuation
        )
        if joined_by_punctuation and not {first, first + 1} & {*spans, *spans.values()}:
            spans |= (
                {first: first + 1}
                if _match(text[left.start() : right.end()], model.lexicon)
                else {}
            )

    hits = []
    for first, last in sorted(spans.items()):
        start = words[first].start()
        end = words[last].end()
        edits, term = _match(text[start:end], model.lexicon)
        before = text[words[first - 9].end() if first >= 9 else 0 : start]
        after = text[end : words[last + 9].start() if last + 9 < len(words) else None]
        hits.append(
            (
                first,
                text[start:end],
                term,
                edits,
                _context_weight(before, after, model.context) * 0.7**edits,
            )
        )
    confident_positions = [hit[0] for hit in hits if _is_confident_match(*hit[1:4])]
    hits = [
        (*hit, all(abs(hit[0] - position) > 8 for position in confident_positions))
        for hit in hits
    ]

    evidence, weak_evidence = (
        math.log1p(sum(hit[4] for hit in hits if hit[5] == is_uncertain))
        for is_uncertain in (False, True)
    )
    confident_score = (
        sigmoid(math.sumprod(model.coefficients, (evidence, math.log1p(len(words)), 1)))
        if evidence
        else 0.0
    )
    return (
        max(
            confident_score,
            (
                sigmoid(math.sumprod(model.doubt_coefficients, (weak_evidence, 1)))
                if weak_evidence
                else 0.0
            ),
        ),
        hits,
    )
