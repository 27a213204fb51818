"""Brute-force reference implementations of the corpus operators, and synthetic text generators for testing them."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, product

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ve", "du", "an", "el"],
    "bb": ["sch", "ung", "ber", "keit", "über", "zu", "ein", "pf", "ach", "ö"],
    "cc": ["жи", "ва", "ко", "ст", "ро", "ни", "ель", "да", "му"],
}


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: list[int], seed: object = 0) -> str:
    """Replace the words at ``positions`` with unique placeholder words."""
    return " ".join(
        f"x{seed}y{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def similar_pairs(sets: list[frozenset], threshold: float) -> list[tuple[int, int]]:
    cutoff = Fraction(str(threshold))
    pairs = combinations([i for i, shingle_set in enumerate(sets) if shingle_set], 2)
    return [
        (a, b)
        for a, b in pairs
        if (n := len(sets[a] & sets[b]))
        and n >= cutoff * (len(sets[a]) + len(sets[b]) - n)
    ]


def components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    root = {node: node for node in nodes}
    while unmerged := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged:
            root[a] = root[b] = min(root[a], root[b])
    return root


def repeated_words(texts: list[str], min_words: int = 30) -> list[set[int]]:
    """Return each text's word positions in spans bounded by shared shingles and 80% similar to an earlier text's."""
    ngrams = [
        list(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    repeated: list[set[int]] = [set() for _ in texts]
    for earlier, later in combinations(range(len(texts)), 2):
        positions = {ngram: pos for pos, ngram in enumerate(ngrams[earlier])}
        shared = [
            (pos, positions[ngram])
            for pos, ngram in enumerate(ngrams[later])
            if ngram in positions
        ]
        run_starts, run_ends = (
            [(a, b) for a, b in shared if (a + step, b + step) not in shared]
            for step in (-1, 1)
        )
        for (first, source_first), (last, source_last) in product(run_starts, run_ends):
            target = set(ngrams[later][first : last + 1])
            source = set(ngrams[earlier][source_first : source_last + 1])
            if last + 5 - first >= min_words and len(target & source) >= 0.8 * len(
                target | source
            ):
                repeated[later].update(range(first, last + 5))
    return repeated


def repeated_spans(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by ``length``-byte substrings that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    spans_per_text = []
    for data in encoded:
        spans: list[tuple[int, int]] = []
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
        spans_per_text.append(spans)
    return spans_per_text


def gaps(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def word_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def hashed_ngram_features(text: str) -> dict[int, float]:
    """Hash an ASCII text's stems, words, bigrams and skip-grams into 2^20 classifier features, and add the bias."""

    def combine_hashes(first: int, second: int) -> int:
        mixed = (first * 0x9E3779B97F4A7C15 + second) % 2**64
        mixed = (mixed ^ mixed >> 32) * 0xBF58476D1CE4E5B9 % 2**64
        return mixed ^ mixed >> 29

    words = re.findall(rb"[a-z0-9]+", text.encode().lower())
    hashes, stems = (
        [xxhash.xxh3_64_intdigest(word[:prefix_len]) for word in words]
        for prefix_len in (None, 5)
    )
    pairs = [
        *map(combine_hashes, hashes, hashes[1:]),
        *(combine_hashes(a + 2, b) for a, b in zip(hashes, hashes[2:])),
    ]
    buckets = {value >> 44 for value in (*stems, *hashes, *pairs)}
    return {**dict.fromkeys(buckets, (len(buckets) + 501) ** -0.5), 2**20: 0.1}


def ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length of ``text`` in bits under PPM escape method C with exclusions."""
    context_counts: dict[bytes, Counter] = defaultdict(Counter)
    for example in training_texts:
        data = b"\xff" * order + example.encode()
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded: set[int] = set()
        for length in range(order, -1, -1):
            counts = context_counts[data[pos - length : pos]]
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            if data[pos] in counts:
                bits += math.log2(total / counts[data[pos]])
                break
            bits += math.log2(total / len(counts)) if counts else 0
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def has_matching_window(
    text: str | None, item: str | None, window: int = 13, max_substitutions: int = 2
) -> bool:
    """Return whether any alignment of ``item`` against ``text`` has a window with enough matching words."""
    words, item_words = (
        [
            "".join(run)
            for alnum, run in groupby((value or "").lower(), str.isalnum)
            if alnum
        ]
        for value in (text, item)
    )
    min_hits = min(window - max_substitutions, len(item_words))
    for shift in range(-len(item_words), len(words)) if item_words else ():
        hits = [
            0 <= pos + shift < len(words) and words[pos + shift] == word
            for pos, word in enumerate(item_words)
        ]
        if sum(hits) >= min_hits and any(
            sum(hits[start : start + window]) >= min_hits for start in range(len(hits))
        ):
            return True
    return False


def association_rules(
    examples: list[tuple[list[str], bool]],
) -> dict[tuple, tuple[float, int]]:
    """Return confidence and support for minimal sorted-token itemsets with 10+ blocked examples and 90%+ confidence."""
    subsets = [
        (itemset, blocked)
        for tokens, blocked in examples
        for size in range(len(tokens))
        for itemset in combinations(tokens, size + 1)
    ]
    totals = Counter(itemset for itemset, _ in subsets)
    support = Counter(itemset for itemset, blocked in subsets if blocked)
    strong = [
        itemset
        for itemset, n in support.items()
        if n >= 10 and n >= 0.9 * totals[itemset]
    ]
    minimal = [
        itemset
        for itemset in strong
        if not any(set(other) < set(itemset) for other in strong)
    ]
    return {
        itemset: (support[itemset] / totals[itemset], support[itemset])
        for itemset in minimal
    }


def bm25_top_k(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Score all pairs of ``(key, text)`` rows with BM25; return each item's top k ``(item, rank, document, score)``."""

    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    doc_terms = [(key, tf) for key, text in docs if (tf := count_terms(text))]
    num_docs = len(doc_terms)
    total_length = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }

    def score(tf: Counter, query_tf: Counter) -> int:
        norm = 75 + 25 * tf.total() * num_docs // total_length
        return sum(
            n * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * norm))
            for t, n in query_tf.items()
            if t in tf
        )

    results = []
    for item_id, text in dict.fromkeys(items):
        query_tf = count_terms(text)
        top_k = sorted(
            (-score(tf, query_tf), key is None, key or 0) for key, tf in doc_terms
        )[:k]
        results += [
            (item_id, i + 1, None if is_null else key, -neg_score)
            for i, (neg_score, is_null, key) in enumerate(top_k)
            if neg_score
        ]
    return results


def spelling_groups(
    words: list[str | None], min_length: int, min_count: int = 2, ratio: int = 10
) -> list[tuple]:
    """Group spelling variants by pairwise comparison and return ``(word, form, root, n, n_near, form_n)`` rows."""

    def is_one_edit_apart(short: str, long: str) -> bool:
        prefix_len = next(
            (pos for pos, (a, b) in enumerate(zip(short, long)) if a != b), len(short)
        )
        return (
            short != long
            and long[prefix_len + 1 :]
            == short[prefix_len + (len(short) == len(long)) :]
        )

    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word or "") >= min_length and n >= min_count
    }
    neighbours = {
        word: [
            other
            for other in counts
            if is_one_edit_apart(*sorted((word, other), key=len))
        ]
        for word in counts
    }
    candidates = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in candidates.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word in counts
    ]
