"""Brute-force reference implementations that compute the operators' expected results."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def lower(text):
    return (text or "").encode().lower().decode()


def find_component_roots(vertices, edges):
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in parent}


def near_duplicates(texts: dict, shingle_size, min_percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= min_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in find_component_roots(shingles, edges).items()
    }


def near_vectors(vectors: dict, min_cosine):
    ids_by_dimension = defaultdict(list)
    for vec_id, vector in vectors.items():
        if (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        ):
            ids_by_dimension[len(vector)].append(vec_id)
    edges = []
    for vec_ids in ids_by_dimension.values():
        matrix = np.array([vectors[vec_id] for vec_id in vec_ids])
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        edges += [
            (vec_ids[a], vec_ids[b])
            for a, b in np.argwhere(np.triu(matrix @ matrix.T >= min_cosine, 1))
        ]
    degree = Counter(vec_id for edge in edges for vec_id in edge)
    return {
        vec_id: (degree[vec_id], root, root == vec_id)
        for vec_id, root in find_component_roots(vectors, edges).items()
    }


def contamination(texts: dict, benchmark_items: list, ngram_size=13):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[i : i + ngram_size]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    result = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[i : i + length]):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids - {None}
        result[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids)),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )
    return result


def remove_repeated_passages(texts: dict, min_length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        text[i : i + min_length]
        for text in encoded.values()
        for i in range(len(text) - min_length + 1)
    )
    result = {}
    for doc_id, text in encoded.items():
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        result[doc_id] = (
            len(text),
            spans,
            bytes(
                byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
            ),
        )
    return result


def find_seed_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        weighted = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


class KneserNey:
    """Reference Kneser-Ney trigram model that applies the standard recursion to in-memory counts."""

    def __init__(self, texts, min_count):
        trigrams = Counter(trigram for text in texts for trigram in self._triples(text))
        bigrams = Counter(trigram[1:] for trigram in trigrams)
        self.counts = {
            3: trigrams,
            2: bigrams,
            1: Counter(bigram[1:] for bigram in bigrams),
        }
        raw_counts = trigrams + Counter(trigram[1:] for trigram in trigrams.elements())
        self.mass = {}
        self.total = Counter()
        self.freed = Counter()
        for order, counts in self.counts.items():
            discounts = self._discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                is_retained = (
                    order == 1
                    or raw_counts[ngram] >= min_count
                    or (order == 2 and ngram[1] == "</s>")
                )
                self.mass[ngram] = (
                    count - discounts[min(count, 3) - 1] if is_retained else 0
                )
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += count - self.mass[ngram]

    @staticmethod
    def _triples(text):
        words = ["<s>", "<s>", *lower(text).encode().split(), "</s>"]
        return list(zip(words, words[1:], words[2:]))

    @staticmethod
    def _discounts(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = (
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            )
            if min(discounts) > 0:
                return discounts
        return 0.5, 1.0, 1.5

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.mass.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob)
            / total
            if total
            else lower_order_prob
        )

    def perplexity(self, text):
        return math.exp(
            -np.mean(
                [math.log(self.probability(trigram)) for trigram in self._triples(text)]
            )
        )
