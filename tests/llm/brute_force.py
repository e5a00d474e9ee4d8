"""Brute-force reference implementations of the operators, for lists of `(doc_id, text)`."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import regex
import tiktoken

from textlens.llm.pretokens import SPLIT_PATTERN

END_TOKEN = object()


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fold(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def split_words(text):
    return (text or "").encode().lower().split()


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def connected_components(n_nodes, edges):
    """Return the lowest node id in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def find_near_duplicates(docs):
    """Return `(doc_id, n_shingles, component_id, kept)` rows using all-pairs Jaccard similarity."""
    doc_words = [split_words(text) for _, text in docs]
    shingle_sets = [
        set(sliding_windows(words, min(5, len(words)))) if words else set()
        for words in doc_words
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
    ]
    components = connected_components(len(docs), edges)
    ids_by_component = defaultdict(list)
    for (doc_id, _), component in zip(docs, components):
        ids_by_component[component] += [] if doc_id is None else [doc_id]
    min_ids = [
        min(ids_by_component[component], default=None) for component in components
    ]
    return [
        (doc[0], len(shingles), min_id, doc[0] == min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def remove_duplicate_substrings(docs, width=50):
    """Return `(doc_id, n_bytes, removed ranges, kept bytes)` rows by indexing every byte window."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_window = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - width + 1):
            if min_id_by_window[data[start : start + width]] < doc_id:
                mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, mask) if not removed),
            )
        )
    return results


def compute_quality_metrics(text):
    """Return `(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`."""
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    counts = Counter(ngrams := sliding_windows(words, 3))
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_symbols, n_duplicates = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicates,
        len(repeated),
        failed,
    )


def ppm_bits(training_texts, texts, order):
    """Return each text's PPM code length in bits, with per-byte escapes and explicit exclusions."""
    next_byte_counts = defaultdict(Counter)
    for text in training_texts:
        data = b"\xff" * order + text.encode()
        for pos in range(order, len(data)):
            for length in range(order + 1):
                next_byte_counts[data[pos - length : pos]][data[pos]] += 1

    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            if counts := next_byte_counts.get(context[start:]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob *= len(counts) / total
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    text_ngrams = (
        sliding_windows(b"\xff" * order + text.encode(), order + 1) for text in texts
    )
    return [
        sum(-math.log2(probability(bytes(ngram[:-1]), ngram[-1])) for ngram in ngrams)
        for ngrams in text_ngrams
    ]


def ngram_scores(training_texts, texts, order, smoothing):
    """Return `(n_tokens, n_known, base_score, score)` for each text, without quantization."""
    counts, context_counts = Counter(), Counter()
    for text in training_texts:
        tokens = [END_TOKEN, *split_words(text), END_TOKEN]
        counts.update(sliding_windows(tokens[1:], 1))
        for length in range(2, order + 1):
            counts.update(ngrams := sliding_windows(tokens, length))
            context_counts.update(ngram[:-1] for ngram in ngrams)
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    results = []
    for text in texts:
        tokens, base_score, score = [END_TOKEN, *split_words(text), END_TOKEN], 0.0, 0.0
        for pos, token in enumerate(tokens[1:], 1):
            probability = (counts[token,] + 0.5) / smoothed_total
            base_score += math.log10(probability)
            for start in reversed(range(max(pos - order + 1, 0), pos)):
                if context_count := context_counts[tuple(tokens[start:pos])]:
                    backoff_weight = (
                        smoothing.strength * context_count**smoothing.growth
                    )
                    probability = (
                        counts[tuple(tokens[start : pos + 1])]
                        + backoff_weight * probability
                    )
                    probability /= context_count + backoff_weight
            score += math.log10(probability)
        n_known = sum((token,) in counts for token in tokens[1:])
        results.append((len(tokens) - 1, n_known, base_score, score))
    return results


def build_encoder(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def contamination(docs, items, width=10):
    """Return `(doc_id, n_words, hit positions, item ids)` rows by looking up every word window."""

    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for window in sliding_windows(words, min(width, len(words))):
                item_ids_by_window[window].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(sliding_windows(words, length)):
                if window in item_ids_by_window:
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        results.append(
            (doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None}))
        )
    return results


def line_words(line):
    return tuple(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", re.sub("[0-9]+", "0", line.lower()))
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, right in enumerate(target, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left != right),
                )
            )
    return row[-1]
