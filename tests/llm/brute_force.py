"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def base_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def removed_word_positions(texts, width=20):
    """Map each document ID to the word positions covered by duplicates of earlier windows."""
    seen = set()
    removed = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        for start, window in enumerate(
            sliding_windows(split_words(texts[doc_id]), width)
        ):
            if window in seen:
                removed[doc_id].update(range(start, start + width))
            seen.add(window)
    return removed


def shingles(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def smallest_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def jaccard_groups(texts, width=5, threshold=Fraction(3, 4)):
    """Return (document ID, shingle count, component ID, degree) for each document."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (left, right)
        for left, right in candidate_pairs
        if len(shingle_sets[left] & shingle_sets[right])
        >= threshold * len(shingle_sets[left] | shingle_sets[right])
    ]
    roots = smallest_reachable(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(doc_shingles), roots[doc_id], degrees[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def count_phrases(text, reference):
    """Count phrases in a greedy parse into longest `reference` matches or single bytes."""
    start = count = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        start, count = end, count + 1
    return count


def optimal_bin_count(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = [(*bin_loads, first)] + [
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate(bin_loads)
        if load + first <= capacity
    ]
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)
