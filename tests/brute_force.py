"""Naive single-process reference implementations of the library's Spark computations."""

import csv
import io
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise, takewhile

from tierwise.config import MISSING


def terms(text: str) -> Counter:
    """Count the unigrams and bigrams in a text."""
    normalized = "".join(
        c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)
    )
    words = re.findall(r"\w\w+", normalized)
    return Counter(words + [" ".join(pair) for pair in pairwise(words)])


def term_frequencies(texts: Sequence[str]) -> dict[str, tuple[int, int]]:
    """Return each term's document frequency and total count."""
    doc_freqs, total_counts = Counter(), Counter()
    for counts in map(terms, texts):
        doc_freqs.update(counts.keys())
        total_counts.update(counts)
    return {term: (doc_freqs[term], total_counts[term]) for term in doc_freqs}


def vocabulary(texts: Sequence[str], max_terms: int = 2000) -> dict[str, tuple]:
    """Return each selected term's index, document frequency, total count and IDF."""
    frequencies = term_frequencies(texts)
    n_docs = len(texts)
    eligible = [
        term
        for term, (doc_freq, _) in frequencies.items()
        if 4 <= doc_freq and 10 * doc_freq <= 9 * n_docs
    ]
    top_terms = sorted(
        sorted(eligible, key=lambda term: (-frequencies[term][1], term))[:max_terms]
    )
    return {
        term: (
            index,
            *frequencies[term],
            math.log((1 + n_docs) / (1 + frequencies[term][0])) + 1,
        )
        for index, term in enumerate(top_terms)
    }


def weights(text: str, vocab: dict[str, tuple]) -> dict[str, float]:
    """Return the L2-normalized TF-IDF weights of a text."""
    raw_weights = {
        t: (1 + math.log(n)) * vocab[t][-1]
        for t, n in terms(text).items()
        if t in vocab
    }
    return {
        term: weight / math.hypot(*raw_weights.values())
        for term, weight in raw_weights.items()
    }


def chained_score(y_true: Sequence[str], y_pred: Sequence[str]) -> float:
    """Return the fraction of labeled levels predicted correctly before the first error."""
    matches = [
        label == prediction
        for label, prediction in zip(y_true, y_pred)
        if label != MISSING
    ]
    return sum(takewhile(bool, matches)) / max(len(matches), 1)


def mean_score(rows: Sequence) -> float:
    """Return the mean chained accuracy over rows of true and predicted labels."""
    scores = [
        chained_score(
            (r.y2_true, r.y3_true, r.y4_true), (r.y2_pred, r.y3_pred, r.y4_pred)
        )
        for r in rows
    ]
    return sum(scores) / len(scores)
