"""Word splitting on ASCII whitespace and word hashing, in Spark SQL and NumPy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.functions.strings import null_to_empty
from tierwise.llm.arrays import hash_spans, flatten_texts

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers for polynomial hashes of word sequences. Using both gives a 128-bit fingerprint.
HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


class HashedWords(NamedTuple):
    """The hashed words of a batch of texts, indexed consecutively across the batch."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Return each word's byte offset in `flatten_texts(texts)` and hash, and word bounds per text."""
    data, text_offsets = flatten_texts(texts)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] | is_whitespace[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(~is_whitespace & is_boundary[:-1])
    ends = np.flatnonzero(~is_whitespace & is_boundary[1:]) + 1
    return HashedWords(
        starts, hash_spans(data, starts, ends), np.searchsorted(starts, text_offsets)
    )


def hash_windows(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
    multiplier: np.uint64 = HASH_MULTIPLIERS[0],
) -> np.ndarray:
    """Compute a polynomial hash of the `width`-word window at each start index."""
    hashes = word_hashes[starts]
    for offset in range(1, width):
        hashes *= multiplier
        hashes += word_hashes[offset:][starts]
    return hashes
