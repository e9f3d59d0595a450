"""Shingle sets and their summaries: fingerprints, MinHash bands and rarest-first prefixes."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.arrays import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    mix64,
    text_slices,
)
from tierwise.llm.frames import map_texts
from tierwise.llm.words import hash_windows, hash_words

# Number of one-byte slots that shingles hash into in the broadcast frequency table.
FREQUENCY_SLOTS = 2**24
FREQUENCY_BITS = 6
# Bytes of text per batch. A shingle is counted in each batch where two or more documents have it.
COUNTING_BYTES = 2**24

# Sets that agree on every MinHash value in an LSH band are likely to be highly similar.
BANDS = 6
HASHES_PER_BAND = 3

# Prefixes exceed their minimum length by 1 / LOOKAHEAD_PARTS of the overlap required for a match.
LOOKAHEAD_PARTS = 16

SUMMARY_SCHEMA = (
    "doc_id long, text_hash long, size long, key long, check long, bands array<long>, "
    "prefix array<long>"
)


@dataclass(frozen=True)
class Similarity:
    """Documents link if their `width`-word shingle sets have Jaccard similarity >= `threshold`."""

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0.001 <= self.threshold <= 1:
            raise ValueError(
                "The width must be positive and the threshold between 0.001 and 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so comparisons can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a
    text with no words yields none.
    """
    words = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    n_padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], n_padding), 0)
    n_windows = np.maximum(n_words + n_padding - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(n_words + n_padding)[:-1], n_windows)
    shingles = hash_windows(padded, starts, width)
    offsets = lengths_to_offsets(n_windows)
    _sort_segments(shingles, offsets)
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def shingle_sets_per_text(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the output of `shingle_sets` as one array per text."""
    shingles, offsets = shingle_sets(texts, width)
    return [shingles[start:end] for start, end in zip(offsets[:-1], offsets[1:])]


def _estimate_log_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate the log2 document frequency of the most frequent shingle in each slot.

    All documents are scanned, but shingles that occur only once in a batch are dropped. This keeps
    the shuffle small while still distinguishing boilerplate from prose.
    """

    def count_repeated_shingles(batch: pa.RecordBatch) -> dict:
        column = batch["text"]
        hashes = np.concatenate(
            [shingle_sets(column[chunk], width)[0] for chunk in text_slices(column)]
        )
        hashes.sort()
        repeated, n_duplicates = np.unique(
            hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True
        )
        return {"shingle": repeated.view(np.int64), "count": n_duplicates + 1}

    slots = (
        map_texts(
            texts.select("text"),
            count_repeated_shingles,
            "shingle long, count long",
            COUNTING_BYTES,
        )
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 2)
        .groupBy(
            F.col("shingle").bitwiseAND(FREQUENCY_SLOTS - 1).cast("int").alias("slot")
        )
        .agg(F.log2(F.max("count")).cast("byte").alias("level"))
        .toArrow()
    )
    log_frequencies = np.zeros(FREQUENCY_SLOTS, np.uint8)
    log_frequencies[slots["slot"].to_numpy()] = slots["level"].to_numpy()
    return log_frequencies


def _reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment to one value with `operation`. Empty segments yield 0."""
    is_nonempty = np.diff(offsets) > 0
    reduced = np.zeros(len(is_nonempty), np.uint64)
    reduced[is_nonempty] = operation.reduceat(values, offsets[:-1][is_nonempty])
    return reduced


def _minhash_bands(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    multipliers = mix64(np.arange(1, BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)) | 1
    minhashes = [
        _reduce_segments(np.minimum, shingles * factor, offsets)
        for factor in multipliers
    ]
    bands = mix64(np.stack(minhashes, axis=1)).reshape(-1, HASHES_PER_BAND).sum(axis=1)
    return list_array(bands.view(np.int64), BANDS * np.arange(len(offsets)))


def _prefixes(
    shingles: np.ndarray,
    offsets: np.ndarray,
    log_frequencies: np.ndarray,
    similarity: Similarity,
) -> pa.Array:
    """Return each set's rarest shingles, enough to guarantee overlap with any matching set."""
    log_frequency = log_frequencies[
        shingles.view(np.int64) & (FREQUENCY_SLOTS - 1)
    ].astype(np.uint64)
    sort_keys = (log_frequency << (64 - FREQUENCY_BITS)) | (shingles >> FREQUENCY_BITS)
    _sort_segments(sort_keys, offsets)
    numerator, denominator = similarity.ratio
    size = np.diff(offsets)
    max_unmatched = size * (denominator - numerator) // denominator
    lookahead = size * numerator // (denominator * LOOKAHEAD_PARTS)
    length = np.minimum(max_unmatched + 1 + lookahead, size)
    return list_array(
        sort_keys[concat_ranges(offsets[:-1], length)].view(np.int64),
        lengths_to_offsets(length),
    )


def summarise_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's set `size`, fingerprint (`key`, `check`), MinHash `bands` and `prefix`."""
    log_frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_log_frequencies(texts, similarity.width)
    )

    def summarise_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], similarity.width)
        mixed_hashes = mix64(shingles)
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "size": np.diff(offsets),
            "key": _reduce_segments(np.add, mixed_hashes, offsets).view(np.int64),
            "check": _reduce_segments(np.add, mix64(mixed_hashes), offsets).view(
                np.int64
            ),
            "bands": _minhash_bands(mixed_hashes, offsets),
            "prefix": _prefixes(shingles, offsets, log_frequencies.value, similarity),
        }

    return map_texts(texts, summarise_batch, SUMMARY_SCHEMA)
