"""Deduplicate passages across a corpus using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by the same offset, smaller than the period. Two identical windows of `window` words
therefore share an anchor of `window - period + 1` words at the same offset, even though anchors
are hashed only at cover positions (4 in 13 by default). Only repeated anchors are extended to
their enclosing windows, and an aggregation then finds the first occurrence of each such window.

Occurrences are never compared pairwise, so even a passage that appears in a third of the documents
needs no extra work.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.arrays import (
    list_array,
    flatten_lists,
    parent_indices,
    concat_ranges,
    struct_array,
    flatten_texts,
)
from tierwise.llm.frames import (
    map_texts,
    materialize,
    sliced_text_udf,
    with_struct_fields,
)
from tierwise.llm.words import HASH_MULTIPLIERS, HashedWords, hash_windows, hash_words
from tierwise.runtime.workspace import ScratchSpace

RESULT_TYPE = (
    "struct<text: string, n_words: long, n_removed: long, "
    "removed_spans: array<struct<start: long, end: long>>>"
)


@dataclass(frozen=True)
class AnchorScheme:
    """The minimum duplicate length in words, and the difference cover used to sample anchors."""

    window: int = 20
    period: int = 13
    cover: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self) -> None:
        if not 1 <= self.period <= self.window:
            raise ValueError("The period must lie between 1 and the window's length")
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if len(differences) < self.period or not set(self.cover) <= set(
            range(self.period)
        ):
            raise ValueError(f"{self.cover} is no difference cover of {self.period}")

    @property
    def anchor_width(self) -> int:
        """The longest anchor, in words, that fits at each of a window's first `period` offsets."""
        return self.window - self.period + 1


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _hash_anchors(scheme: AnchorScheme, docs: pa.RecordBatch) -> dict:
    words = hash_words(docs["text"])
    n_starts = np.maximum(np.diff(words.bounds) - scheme.anchor_width + 1, 0)
    positions = concat_ranges(0, n_starts)
    is_anchor = np.isin(np.arange(scheme.period), scheme.cover)[
        positions % scheme.period
    ]
    row_idx = np.repeat(np.arange(len(docs)), n_starts)[is_anchor]
    positions = positions[is_anchor]
    hashes = hash_windows(
        words.hashes, words.bounds[row_idx] + positions, scheme.anchor_width
    )
    return {
        "anchor": hashes.view(np.int64),
        "doc_id": docs["doc_id"].take(row_idx),
        "position": positions.astype(np.int32),
    }


def _extend_anchors(
    scheme: AnchorScheme, words: HashedWords, anchors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and first word index of each window that contains a repeated anchor."""
    positions, offsets = flatten_lists(anchors)
    row_idx = parent_indices(offsets)
    doc_start = words.bounds[row_idx]
    doc_end = words.bounds[row_idx + 1]
    min_start = doc_start + np.maximum(positions - scheme.period + 1, 0)
    max_start = np.minimum(doc_start + positions, doc_end - scheme.window)
    is_valid = min_start <= max_start
    starts = np.flatnonzero(
        _coverage_mask(min_start[is_valid], max_start[is_valid] + 1, len(words.hashes))
    )
    return parent_indices(words.bounds)[starts], starts


def _fingerprint_extensions(scheme: AnchorScheme, docs: pa.RecordBatch) -> dict:
    words = hash_words(docs["text"])
    row_idx, starts = _extend_anchors(scheme, words, docs["anchors"])
    key_hash, check_hash = (
        hash_windows(words.hashes, starts, scheme.window, multiplier)
        for multiplier in HASH_MULTIPLIERS
    )
    return {
        "key": key_hash.view(np.int64),
        "check": check_hash.view(np.int64),
        "doc_id": docs["doc_id"].take(row_idx),
    }


def _remove_duplicate_windows(
    scheme: AnchorScheme, texts: pa.Array, anchors: pa.Array, firsts: pa.Array
) -> pa.Array:
    """Remove the windows around `anchors`, keeping the first occurrence of each row's `firsts`."""
    words = hash_words(texts)
    row_idx, starts = _extend_anchors(scheme, words, anchors)
    first_keys, first_key_offsets = flatten_lists(firsts)
    # Add the row index so that identical windows in different rows get distinct keys.
    keys = hash_windows(words.hashes, starts, scheme.window).view(np.int64) + row_idx
    unique_keys, first_idx = np.unique(keys, return_index=True)
    is_first = pc.is_in(
        unique_keys, pa.array(first_keys + parent_indices(first_key_offsets))
    )
    duplicate_starts = np.delete(
        starts, first_idx[is_first.to_numpy(zero_copy_only=False)]
    )
    removed_words = np.flatnonzero(
        _coverage_mask(
            duplicate_starts, duplicate_starts + scheme.window, len(words.hashes)
        )
    )

    row_idx = parent_indices(words.bounds)[removed_words]
    is_span_start = np.diff(removed_words + row_idx, prepend=-2) > 1
    span_row = row_idx[is_span_start]
    first_word = removed_words[is_span_start]
    last_word = removed_words[np.roll(is_span_start, -1)]
    spans = struct_array(
        start=first_word - words.bounds[span_row],
        end=last_word + 1 - words.bounds[span_row],
    )

    data, text_offsets = flatten_texts(texts)
    first_byte = words.starts[first_word]
    next_word_start = np.append(words.starts, len(data))[last_word + 1]
    removed_bytes = concat_ranges(
        first_byte, np.minimum(next_word_start, text_offsets[span_row + 1]) - first_byte
    )
    output_offsets = text_offsets - np.searchsorted(removed_bytes, text_offsets)
    deduplicated = pa.LargeStringArray.from_buffers(
        len(texts),
        pa.py_buffer(output_offsets),
        pa.py_buffer(np.delete(data, removed_bytes)),
    )
    return struct_array(
        text=pc.if_else(texts.is_valid(), deduplicated.cast(texts.type), None),
        n_words=np.diff(words.bounds),
        n_removed=np.bincount(row_idx, minlength=len(texts)),
        removed_spans=list_array(
            spans, np.searchsorted(span_row, np.arange(len(texts) + 1))
        ),
    )


def _find_repeated_anchors(
    texts: DataFrame, scheme: AnchorScheme, scratch: ScratchSpace
) -> DataFrame:
    """Return, per document, the positions of anchors that occur more than once in the corpus."""
    schema = "anchor long, doc_id long, position int"
    anchors = map_texts(texts, partial(_hash_anchors, scheme), schema)
    with ScratchSpace(texts.sparkSession) as temp_scratch:
        anchor_counts = anchors.groupBy("anchor").count()
        repeated_hashes = materialize(
            anchor_counts.filter(F.col("count") > 1).select("anchor"), temp_scratch
        )
        repeated_anchors = anchors.join(repeated_hashes, "anchor", "left_semi")
        by_document = repeated_anchors.repartition("doc_id").groupBy("doc_id")
        return materialize(
            by_document.agg(F.collect_set("position").alias("anchors")), scratch
        )


def _find_first_occurrences(
    anchored_docs: DataFrame, scheme: AnchorScheme, scratch: ScratchSpace
) -> DataFrame:
    """Return, per document, the keys of candidate windows that occur in no earlier document."""
    schema = "key long, check long, doc_id long"
    windows = map_texts(anchored_docs, partial(_fingerprint_extensions, scheme), schema)
    first_occurrences = windows.groupBy("key", "check").agg(
        F.min("doc_id").alias("doc_id")
    )
    by_document = first_occurrences.repartition("doc_id").groupBy("doc_id")
    return materialize(by_document.agg(F.collect_list("key").alias("firsts")), scratch)


def remove_repeated_passages(
    docs: DataFrame, scheme: AnchorScheme = AnchorScheme()
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start position within the row. Windows are taken
    from the original text and compared by 128-bit fingerprint. Each duplicate word is removed from
    `text` along with its trailing whitespace; the rest is unchanged. `n_words` counts the input
    words, `n_removed` counts the removed words, and `removed_spans` lists them as half-open ranges
    of word indices.

    Null text stays null. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching and returned unchanged.
    """
    scratch = ScratchSpace(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    repeated_anchors = _find_repeated_anchors(texts, scheme, scratch)
    first_occurrences = _find_first_occurrences(
        texts.join(repeated_anchors, "doc_id"), scheme, scratch
    )
    matches = repeated_anchors.join(first_occurrences, "doc_id", "left")
    docs_with_matches = docs.join(matches, docs["doc_id"] == matches["doc_id"], "left")
    deduplicate_udf = sliced_text_udf(
        partial(_remove_duplicate_windows, scheme), RESULT_TYPE
    )
    return with_struct_fields(
        docs,
        deduplicate_udf(docs["text"], matches["anchors"], matches["firsts"]),
        docs_with_matches,
    )
