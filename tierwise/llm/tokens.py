"""Token counting and encoding within the scan, using a two-tier pre-token lookup.

A tokenizer that splits on spaces encodes each space-prefixed segment independently. Most of these
pre-tokens hit a broadcast table of frequent pre-tokens, and most others hit a cache local to each
Python worker. Only the remaining misses reach the tokenizer, and no pre-token is ever shuffled.
"""

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.strings import null_to_empty
from tierwise.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    concat_ranges,
    flatten_texts,
    text_slices,
)
from tierwise.llm.frames import sliced_text_udf, with_struct_fields
from tierwise.llm.tokenizer_files import SerializedTokenizer, read_tokenizer
from tierwise.runtime.shipping import ship_library

FREQUENT_SLOTS = 2**18
CACHE_SLOTS = 2**21
# Maximum number of token ids stored per pre-token. Longer pre-tokens are re-encoded.
IDS_PER_SLOT = 10
# Sampling settings for finding frequent pre-tokens. They affect performance, never results.
SAMPLE_DOCUMENTS = 4000
SAMPLE_TASKS = 4
CANDIDATES_PER_TASK = 40_000


class PreTokenTable:
    """A direct-mapped hash table from pre-token hash to token count and, optionally, token ids."""

    def __init__(self, slots: int, id_type: np.dtype | None):
        self.keys = np.zeros(slots, np.uint64)
        self.lengths = np.zeros(slots, np.uint8)
        self.ids = None if id_type is None else np.zeros((slots, IDS_PER_SLOT), id_type)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.keys) - 1)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Return a hit mask for the keys, plus the token counts and flattened ids of the hits."""
        slots = self._slots(keys)
        is_hit = self.keys[slots] == keys
        slots = slots[is_hit]
        lengths = self.lengths[slots].astype(np.int64)
        ids = (
            None
            if self.ids is None
            else self.ids.take(concat_ranges(slots * IDS_PER_SLOT, lengths))
        )
        return is_hit, lengths, ids

    def put(self, keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Insert entries, overwriting their slots. If new entries collide, keep the first."""
        eligible = np.flatnonzero(
            lengths <= (255 if self.ids is None else IDS_PER_SLOT)
        )
        slots, first_indices = np.unique(self._slots(keys[eligible]), return_index=True)
        selected = eligible[first_indices]
        self.keys[slots], self.lengths[slots] = keys[selected], lengths[selected]
        if self.ids is not None:
            selected_ids = ids[
                concat_ranges(lengths_to_offsets(lengths)[selected], lengths[selected])
            ]
            self.ids.put(
                concat_ranges(slots * IDS_PER_SLOT, lengths[selected]), selected_ids
            )


@lru_cache(maxsize=1)
def _worker_cache(
    tokenizer: SerializedTokenizer, id_type: np.dtype | None
) -> PreTokenTable:
    """Return the process-local cache for a tokenizer, reused across tasks."""
    # A task has one core, but by default the tokenizer starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PreTokenTable(CACHE_SLOTS, id_type)


def _pre_token_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return pre-token offsets: the text boundaries and each space that follows non-whitespace.

    Non-ASCII whitespace only uses the UTF-8 lead bytes C2 and E1 to E3.
    """
    spaces = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    may_follow_whitespace = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) <= 2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_whitespace]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _decode_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    content = data.tobytes()
    return [
        content[start:end].decode()
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _pre_tokenize(texts: pa.Array) -> list[str]:
    data, text_offsets = flatten_texts(texts)
    byte_offsets = _pre_token_offsets(data, text_offsets)
    return _decode_spans(data, byte_offsets[:-1], byte_offsets[1:])


@dataclass(frozen=True)
class TwoTierEncoder:
    """An encoder that checks the frequent pre-token table and worker cache before tokenizing."""

    tokenizer: SerializedTokenizer
    frequent: PreTokenTable

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the token count per text and, if the tables store ids, the flattened token ids."""
        id_type = None if self.frequent.ids is None else self.frequent.ids.dtype
        cache = _worker_cache(self.tokenizer, id_type)
        data, text_offsets = flatten_texts(texts)
        byte_offsets = _pre_token_offsets(data, text_offsets)
        keys = hash_spans(data, byte_offsets[:-1], byte_offsets[1:])
        text_key_offsets = np.searchsorted(byte_offsets, text_offsets)
        leading = text_key_offsets[text_key_offsets < len(keys)]
        # A space at the start of a text may be encoded differently, so use a separate key.
        leading_with_space = leading[data[byte_offsets[leading]] == 0x20]
        keys[leading_with_space] = ~keys[leading_with_space]

        lengths = np.zeros(len(keys), np.int64)
        misses, resolved = np.arange(len(keys)), []
        for table in (self.frequent, cache):
            is_hit, hit_lengths, hit_ids = table.get(keys[misses])
            hits, misses = misses[is_hit], misses[~is_hit]
            lengths[hits] = hit_lengths
            resolved.append((hits, hit_ids))

        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_indices = misses[first_indices]
        new_texts = _decode_spans(
            data, byte_offsets[new_indices], byte_offsets[new_indices + 1]
        )
        is_inner = ~np.isin(new_indices, leading)
        new_lengths, new_ids = self.tokenizer.encode(new_texts, is_inner.tolist())
        cache.put(new_keys, new_lengths, new_ids)
        lengths[misses] = new_lengths[inverse]

        token_offsets = lengths_to_offsets(lengths)
        counts = np.diff(token_offsets[text_key_offsets])
        if id_type is None:
            return counts, None
        resolved.append(
            (
                misses,
                new_ids[
                    concat_ranges(
                        lengths_to_offsets(new_lengths)[inverse], lengths[misses]
                    )
                ],
            )
        )
        ids = np.empty(token_offsets[-1], np.uint32)
        for indices, token_ids in resolved:
            ids[concat_ranges(token_offsets[indices], lengths[indices])] = token_ids
        return counts, ids


def _find_frequent_pre_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's most frequent short pre-tokens, counted in bounded memory."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            counts.update(
                text
                for text in _pre_tokenize(batch["text"][row_slice])
                if len(text) <= 32
            )
            if len(counts) > 8 * CANDIDATES_PER_TASK:
                counts = Counter(dict(counts.most_common(CANDIDATES_PER_TASK)))
    if counts:
        pre_tokens, frequencies = zip(*counts.most_common(CANDIDATES_PER_TASK))
        yield pa.record_batch({"text": pre_tokens, "count": frequencies})


def _frequent_pre_tokens(docs: DataFrame) -> pa.Array:
    """Return pre-tokens seen more than once in a document sample, most frequent first."""
    fraction = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    sample_df = docs.select("text").sample(fraction, seed=0).repartition(SAMPLE_TASKS)
    candidates = sample_df.mapInArrow(
        _find_frequent_pre_tokens, "text string, count long"
    ).toArrow()
    totals = candidates.group_by("text").aggregate([("count", "sum")])
    recurring = totals.filter(totals["count_sum"].to_numpy() > 1)
    return recurring.sort_by([("count_sum", "descending")])["text"].combine_chunks()


def build_broadcast_encoder(
    docs: DataFrame, tokenizer_path: str, with_ids: bool
) -> Broadcast[TwoTierEncoder]:
    """Broadcast a fixed-size encoder tuned to `docs`, from a file `read_tokenizer` supports."""
    ship_library(docs.sparkSession)
    tokenizer = read_tokenizer(tokenizer_path)
    table = PreTokenTable(FREQUENT_SLOTS, tokenizer.id_type() if with_ids else None)
    pre_tokens = _frequent_pre_tokens(docs)
    data, offsets = flatten_texts(pre_tokens)
    keys = hash_spans(data, offsets[:-1], offsets[1:])
    table.put(keys, *tokenizer.encode(pre_tokens.to_pylist()))
    return docs.sparkSession.sparkContext.broadcast(TwoTierEncoder(tokenizer, table))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (whether `n_tokens` exceeds `limit`).

    The count matches tokenizing the whole text without adding special tokens. Null text is
    treated as empty. Rows are counted independently, so ids and duplicates have no effect.
    """
    encoder = build_broadcast_encoder(docs, tokenizer_path, with_ids=False)
    count_udf = sliced_text_udf(
        lambda texts: pa.array(encoder.value.encode(texts)[0]), "long"
    )
    sizes = F.struct(
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        count_udf("text").alias("n_tokens"),
    )
    return with_struct_fields(docs, sizes).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
