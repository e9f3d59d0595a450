"""Pack documents into training sequences using best-fit decreasing, with optimality checks.

Pieces are hash-partitioned to a fixed target size, and each partition is packed independently.
A partition is final if it meets the lower bound computed from dual feasible functions. In
partitions with an optimality gap, underfilled sequences are reshuffled and repacked together
with those from other partitions.
"""

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.errors import InvalidInputError
from tierwise.llm.arrays import lengths_to_offsets, concat_ranges
from tierwise.llm.frames import columns_except, map_texts, hash_bucket, materialize
from tierwise.llm.tokens import build_broadcast_encoder
from tierwise.runtime.shipping import ship_library
from tierwise.runtime.workspace import ScratchSpace

# Maximum number of steps to try for the staircase lower bounds.
MAX_STEPS = 32

PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition_gap")
PLACEMENT_SCHEMA = (
    "key long, length long, sequence_id long, offset long, filled long, partition long, "
    "partition_gap long"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Only documents that exceed the capacity are split. Each piece has a `doc_id`, a zero-based
    `piece` index, its `start` and `length` within the document's tokens, and its `ids` encoded as
    little-endian uint32. Null text is treated as empty. Rows are processed independently, even if
    their ids are null or duplicated.
    """
    encoder = build_broadcast_encoder(docs, tokenizer_path, with_ids=True)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        token_counts, ids = encoder.value.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4", copy=False)
        n_pieces = token_counts // capacity + 1
        row_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        lengths = np.minimum(token_counts[row_idx] + 1 - piece_idx * capacity, capacity)
        byte_offsets = (ids.itemsize * lengths_to_offsets(lengths)).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_texts(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the fullest bin that fits."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r of `free_space_mask` is set while some bin has exactly r tokens free.
    free_space_mask, n_bins, assignments = 0, 0, []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            assignments.append(bins_by_free_space[free_space].pop())
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            assignments.append(n_bins)
            n_bins += 1
        bins_by_free_space[free_space - length].append(assignments[-1])
        free_space_mask |= 1 << (free_space - length)
    return np.array(assignments, np.int64)[np.argsort(order)]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function transforms sizes so that items that fit in one bin still fit, which
    makes the transformed total divided by the capacity a lower bound. This returns the tightest
    bound from the two Fekete-Schepers families: threshold functions, which map small items to zero
    and their complements to a full bin, and staircase functions, which round sizes to fractions of
    a bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    items_below = lengths_to_offsets(counts)
    tokens_below = lengths_to_offsets(counts * sizes)
    lower_cutoffs = sizes[: capacity // 2 + 1]
    upper_cutoffs = capacity - lower_cutoffs + 1
    tokens_between = tokens_below[upper_cutoffs] - tokens_below[lower_cutoffs]
    threshold_bounds = (
        len(lengths) - items_below[upper_cutoffs] - (-tokens_between // capacity)
    )

    steps = np.arange(1, MAX_STEPS + 1)
    quotient, remainder = np.divmod(np.outer(steps + 1, sizes), capacity)
    rounded_sizes = np.where(
        remainder == 0, np.outer(steps, sizes), quotient * capacity
    )
    staircase_bounds = -(-(rounded_sizes @ counts) // (steps * capacity))
    return int(max(threshold_bounds.max(), staircase_bounds.max()))


def _repack(
    placements: DataFrame, n_partitions: int, capacity: int, attempt: int
) -> DataFrame:
    """Hash-partition by sequence and repack each partition if that reduces its sequence count."""

    def repack_partition(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("key")
        keys = pieces["key"].to_numpy()
        lengths = pieces["length"].to_numpy()
        _, old_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)
        bins = min(old_bins, best_fit_decreasing(lengths, capacity), key=np.max)
        order = np.lexsort((-lengths, bins))
        keys = keys[order]
        lengths = lengths[order]
        bins = bins[order]
        token_offsets = lengths_to_offsets(lengths)
        bin_start = np.searchsorted(bins, bins)
        bin_end = np.searchsorted(bins, bins, side="right")
        return pa.table(
            {
                "key": keys,
                "length": lengths,
                "sequence_id": keys[bin_start],
                "offset": token_offsets[:-1] - token_offsets[bin_start],
                "filled": token_offsets[bin_end] - token_offsets[bin_start],
                "partition": pieces["partition"],
                "partition_gap": np.full(
                    len(keys), bins[-1] + 1 - bin_count_lower_bound(lengths, capacity)
                ),
            }
        )

    partition = hash_bucket(
        F.struct("sequence_id", F.lit(attempt)), F.lit(n_partitions)
    )
    partitioned = placements.select(
        "key", "length", "sequence_id", partition.alias("partition")
    )
    return partitioned.groupBy("partition").applyInArrow(
        repack_partition, PLACEMENT_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 20_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Pack pieces into sequences by `length`, adding a `sequence_id` and `offset` to each row.

    `partition_gap` is the sequence count minus the lower bound for the partition that last packed
    the row; 0 proves that partition's packing is optimal. An exchange round never increases the
    sequence count. Packing uses only the lengths, and other columns are joined back at the end.

    Duplicate rows are placed independently. Raises `InvalidInputError` if a length is null or not
    between 1 and `capacity`.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    scratch = ScratchSpace(spark)
    row = F.struct(*columns_except(pieces, without=PLACEMENT_COLUMNS)).alias("row")
    keyed = materialize(
        pieces.select(F.monotonically_increasing_id().alias("key"), row), scratch
    )
    length = F.col("row.length").cast("long")
    n_pieces, n_valid = keyed.agg(
        F.count("*"), F.count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise InvalidInputError(f"Every piece needs a length between 1 and {capacity}")

    pending = keyed.select(
        "key", length.alias("length"), F.col("key").alias("sequence_id")
    )
    needs_repack = (F.col("partition_gap") > 0) & (F.col("filled") < capacity)
    finalized = []
    for attempt in range(max_exchanges + 1):
        n_partitions = max(1, math.ceil(n_pieces / partition_pieces))
        packed = materialize(_repack(pending, n_partitions, capacity, attempt), scratch)
        pending = packed.filter(needs_repack)
        n_pieces, n_pending_partitions = pending.agg(
            F.count("*"), F.count_distinct("partition")
        ).first()
        if n_pending_partitions < 2 or attempt == max_exchanges:
            break
        finalized.append(packed.filter(~needs_repack))
    placements = reduce(DataFrame.unionByName, finalized, packed)
    return keyed.join(placements, "key").select("row.*", *PLACEMENT_COLUMNS)


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        placements.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
