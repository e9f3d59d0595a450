"""Exact similarity verification between two families' members, derived from their bases' overlap.

As vectors, a member is its base plus a difference of +1 and -1 entries, and an overlap is an inner
product: (P + a)(Q + b) = PQ + aQ + Pb + ab. Only PQ needs the full sets, and all members share it.
Families are split into blocks, and a task compares one tile (a pair of blocks) at a time. It emits
one row per linked member, never one per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.arrays import lengths_to_offsets, flatten_lists, parent_indices
from tierwise.llm.frames import map_texts, hash_bucket, materialize
from tierwise.llm.jaccard.sets import Similarity, shingle_sets_per_text
from tierwise.runtime.workspace import ScratchSpace

# Approximate block capacity, in members or in total shingles across their differences.
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 2**17
# Differences are multiplied as dense matrices, in chunks of this many shingles.
STRIP_SHINGLES = 1024


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


class MemberBlock:
    """A block of family members with their ids, copy counts and differences from the base."""

    def __init__(
        self,
        base: np.ndarray,
        ids: np.ndarray,
        copies: np.ndarray,
        shingles: np.ndarray,
        member_indices: np.ndarray,
    ):
        self.base = base
        self.ids = ids
        self.copies = copies
        self.shingles = shingles
        self.owner = member_indices
        self.signs = np.where(_isin_sorted(shingles, base), -1.0, 1.0)
        self.sizes = len(base) + np.bincount(member_indices, self.signs, len(ids))

    def gains_on(self, other_base: np.ndarray) -> np.ndarray:
        """Return each member's overlap with `other_base` minus its own base's overlap with it."""
        deltas = self.signs * _isin_sorted(self.shingles, other_base)
        return np.bincount(self.owner, deltas, len(self.ids)).astype(np.float64)

    def signs_at(self, sorted_shingles: np.ndarray) -> np.ndarray:
        """Return the members' differences as a dense matrix with one column per given shingle."""
        mask = _isin_sorted(self.shingles, sorted_shingles)
        col_indices = np.searchsorted(sorted_shingles, self.shingles[mask])
        matrix = np.zeros((len(self.ids), len(sorted_shingles)), np.float32)
        matrix[self.owner[mask], col_indices] = self.signs[mask]
        return matrix


def intersection_sizes(left: MemberBlock, right: MemberBlock) -> np.ndarray:
    """Compute the pairwise intersection sizes between the members of two blocks."""
    base_overlap = np.count_nonzero(_isin_sorted(left.base, right.base))
    overlaps = (
        base_overlap + left.gains_on(right.base)[:, None] + right.gains_on(left.base)
    )
    common_shingles = np.intersect1d(left.shingles, right.shingles)
    for start in range(0, len(common_shingles), STRIP_SHINGLES):
        chunk = common_shingles[start : start + STRIP_SHINGLES]
        overlaps += left.signs_at(chunk) @ right.signs_at(chunk).T
    return overlaps


def _compare_blocks(
    left: MemberBlock, right: MemberBlock, similarity: Similarity
) -> np.ndarray:
    """Return columns of (set id, smallest id reachable within the tile, linked document count)."""
    numerator, denominator = similarity.ratio
    size_sums = left.sizes[:, None] + right.sizes
    is_link = (
        intersection_sizes(left, right) * (numerator + denominator)
        >= size_sums * numerator
    )
    sentinel = np.iinfo(np.int64).max
    left_roots, converged = left.ids, False
    while not converged:
        min_left_roots = np.where(is_link, left_roots[:, None], sentinel).min(axis=0)
        right_roots = np.minimum(right.ids, min_left_roots)
        new_roots = np.minimum(
            left_roots, np.where(is_link, right_roots, sentinel).min(axis=1)
        )
        left_roots, converged = new_roots, np.array_equal(new_roots, left_roots)
    if left.ids[0] == right.ids[0]:
        return np.stack([left.ids, left_roots, is_link @ right.copies - left.copies])
    return np.hstack(
        [
            [left.ids, left_roots, is_link @ right.copies],
            [right.ids, right_roots, left.copies @ is_link],
        ]
    )


def _read_blocks(
    base_texts: pa.Array, member_lists: pa.Array, width: int
) -> Iterator[MemberBlock]:
    ids, copies, differences = member_lists.flatten().flatten()
    ids, copies = ids.to_numpy(), copies.to_numpy()
    shingles, shingle_offsets = flatten_lists(differences)
    offsets = lengths_to_offsets(member_lists.value_lengths().to_numpy())
    for base, start, end in zip(
        shingle_sets_per_text(base_texts, width), offsets, offsets[1:]
    ):
        block_offsets = shingle_offsets[start : end + 1]
        block_shingles = shingles[block_offsets[0] : block_offsets[-1]].view(np.uint64)
        yield MemberBlock(
            base,
            ids[start:end],
            copies[start:end],
            block_shingles,
            parent_indices(block_offsets),
        )


def _count_blocks(members: DataFrame) -> DataFrame:
    """Compute `n_blocks` per family. The first `n_loose` hold the members not marked `is_close`."""
    weight = 1 / BLOCK_MEMBERS + F.size("difference") / BLOCK_SHINGLES

    def count_blocks_where(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)))

    n_loose = count_blocks_where(~F.col("is_close"))
    n_close = count_blocks_where(F.col("is_close"))
    return members.groupBy("family").agg(
        n_loose.alias("n_loose"), (n_loose + n_close).alias("n_blocks")
    )


def _build_blocks(
    members: DataFrame, layout: DataFrame, base_texts: DataFrame
) -> DataFrame:
    n_loose = F.col("n_loose")
    block = F.when(
        F.col("is_close"), n_loose + hash_bucket("set_id", F.col("n_blocks") - n_loose)
    ).otherwise(hash_bucket("set_id", n_loose))
    return (
        members.join(layout, "family")
        .withColumn("block", block)
        .repartition("family", "block")
        .groupBy("family", "block")
        .agg(
            F.collect_list(F.struct("set_id", "copies", "difference")).alias("members")
        )
        .join(base_texts, "family")
        .select("family", "block", "text", "members")
    )


def _block_pairs(pairs: DataFrame, layout: DataFrame) -> DataFrame:
    """Expand family pairs into the unique block pairs to compare."""
    is_self_pair = F.col("left") == F.col("right")
    n_blocks = F.col("n_blocks")
    n_left = F.when(is_self_pair, F.col("n_loose")).otherwise(n_blocks)
    first_right = F.when(is_self_pair, F.col("left_block")).otherwise(0)
    return (
        pairs.join(
            layout.select(F.col("family").alias("left"), "n_loose", "n_blocks"), "left"
        )
        .filter(n_left > 0)
        .select(
            "left",
            "right",
            F.explode(F.sequence(F.lit(0), n_left - 1)).alias("left_block"),
        )
        .join(layout.select(F.col("family").alias("right"), "n_blocks"), "right")
        .withColumn("right_block", F.explode(F.sequence(first_right, n_blocks - 1)))
    )


def compare_families(
    pairs: DataFrame,
    members: DataFrame,
    base_texts: DataFrame,
    similarity: Similarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return rows of a `set_id`, a `root` it is connected to, and its linked document count.

    `pairs` lists the families to compare, including self-pairs, and `base_texts` holds their
    bases. A set gets one row per tile in which it has a link. Two members of the same family that
    are both marked `is_close` are not compared, because their link is inferred from the base.
    """
    layout = materialize(
        _count_blocks(members).join(base_texts, "family", "left_semi"), scratch
    )
    blocks = materialize(_build_blocks(members, layout, base_texts), scratch)
    tiles = (
        _block_pairs(pairs, layout)
        .join(
            blocks.toDF("left", "left_block", "text", "members"), ["left", "left_block"]
        )
        .join(
            blocks.toDF("right", "right_block", "other_text", "others"),
            ["right", "right_block"],
        )
        .select("text", "members", "other_text", "others")
    )

    def compare_tiles(batch: pa.RecordBatch) -> dict:
        left_blocks = _read_blocks(batch["text"], batch["members"], similarity.width)
        right_blocks = _read_blocks(
            batch["other_text"], batch["others"], similarity.width
        )
        results = np.hstack(
            [
                _compare_blocks(*tile, similarity)
                for tile in zip(left_blocks, right_blocks)
            ]
        )
        set_id, root, n_links = results[:, results[2] > 0]
        return {"set_id": set_id, "root": root, "n_links": n_links}

    return map_texts(tiles, compare_tiles, "set_id long, root long, n_links long")
