"""Families: clusters of sets, each delta-encoded against a highly similar base set.

A family is identified by its base set's id. It has one entry per posting list in the index,
regardless of how many near-duplicates it contains. The choice of bases does not affect the
resulting links, so bases can safely be selected with MinHash.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.arrays import lengths_to_offsets, list_array
from tierwise.llm.frames import map_texts, materialize
from tierwise.llm.jaccard.sets import Similarity, shingle_sets_per_text
from tierwise.runtime.workspace import ScratchSpace

MEMBER_SCHEMA = "set_id long, family long, difference array<long>, n_common long, n_lost long, n_added long"


def propose_bases(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each set (`own`) with a candidate `base` that has a smaller id, if one exists.

    The base is the set that most often has the smallest id in the LSH buckets of `own`. Both
    columns are structs of document id and text hash.
    """
    doc_key = F.struct(F.col("set_id").alias("doc_id"), "text_hash").alias("own")
    banded = sets.select(doc_key, F.explode("bands").alias("band"))
    band_representatives = banded.groupBy("band").agg(
        F.min("own.doc_id").alias("doc_id"),
        F.min_by("own.text_hash", "own.doc_id").alias("text_hash"),
        F.count("*").alias("n_sets"),
    )
    candidates = (
        banded.join(
            materialize(band_representatives.filter(F.col("n_sets") > 1), scratch),
            "band",
        )
        .filter(F.col("doc_id") < F.col("own.doc_id"))
        .groupBy("own")
        .agg(F.collect_list(F.struct("doc_id", "text_hash")).alias("votes"))
    )

    def to_sort_key(base: Column) -> Column:
        return F.struct(
            F.size(F.array_remove("votes", base)).alias("dissent"), base.alias("base")
        )

    most_frequent_base = F.array_min(F.transform("votes", to_sort_key))["base"]
    return candidates.select("own", most_frequent_base.alias("base"))


def matches_base(similarity: Similarity) -> Column:
    """Return a predicate for members whose similarity to their base meets the threshold."""
    numerator, denominator = similarity.ratio
    common = F.col("n_common")
    return (
        common * denominator
        >= (common + F.col("n_lost") + F.col("n_added")) * numerator
    )


def is_clique_member(similarity: Similarity) -> Column:
    """Return a predicate for members that would match their base even with twice the difference.

    The intersection of two members contains at least the base shingles that neither has lost, and
    their union contains at most the base plus the additions of both. Any two members that satisfy
    this predicate therefore match each other.
    """
    numerator, denominator = similarity.ratio
    common, lost = F.col("n_common"), F.col("n_lost")
    return (common - lost) * denominator >= (
        common + lost + 2 * F.col("n_added")
    ) * numerator


def assign_families(
    proposals: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign sets to their proposed base if the overlap is at least as large as the difference.

    Each row has the `set_id`, its `family`, the symmetric `difference` of the two sets, and the
    number of shingles in both (`n_common`), only in the base (`n_lost`) and only in the member
    (`n_added`).
    """
    text_lookups = proposals.select(
        F.col("own.doc_id").alias("set_id"),
        F.col("base.doc_id").alias("family"),
        F.inline(F.array("own", "base")),
    )
    is_member = F.col("doc_id") == F.col("set_id")
    text_pairs = (
        text_lookups.join(texts, ["doc_id", "text_hash"])
        .groupBy("set_id", "family")
        .agg(
            F.max(F.when(is_member, F.col("text"))).alias("text"),
            F.max(F.when(~is_member, F.col("text"))).alias("base_text"),
        )
    )

    def compute_differences(batch: pa.RecordBatch) -> dict:
        shingles = [
            shingle_sets_per_text(batch[name], similarity.width)
            for name in ("text", "base_text")
        ]
        differences = [
            np.setxor1d(member, base, assume_unique=True)
            for member, base in zip(*shingles)
        ]
        sizes = [list(map(len, sets)) for sets in (*shingles, differences)]
        member_size, base_size, n_different = np.array(sizes)
        n_common = (member_size + base_size - n_different) // 2
        flat_differences = np.concatenate(differences).view(np.int64)
        return {
            "set_id": batch["set_id"],
            "family": batch["family"],
            "difference": list_array(flat_differences, lengths_to_offsets(n_different)),
            "n_common": n_common,
            "n_lost": base_size - n_common,
            "n_added": member_size - n_common,
        }

    members = map_texts(text_pairs, compute_differences, MEMBER_SCHEMA)
    return members.filter(F.col("n_common") >= F.col("n_lost") + F.col("n_added"))
