"""Inverted prefix index, with posting lists split into blocks for positional filtering.

The overlap of two sets cannot exceed the number of shingles either has left from their first
shared shingle onward. An entry's position therefore determines its `reach`: the size of the largest
set it can still match. With the lookahead included, the first few shared shingles of a matching
pair all pass the reach filter on both sides. Family pairs with fewer collisions can be pruned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.frames import hash_bucket, materialize
from tierwise.llm.jaccard.sets import LOOKAHEAD_PARTS, Similarity
from tierwise.runtime.workspace import ScratchSpace

# Within a block, `size` and `reach` values differ by less than these factors.
SIZE_STEP = 1.25
REACH_STEP = 1.1
# Approximate maximum entries per block. Longer posting lists are split by hash.
BLOCK_ENTRIES = 256


def build_prefix_index(
    prefixes: DataFrame,
    family_lookup: DataFrame,
    similarity: Similarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build an index with one entry per shingle, family and size class.

    Each entry has the minimum `size` and maximum `reach` of the sets it represents, and the
    `list_length` of its posting list. Lists with fewer than two entries are dropped.
    """
    shingle_counts = (
        prefixes.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count()
    )
    shared_shingles = materialize(
        shingle_counts.filter(F.col("count") > 1).select("shingle"), scratch
    )

    numerator, denominator = similarity.ratio
    lookahead = F.expr(f"size * {numerator} div {denominator * LOOKAHEAD_PARTS}")
    entries = (
        prefixes.join(family_lookup, ["doc_id", "text_hash"])
        .select("family", "size", F.posexplode("prefix").alias("position", "shingle"))
        .join(shared_shingles, "shingle", "left_semi")
        .withColumn(
            "rest", F.col("size") - F.greatest(F.col("position") - lookahead, F.lit(0))
        )
        .withColumn(
            "reach", F.expr(f"rest * {numerator + denominator} div {numerator} - size")
        )
        .withColumn("size_class", F.floor(F.log(SIZE_STEP, "size")))
        # A struct key decouples the aggregation from the join's partitioning. Spark can then split
        # skewed shingles in the join and pre-aggregate a family's postings before the next shuffle.
        .groupBy(F.struct("shingle", "family", "size_class").alias("entry"))
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        .select("entry.*", "size", "reach")
    )
    entries = materialize(entries, scratch)
    list_lengths = entries.groupBy("shingle").agg(F.count("*").alias("list_length"))
    multi_entry_lists = materialize(
        list_lengths.filter(F.col("list_length") > 1), scratch
    )
    return materialize(entries.join(multi_entry_lists, "shingle"), scratch)


def candidate_family_pairs(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct family pairs (`left` < `right`) that may contain matching sets.

    Larger sets probe for smaller ones, so blocks only contain entries with `reach` >= `size`.
    """
    blocks = (
        entries.filter(F.col("reach") >= F.col("size"))
        .groupBy(
            "shingle",
            F.col("size_class").alias("block_class"),
            F.floor(F.log(REACH_STEP, "reach")).alias("position_class"),
            hash_bucket("family", F.ceil(F.col("list_length") / BLOCK_ENTRIES)).alias(
                "part"
            ),
        )
        .agg(
            F.min("size").alias("block_size"),
            F.max("reach").alias("block_reach"),
            F.collect_list(F.struct("family", "size", "reach")).alias("block"),
        )
    )
    family = F.col("family")
    size = F.col("size")
    reach = F.col("reach")
    probed_blocks = entries.join(blocks, "shingle").filter(
        (F.col("block_class") <= F.col("size_class"))
        & (F.col("block_size") <= reach)
        & (F.col("block_reach") >= size)
    )
    candidates = F.filter(
        "block",
        lambda entry: (entry["family"] != family)
        & (entry["size"] <= reach)
        & (entry["reach"] >= size),
    )
    collision_counts = (
        probed_blocks.select("family", "size", F.explode(candidates).alias("met"))
        .groupBy("family", F.col("met.family").alias("other"))
        .agg(
            F.count("*").alias("n_meetings"),
            F.min(F.least("size", "met.size")).alias("size"),
        )
    )
    numerator, denominator = similarity.ratio
    passes_count_filter = (
        F.col("n_meetings") * (denominator * LOOKAHEAD_PARTS) > size * numerator
    )
    pairs = collision_counts.filter(passes_count_filter).select(
        F.least("family", "other").alias("left"),
        F.greatest("family", "other").alias("right"),
    )
    return pairs.distinct()
