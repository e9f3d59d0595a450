"""Exact and approximate term counts for a corpus."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import ROOT_LEVEL, VocabularySettings
from tierwise.functions.terms import terms, word_count
from tierwise.operators.term_batches import count_all_terms
from tierwise.runtime.workspace import checkpoint

ELIGIBLE = "eligible"

# 2**14 registers keep the standard error of a distinct count below 1%.
DISTINCT_SKETCH_BITS = 14

# Frequent-term sketches are pre-aggregated into this many groups before the single-task merge.
SKETCH_MERGE_GROUPS = 256


def _count_terms(documents: DataFrame, settings: VocabularySettings) -> DataFrame:
    """Compute the document frequency and total count of each term in `text_combined`.

    Each document emits its distinct terms followed by all occurrences. Counting the two parts
    separately gives both frequencies from one aggregation that shuffles only partial counts.
    """
    tokenized = documents.select(
        terms("text_combined", settings).alias("terms")
    ).withColumn("distinct_terms", F.array_distinct("terms"))
    exploded = tokenized.select(
        F.size("distinct_terms").alias("n_distinct"),
        F.concat("distinct_terms", "terms").alias("entries"),
    ).select("n_distinct", F.posexplode("entries").alias("place", "term"))
    return exploded.groupBy("term").agg(
        F.count_if(F.col("place") < F.col("n_distinct")).alias("doc_freq"),
        F.count_if(F.col("place") >= F.col("n_distinct")).alias("total_count"),
    )


def compute_term_statistics(
    documents: DataFrame,
    n_documents: int,
    settings: VocabularySettings = VocabularySettings(),
    in_batches: bool = False,
) -> DataFrame:
    """Compute document frequency, total count and eligibility for each term in `text_combined`.

    Setting `in_batches` requires Python workers but is faster on large tables.
    """
    counts = (count_all_terms if in_batches else _count_terms)(documents, settings)
    max_doc_freq = math.floor(n_documents * Fraction(str(settings.max_doc_share)))
    status = (
        F.when(F.col("doc_freq") < settings.min_doc_freq, "too_rare")
        .when(F.col("doc_freq") > max_doc_freq, "too_common")
        .otherwise(ELIGIBLE)
    )
    return counts.select(
        "term",
        word_count(F.col("term")).alias("n_words"),
        "doc_freq",
        "total_count",
        status.alias("status"),
    )


def profile_corpus(corpus: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickets, texts and terms, per root class and overall.

    A single pass builds HyperLogLog sketches per class, which are merged for the overall row.
    """
    exploded = corpus.select(
        ROOT_LEVEL,
        "ticket_id",
        F.xxhash64("text_combined").alias("text_hash"),
        terms("text_combined").alias("terms"),
    ).select("*", F.posexplode_outer("terms").alias("place", "term"))
    is_first_position = F.zeroifnull("place") == 0
    sketch_inputs = {
        "approx_tickets": F.when(is_first_position, F.col("ticket_id")),
        "approx_texts": F.when(is_first_position, F.col("text_hash")),
        "approx_terms": F.col("term"),
    }
    class_sketches = exploded.groupBy(ROOT_LEVEL).agg(
        F.count_if(is_first_position).alias("n_rows"),
        *(
            F.hll_sketch_agg(value, DISTINCT_SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    class_sketches = checkpoint(class_sketches)
    overall = class_sketches.agg(
        F.lit("").alias(ROOT_LEVEL),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    combined = class_sketches.select(F.lit("class").alias("scope"), "*").unionByName(
        overall.withColumn("scope", F.lit("all"))
    )
    return combined.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    )


def find_frequent_terms(occurrences: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every `term` in at least `min_share` of the rows, and none below half that share.

    A fixed-size frequent-items sketch avoids counting the long tail exactly. Its error is at
    most 3.5 / n_tracked of the rows, which is less than a fifth of `min_share`.
    """
    n_tracked = math.ceil(20 / min_share)
    n_candidates = math.ceil(2 / min_share)
    sketches = (
        occurrences.withColumn(
            "merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {n_tracked})").alias("sketch"),
            F.count("*").alias("n_rows"),
        )
    )
    # Without a grouping key, Spark creates a buffer per empty partition and fails to serialize it.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_tracked})").alias("sketch"),
        F.sum("n_rows").alias("n_rows"),
    )
    candidates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_candidates})"))
    return (
        merged.select("n_rows", candidates.alias("term", "approx_count"))
        .filter(F.col("approx_count") >= 0.75 * min_share * F.col("n_rows"))
        .drop("n_rows")
    )
