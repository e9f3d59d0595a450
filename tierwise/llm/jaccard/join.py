"""Near-duplicate document grouping and deduplication using a Jaccard similarity join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.components import connected_components
from tierwise.llm.frames import columns_except, materialize
from tierwise.llm.jaccard.answers import compare_families
from tierwise.llm.jaccard.families import (
    assign_families,
    matches_base,
    is_clique_member,
    propose_bases,
)
from tierwise.llm.jaccard.index import candidate_family_pairs, build_prefix_index
from tierwise.llm.jaccard.sets import Similarity, summarise_shingle_sets
from tierwise.operators.ranking import first_per_key, top_n_per_key
from tierwise.runtime.workspace import ScratchSpace

# Composite key that distinguishes rows with the same id but different text.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def _distinct_sets(documents: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, using the smallest `doc_id` as `set_id` and counting `copies`."""
    by_fingerprint = documents.filter(F.col("size") > 0).groupBy("key", "check")
    return by_fingerprint.agg(
        F.min("doc_id").alias("set_id"),
        F.min_by("text_hash", "doc_id").alias("text_hash"),
        F.any_value("bands").alias("bands"),
        F.count("*").alias("copies"),
    )


def _base_texts(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the base `text` of each `family` that appears in a candidate pair."""
    family_ids = pairs.select(
        F.explode(F.array("left", "right")).alias("set_id")
    ).distinct()
    bases = sets.join(family_ids, "set_id", "left_semi").withColumnRenamed(
        "set_id", "doc_id"
    )
    base_texts = texts.join(bases, DOCUMENT_KEY_COLUMNS, "left_semi").dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )
    return base_texts.select(F.col("doc_id").alias("family"), "text")


def _clique_links(clique_members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return link counts within each family's clique, whose members are known to match."""
    totals = clique_members.groupBy("family").agg(
        F.sum("copies").alias("total"), F.count("*").alias("n")
    )
    with_totals = clique_members.join(
        materialize(totals.filter(F.col("n") > 1), scratch), "family"
    )
    return with_totals.select("set_id", "family", F.col("total") - F.col("copies"))


def _link_sets(
    sets: DataFrame,
    summaries: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    count_links: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges (`set_id`, `root`) connecting all matching sets, with link counts in `n_links`.

    Members that match their base are connected through it. With `count_links`, members must meet
    the stricter clique condition to skip pairwise comparison with each other.
    """
    is_close = is_clique_member(similarity) if count_links else matches_base(similarity)
    assignments = materialize(
        assign_families(propose_bases(sets, scratch), texts, similarity), scratch
    )
    members = sets.join(assignments, "set_id", "left").withColumns(
        {
            "family": F.coalesce("family", "set_id"),
            "difference": F.coalesce("difference", F.array()),
            "is_close": F.coalesce(is_close, F.lit(True)),
        }
    )
    family_lookup = members.withColumnRenamed("set_id", "doc_id").select(
        *DOCUMENT_KEY_COLUMNS, "family"
    )
    prefix_index = build_prefix_index(summaries, family_lookup, similarity, scratch)
    self_pairs = assignments.select("family").distinct().select("family", "family")
    pairs = materialize(
        candidate_family_pairs(prefix_index, similarity).union(self_pairs), scratch
    )
    base_texts = materialize(_base_texts(pairs, sets, texts), scratch)
    edges = compare_families(pairs, members, base_texts, similarity, scratch)
    edges = edges.union(
        assignments.filter(is_close).select("set_id", "family", F.lit(0))
    )
    if count_links:
        edges = edges.union(_clique_links(members.filter("is_close"), scratch))
    return materialize(edges, scratch)


def jaccard_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = True
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each document's `n_shingles` and `component_id`, the smallest id in its component.
    There are no false negatives, and every link is verified on the full sets of 64-bit shingle
    hashes. `n_links` counts the other documents that a document matches directly. Highly similar
    documents are counted as a clique. Less similar ones must be compared with the rest of their
    group, in tiles distributed across tasks. Disabling `count_links` omits the column and skips
    most of that work.

    Texts that are null or have no words match nothing. Rows with a null id are dropped. Rows with
    the same id are treated as one document, represented by the text with the lowest hash.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    ).dropna(subset="doc_id")
    with ScratchSpace(spark) as scratch:
        summaries = materialize(summarise_shingle_sets(texts, similarity), scratch)
        documents = first_per_key(summaries.drop("prefix"), ["doc_id"], ["text_hash"])
        sets = materialize(_distinct_sets(documents), scratch)
        edges = _link_sets(sets, summaries, texts, similarity, count_links, scratch)
        components = connected_components(edges.select("set_id", "root"), scratch)

        set_groups = sets.join(components.toDF("set_id", "root"), "set_id", "left")
        columns = [
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "set_id", "doc_id").alias("component_id"),
        ]
        if count_links:
            link_counts = edges.groupBy("set_id").agg(
                F.sum("n_links").alias("to_others")
            )
            set_groups = set_groups.join(link_counts, "set_id", "left")
            n_links = F.zeroifnull("to_others") + F.zeroifnull(F.col("copies") - 1)
            columns.append(n_links.alias("n_links"))
        doc_groups = documents.join(set_groups, ["key", "check"], "left").select(
            "doc_id", *columns
        )
        return materialize(doc_groups, ScratchSpace(spark))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest id. Rows with a null id are all kept."""
    groups = jaccard_groups(docs, similarity, count_links=False)
    representatives = groups.filter(F.col("doc_id") == F.col("component_id"))
    rows = docs.select("doc_id", F.struct(*columns_except(docs)).alias("row"))
    representative_rows = rows.join(representatives, "doc_id", "left_semi")
    deduplicated = top_n_per_key(
        representative_rows, ["doc_id"], [F.xxhash64("row.text")], 1, "rank"
    )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))
