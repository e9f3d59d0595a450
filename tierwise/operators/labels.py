"""Label normalization for raw tickets, and label distribution reports.

All window functions here run over aggregated label counts, never over the ticket rows.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import LEVELS, MISSING, ROOT_LEVEL, TEXT_COLUMNS
from tierwise.functions.labels import (
    has_root_label,
    explode_levels,
    normalize_label,
    trim_label,
)
from tierwise.functions.strings import null_to_empty
from tierwise.runtime.sizing import collect_bounded

UNKNOWN_AREA = "nan"

# A model stores parameters for every class and feature, which limits the trainable class count.
MAX_CLASSES = 50_000


def normalize_labels(raw_tickets: DataFrame) -> DataFrame:
    """Drop rows without a root label, trim labels, and fill nulls in label and text columns."""
    return raw_tickets.filter(has_root_label()).withColumns(
        {
            **{column: null_to_empty(column) for column in TEXT_COLUMNS},
            "y1": F.coalesce(trim_label("y1"), F.lit(UNKNOWN_AREA)),
            **{level: normalize_label(level) for level in LEVELS},
        }
    )


def count_dropped_rows(raw_tickets: DataFrame) -> DataFrame:
    """Count the rows that `normalize_labels` drops and keeps, per source file and overall."""
    file_counts = raw_tickets.groupBy("source_file").agg(
        F.count("*").alias("n_rows"), F.count_if(~has_root_label()).alias("n_dropped")
    )
    total_counts = file_counts.agg(
        F.lit("").alias("source_file"),
        *(
            F.zeroifnull(F.sum(column)).alias(column)
            for column in ("n_rows", "n_dropped")
        ),
    )
    counts = file_counts.select(F.lit("file").alias("scope"), "*").unionByName(
        total_counts.withColumn("scope", F.lit("all"))
    )
    return counts.withColumns(
        {
            "n_kept": F.col("n_rows") - F.col("n_dropped"),
            "dropped_pct": F.zeroifnull(
                F.try_divide(100 * F.col("n_dropped"), "n_rows")
            ),
        }
    )


def summarize_tickets(tickets: DataFrame) -> DataFrame:
    """Return a single row with counts of normalized rows, product areas and empty texts."""
    area_counts = tickets.groupBy("y1").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("ticket_summary") == "").alias("no_summary"),
        F.count_if(F.col("interaction_content") == "").alias("no_content"),
    )
    return area_counts.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.count("*").alias("n_y1_classes"),
        F.zeroifnull(F.sum("no_summary")).alias("missing_text_summary"),
        F.zeroifnull(F.sum("no_content")).alias("missing_text_content"),
    )


def count_labels(tickets: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Count rows per level and label in a single scan, including the missing-label token."""
    return (
        tickets.select(explode_levels(lambda level: {"label": F.col(level)}, levels))
        .groupBy("level", "label")
        .agg(F.count("*").alias("n_rows"))
    )


def count_rows_per_class(
    tickets: DataFrame, levels: Sequence[str] = LEVELS, missing_label: str = MISSING
) -> DataFrame:
    """Count rows per level and label, excluding missing labels."""
    return count_labels(tickets, levels).filter(F.col("label") != missing_label)


def class_sizes(
    df: DataFrame, levels: Sequence[str] = LEVELS, missing_label: str = MISSING
) -> dict[str, dict[str, int]]:
    """Collect the row count of each non-missing label per level, in code point order."""
    sizes: dict[str, dict[str, int]] = {level: {} for level in levels}
    counts = collect_bounded(
        count_rows_per_class(df, levels, missing_label), MAX_CLASSES, "classes"
    )
    for level, label, n_rows in sorted(counts):
        sizes[level][label] = n_rows
    return sizes


def compute_label_distribution(tickets: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank labels by frequency, keeping all root labels and the `top_n` of each lower level."""
    rank_window = Window.partitionBy("level").orderBy(F.desc("n_rows"), "label")
    return (
        count_labels(tickets)
        .withColumn("label_rank", F.row_number().over(rank_window))
        .filter((F.col("level") == ROOT_LEVEL) | (F.col("label_rank") <= top_n))
    )


def count_label_paths(tickets: DataFrame) -> DataFrame:
    """Return the row count, ticket count and share of parent for each observed hierarchy node."""
    prefixes = [LEVELS[:depth] for depth in range(1, len(LEVELS) + 1)]
    depth = len(LEVELS) - F.bit_count(F.grouping_id())
    nodes = (
        tickets.select("ticket_id", *LEVELS)
        .groupingSets(prefixes, *LEVELS)
        .agg(
            depth.alias("depth"),
            F.count("*").alias("n_rows"),
            F.count_distinct("ticket_id").alias("n_tickets"),
        )
    )
    parent_path = (
        F.when(F.col("depth") > i, F.col(level)) for i, level in enumerate(LEVELS, 1)
    )
    n_parent_rows = F.sum("n_rows").over(Window.partitionBy(*parent_path))
    return nodes.select(
        "depth",
        *(null_to_empty(level).alias(level) for level in LEVELS),
        "n_rows",
        "n_tickets",
        (F.col("n_rows") / n_parent_rows).alias("share_of_parent"),
    )


def compute_class_weights(
    tickets: DataFrame, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Compute the index and balanced (inverse-frequency) weight of each class per level."""
    level_window = Window.partitionBy("level")
    weight = F.sum("n_rows").over(level_window) / (
        F.count("*").over(level_window) * F.col("n_rows")
    )
    return count_rows_per_class(tickets, levels).select(
        "level",
        "label",
        (F.row_number().over(level_window.orderBy("label")) - 1).alias("class_index"),
        "n_rows",
        weight.alias("weight"),
    )


def summarize_training_sets(tickets: DataFrame) -> DataFrame:
    """Count the rows, classes and parent features in each level's training set."""
    path_counts = tickets.groupBy(*LEVELS).count()
    is_missing = {level: F.col(level) == MISSING for level in LEVELS}
    n_classes = {
        level: F.count_distinct(F.when(~is_missing[level], F.col(level)))
        for level in LEVELS
    }

    def count_rows_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def summarize_level(depth: int, level: str) -> Column:
        parent_levels = LEVELS[:depth]
        has_missing_parent = reduce(
            or_, (is_missing[parent] for parent in parent_levels), F.lit(False)
        )
        n_parent_features = reduce(
            add, (n_classes[parent] for parent in parent_levels), F.lit(0)
        )
        return F.struct(
            F.lit(level).alias("level"),
            count_rows_if(~is_missing[level]).alias("n_rows"),
            count_rows_if(is_missing[level]).alias("n_skipped"),
            n_classes[level].alias("n_classes"),
            count_rows_if(~is_missing[level] & has_missing_parent).alias(
                "n_missing_parent"
            ),
            n_parent_features.cast("long").alias("n_parent_features"),
            (n_classes[level] < 2).alias("degenerate"),
        )

    summaries = F.array(
        *(summarize_level(depth, level) for depth, level in enumerate(LEVELS))
    )
    return path_counts.agg(summaries.alias("levels")).select(F.inline("levels"))
