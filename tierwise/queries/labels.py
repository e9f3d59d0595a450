"""Label normalization, label statistics and train/test split queries on `interactions`."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import label_quality, labels, split
from tierwise.plans.corpus import TICKET_COLUMNS, write_summary
from tierwise.queries import inputs
from tierwise.runtime.workspace import new_output_path
from tierwise.sources.tables import read_table


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that have a root label, with labels trimmed and null labels and text filled."""
    return inputs.tickets(spark, data_dir).select(*TICKET_COLUMNS)


def dropped_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows dropped from training for a missing root label, per export file and overall."""
    return labels.count_dropped_rows(read_table(spark, data_dir, "interactions"))


def data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows, product areas and empty texts, and also save the summary as JSON."""
    return write_summary(
        inputs.tickets(spark, data_dir), new_output_path(spark, "summary")
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for all root labels and the ten most frequent labels of each lower level."""
    return labels.compute_label_distribution(inputs.tickets(spark, data_dir))


def label_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, ticket count and share of parent for each observed label path."""
    return labels.count_label_paths(inputs.tickets(spark, data_dir))


def misspelt_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare labels that are one typo away from a common label, and suggest that label."""
    return label_quality.find_misspelt_labels(inputs.tickets(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and balanced class weight of each class at each level."""
    return labels.compute_class_weights(inputs.tickets(spark, data_dir))


def level_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each level's training set and flag those with too few rows or classes."""
    return labels.summarize_training_sets(inputs.tickets(spark, data_dir))


def split_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stratum's exact train and test row counts for the 80/20 split."""
    return split.compute_split_quotas(inputs.tickets(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable row's stratum and train/test assignment in the 80/20 split."""
    assignments = split.stratified_split(inputs.tickets(spark, data_dir))
    return assignments.select("row_id", "stratum", "side")
