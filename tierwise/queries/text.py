"""Queries that clean, deduplicate and combine email and message text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions import cleaning, quoting
from tierwise.operators import corpus, label_quality
from tierwise.operators.dedup import dedup_passages
from tierwise.plans.corpus import write_corpus
from tierwise.queries import inputs
from tierwise.runtime.sizing import repartition_if_small
from tierwise.runtime.workspace import new_output_path
from tierwise.sources.tables import read_table


def _mails(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "interactions"), "row_id")


def clean_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip greetings, dates, PII masks, pleasantries, digits and punctuation from email bodies."""
    cleaned = cleaning.clean_content("interaction_content")
    return _mails(spark, data_dir).select("row_id", cleaned.alias("clean_content"))


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each subject and strip reply prefixes and brackets."""
    cleaned = cleaning.clean_summary("ticket_summary")
    return _mails(spark, data_dir).select("row_id", cleaned.alias("clean_summary"))


def split_quoted_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each email into its own text and the earlier emails it quotes."""
    fragments = F.posexplode(quoting.split_quotes(F.col("interaction_content")))
    return _mails(spark, data_dir).select(
        "row_id", fragments.alias("fragment_no", "fragment")
    )


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the standard help desk footers from each email body and count those removed."""
    return _mails(spark, data_dir).select(
        "row_id",
        quoting.strip_footers("interaction_content").alias("stripped_content"),
        quoting.count_footers("interaction_content").alias("n_removed"),
    )


def dedup_ticket_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate email passages within each ticket, keeping first occurrences."""
    deduped = dedup_passages(read_table(spark, data_dir, "interactions"))
    return deduped.select("row_id", "ticket_id", "deduped_content", "n_kept")


def build_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled, deduplicated and cleaned training corpus to a table and return it."""
    return write_corpus(
        read_table(spark, data_dir, "interactions"), new_output_path(spark, "corpus")
    )


def prepare_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each new message's text for scoring and flag blank messages."""
    prepared = corpus.prepare_messages(
        repartition_if_small(read_table(spark, data_dir, "new_messages"))
    )
    return prepared.select(
        "message_id", "text_combined", corpus.is_blank_message().alias("is_blank")
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and serving preprocessing of the same emails, per root class."""
    return corpus.compute_train_serve_skew(inputs.tickets(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training texts with conflicting labels, and each label's share of their rows."""
    return label_quality.find_label_conflicts(inputs.corpus(spark, data_dir))
