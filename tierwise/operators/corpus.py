"""Text preprocessing for classifier training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import LEVELS, ROOT_LEVEL, DeskConfig
from tierwise.functions.cleaning import clean_content, clean_summary, combine_texts
from tierwise.functions.strings import is_blank
from tierwise.functions.terms import word_count
from tierwise.operators.cleaning_batches import CLEANED_BODY, with_cleaned_body
from tierwise.operators.dedup import dedup_passages
from tierwise.runtime.sizing import repartition_if_small


def with_training_text(
    deduped: DataFrame, desk: DeskConfig = DeskConfig(), in_batches: bool = False
) -> DataFrame:
    """Add `cleaned_summary` and `text_combined` to emails that already have `deduped_content`."""
    if in_batches:
        cleaned = with_cleaned_body(deduped, "deduped_content", desk)
    else:
        cleaned = deduped.withColumn(
            CLEANED_BODY, clean_content("deduped_content", desk)
        )
    return (
        cleaned.withColumn("cleaned_summary", clean_summary("ticket_summary"))
        .withColumn("text_combined", combine_texts("cleaned_summary", CLEANED_BODY))
        .drop(CLEANED_BODY)
    )


def build_corpus(
    tickets: DataFrame, desk: DeskConfig = DeskConfig(), in_batches: bool = False
) -> DataFrame:
    """Deduplicate, clean and combine the text of normalized tickets into a labelled corpus.

    Cleaning with `in_batches` requires Python workers, but is faster on large tables.
    """
    return with_training_text(dedup_passages(tickets, desk), desk, in_batches).select(
        "row_id",
        "ticket_id",
        F.col("cleaned_summary").alias("ticket_summary"),
        "text_combined",
        "y1",
        *LEVELS,
    )


def prepare_messages(
    messages: DataFrame, desk: DeskConfig = DeskConfig(), in_batches: bool = False
) -> DataFrame:
    """Add the `text_combined` column used for scoring.

    Messages are scored independently, so quotes and footers are retained, unlike in training.
    """
    summary = clean_summary("ticket_summary")
    if in_batches:
        cleaned = with_cleaned_body(messages, "interaction_content", desk)
        text = combine_texts(summary, CLEANED_BODY)
        return cleaned.withColumn("text_combined", text).drop(CLEANED_BODY)
    text = combine_texts(summary, clean_content("interaction_content", desk))
    return messages.withColumn("text_combined", text)


def is_blank_message() -> Column:
    """Return whether a raw message's subject and body are both blank."""
    return is_blank("ticket_summary") & is_blank("interaction_content")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by `message_id` and repartition small inputs for text processing."""
    return repartition_if_small(messages.dropDuplicates(["message_id"]))


def compute_train_serve_skew(
    tickets: DataFrame, desk: DeskConfig = DeskConfig()
) -> DataFrame:
    """Compare the training and serving text of the same emails, per root class."""
    training_text = F.col("text_combined")
    is_unchanged = F.col("deduped_content") == F.col("interaction_content")
    serving_text = F.when(is_unchanged, training_text).otherwise(
        combine_texts("cleaned_summary", clean_content("interaction_content", desk))
    )
    is_different = training_text != F.col("serving_text")
    return (
        with_training_text(dedup_passages(tickets, desk), desk)
        .withColumn("serving_text", serving_text)
        .groupBy(ROOT_LEVEL)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_different).alias("n_different"),
            (F.count_if(is_different) / F.count("*")).alias("different_share"),
            F.sum(word_count(training_text)).alias("training_words"),
            F.sum(word_count(F.col("serving_text"))).alias("serving_words"),
        )
    )
