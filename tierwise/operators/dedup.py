"""Deduplication of quoted passages, keeping the first occurrence within each ticket.

Shuffles are keyed by (ticket, passage) and then by email, never by ticket alone, so a large
catch-all ticket does not cause partition skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import DeskConfig
from tierwise.functions.quoting import extract_passages
from tierwise.functions.strings import null_to_empty
from tierwise.operators.ranking import first_per_key
from tierwise.runtime.sizing import repartition_if_small


def find_first_occurrences(
    emails: DataFrame, desk: DeskConfig = DeskConfig()
) -> DataFrame:
    """Return the `row_id` and position of each passage's first occurrence within its ticket."""
    occurrences = emails.filter(F.isnotnull("ticket_id")).select(
        "ticket_id",
        "row_id",
        F.posexplode(extract_passages(F.col("interaction_content"), desk)).alias(
            "position", "passage"
        ),
    )
    return first_per_key(occurrences, ["ticket_id", "passage"], ["row_id", "position"])


def reassemble_passages(emails: DataFrame, retained_passages: DataFrame) -> DataFrame:
    """Add `deduped_content`, each email's retained passages in order, and their count `n_kept`.

    An email with no new passages falls back to its raw content so that it can still be
    classified. An email without a `ticket_id` gets an empty string.
    """
    sorted_passages = F.sort_array(F.collect_list(F.struct("position", "passage")))[
        "passage"
    ]
    content_per_email = retained_passages.groupBy("row_id").agg(
        F.array_join(sorted_passages, " ").alias("deduped_content"),
        F.count("*").alias("n_kept"),
    )
    content = F.when(
        F.isnotnull("ticket_id"), F.coalesce("deduped_content", "interaction_content")
    )
    return emails.join(content_per_email, "row_id", "left").withColumns(
        {
            "deduped_content": null_to_empty(content),
            "n_kept": F.zeroifnull("n_kept").cast("int"),
        }
    )


def dedup_passages(emails: DataFrame, desk: DeskConfig = DeskConfig()) -> DataFrame:
    """Add each email's content with footers and passages seen earlier in its ticket removed.

    `row_id` must be unique and defines the email order. It can be any sortable type.
    """
    partitioned = repartition_if_small(emails, "row_id")
    return reassemble_passages(partitioned, find_first_occurrences(partitioned, desk))
