"""Corpus queries over the `documents`, `embeddings` and `pages` tables in a data directory."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.strings import null_to_empty, collapse_separators
from tierwise.llm.chat import format_conversations, extract_loss_text, parse_turns
from tierwise.llm.digests import digest_parts, digest_rows
from tierwise.llm.jaccard.join import jaccard_groups
from tierwise.llm.language import fit_languages, identify_languages
from tierwise.llm.mixing import plan_mix
from tierwise.llm.neighbours import nearest_neighbours
from tierwise.llm.packing import tokenize_into_pieces, pack_pieces
from tierwise.llm.quality import assess_quality
from tierwise.llm.substrings import remove_repeated_passages
from tierwise.llm.tokens import count_tokens
from tierwise.llm.warc import WarcArchive, payload_digest
from tierwise.llm.words import WHITESPACE_PATTERN
from tierwise.runtime.sizing import broadcast_if_small
from tierwise.runtime.workspace import ScratchSpace, materialize
from tierwise.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
TURNS_PER_EXAMPLE = 512


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the standard tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and `kept` flag."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "lost_share",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and output digest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(collapse_separators(null_to_empty("text"), WHITESPACE_PATTERN), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, weighting the sorted sources 5, 2, 1, 5, 2, 1, ..."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).report()


def _round_trip_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Format and re-parse each example, returning its turns as lines, its loss text and sizes."""
    examples = format_conversations(turns, turns_per_part=turns_per_part).select(
        "conv_id",
        "part",
        parse_turns("formatted").alias("turns"),
        extract_loss_text("segments").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return examples.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.concat_ws("", lines).alias("turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        "loss",
        "formatted_chars",
    )


def chat_digests(
    turns: DataFrame, turns_per_part: int = TURNS_PER_EXAMPLE
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    Conversations are split into examples spanning `turns_per_part` turn numbers, so long ones are
    spread across tasks. Each output row covers all examples of one conversation. Only
    conversations that may have multiple examples are shuffled again.
    """
    in_first_part = F.col("turn").between(0, turns_per_part - 1)
    overflow_turns = turns.filter(F.isnull("turn") | ~in_first_part)
    long_ids = broadcast_if_small(
        overflow_turns.select(F.col("conv_id").alias("long_id")).distinct()
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_part = _round_trip_conversations(
        turns.join(long_ids, join_condition, "left_anti"), turns_per_part
    )
    multi_part = _round_trip_conversations(
        turns.join(long_ids, join_condition, "left_semi"), turns_per_part
    )
    text_columns = ["turns", "loss"]
    return (
        digest_rows(single_part.drop("part"), text_columns)
        .unionByName(digest_parts(multi_part, "conv_id", "part", text_columns))
        .withColumnsRenamed({name: f"{name}_sha256" for name in text_columns})
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one with an id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0)
    ).neighbours


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and resolve each to its response record."""
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": payload_digest("payload"),
    }
    with ScratchSpace(spark) as scratch:
        archive = WarcArchive(spark, scratch.folder)
        archive.write(read_table(spark, data_dir, "pages"), datetime.now(UTC))
        records = materialize(
            archive.read().withColumns(payload_columns).drop("payload", "url")
        )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit).select(
        "record_id", F.col("page_id").alias("original"), *payload_columns
    )
    pages = records.select(
        "page_id",
        "record_type",
        F.coalesce("refers_to", "record_id").alias("record_id"),
    )
    refers_to = F.when(is_revisit, F.col("original")).alias("refers_to")
    resolved = pages.join(responses.distinct(), "record_id", "left")
    return resolved.select("page_id", *payload_columns, "record_type", refers_to)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path())
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's placement and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.75 on five-word shingles."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
