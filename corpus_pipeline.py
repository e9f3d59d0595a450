"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve their input columns. See the underlying operators for how nulls,
ties and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.frames import columns_except, quote_identifier, materialize
from tierwise.llm.jaccard.join import drop_near_duplicates
from tierwise.llm.mixing import plan_mix
from tierwise.llm.packing import tokenize_into_pieces, pack_pieces
from tierwise.llm.quality import assess_quality
from tierwise.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    tokenizer_path,
)
from tierwise.llm.substrings import remove_repeated_passages
from tierwise.runtime.workspace import ScratchSpace
from tierwise.sources.tables import read_table


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `text` and `required_cols`, and nest all non-text columns to avoid name collisions."""
    return docs.select(
        "text",
        *required_cols,
        F.struct(*columns_except(docs, without=["text"])).alias("rest"),
    )


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Restore the columns of `docs`, updating `text` and `n_chars` from `text_col`."""
    overrides = {"text": F.col(text_col), "n_chars": F.length(text_col).cast("long")}
    return result_df.select(
        *(
            overrides.get(name, F.col(f"rest.{quote_identifier(name)}")).alias(name)
            for name in docs.columns
        )
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return _restore_columns(
        assess_quality(_pack_passthrough_columns(docs)).filter("kept"),
        docs,
        "clean_text",
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and drop documents that become empty as a result."""
    deduped_df = remove_repeated_passages(_pack_passthrough_columns(docs, "doc_id"))
    all_words_removed = (F.col("n_removed") > 0) & (
        F.col("n_removed") == F.col("n_words")
    )
    return _restore_columns(deduped_df.filter(~all_words_removed), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three rows per document."""
    input_df = _pack_passthrough_columns(docs, "doc_id", "source")
    return _restore_columns(plan_mix(input_df, SOURCE_WEIGHTS).apply(input_df), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into pieces, each with token IDs, their checksum and a sequence position."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to shared storage and deleted once the next is materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchSpace(spark)
        docs = materialize(stage(spark, docs, sf_dir), scratch)
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return docs
