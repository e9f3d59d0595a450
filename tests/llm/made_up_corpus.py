"""Synthetic test texts and DataFrame builders that add conflicting column names."""

import random

from pyspark.sql import functions as F

from tests.support import read_table_rows
from tierwise.runtime.sizing import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12345 !!!",
    "  Leading, trailing\u00a0 and\u3000  wide \x1c blanks \u2028 ",
    "nul\x00 inside, é and e\u0301, \u0301 ΟΔΟΣ İstanbul 日本語 🙂",
    "<|endoftext|> <|startoftext|>glued<|ENDOFTEXT|> it's isn't",
    "x" * 70_000,
]

# Intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "anchors",
    "firsts",
    "key",
    "row",
    "rank",
    "rest",
    "size",
    "row_key",
    "a.`b",
)


def generate_text(seed, n_words, vocabulary=10**6):
    """Generate `n_words` random words, grouped into ten-word sentences."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]
    return " ".join(
        " ".join(words[start : start + 10]) + "." for start in range(0, n_words, 10)
    )


def apply_random_edits(text, seed, n_edits):
    """Apply random word substitutions, deletions and insertions to a text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(30)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame from `rows` and add the conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, schema).repartition(3)
    )


def load_sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
