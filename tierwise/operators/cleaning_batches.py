"""Email body cleaning in Arrow batches for large tables, with the same results as in SQL.

Java's regex engine retries a pattern at every position, while Arrow's RE2 reads each byte once.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import DeskConfig
from tierwise.functions.cleaning import CASE_VARIANTS, ascii_patterns, clean_content
from tierwise.functions.strings import WORD_CHARACTER, null_to_empty
from tierwise.runtime.shipping import ship_library

CLEANED_BODY = "cleaned_body"

_SEPARATORS_TO_SPACES = re.sub(rb"[^a-z]", b" ", bytes(range(256)))


def _keep_only_words(texts: pa.Array) -> pa.Array:
    _, offsets, content = texts.buffers()
    spaced = pa.py_buffer(content.to_pybytes().translate(_SEPARATORS_TO_SPACES))
    texts = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, spaced], 0, texts.offset
    )
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return pc.binary_join(words, pa.scalar(" ", texts.type))


def _normalize_for_re2(text: Column, patterns: list[str]) -> Column:
    """Return lower-cased text in a form the ASCII patterns match correctly, or null if unsupported.

    The only non-ASCII characters the patterns could match are digits, whitespace and case variants.
    Other letters act only as word characters and are masked with underscores, unless the desk's
    patterns themselves contain an underscore or a non-ASCII character.
    """
    normalized = F.when(F.octet_length(text) == F.length(text), text)
    if all(pattern.isascii() and "_" not in pattern for pattern in patterns):
        unsupported_chars = rf"(?U)[\P{{ASCII}}&&[\d\s{''.join(CASE_VARIANTS)}]]"
        masked = F.regexp_replace(text, rf"[\P{{ASCII}}&&{WORD_CHARACTER}]", "_")
        normalized = normalized.when(~text.rlike(unsupported_chars), masked)
    return F.when(F.is_valid_utf8(text), normalized)


def with_cleaned_body(
    emails: DataFrame, content: str, desk: DeskConfig = DeskConfig()
) -> DataFrame:
    """Add `cleaned_body`, equal to `clean_content`. Text unsupported by RE2 falls back to SQL."""
    patterns = ascii_patterns(desk)

    @F.arrow_udf("string")
    def clean(bodies: pa.Array) -> pa.Array:
        texts = bodies.fill_null("")
        for pattern in patterns:
            texts = pc.replace_substring_regex(texts, pattern, " ")
        return pc.if_else(bodies.is_valid(), _keep_only_words(texts), bodies)

    ship_library(emails.sparkSession)
    # `explode` evaluates the body once and keeps any nested lambdas out of the UDF call.
    lowercased_df = emails.withColumn(
        "lower_body", F.explode(F.array(F.lower(null_to_empty(content))))
    )
    body = F.coalesce(
        clean(_normalize_for_re2(F.col("lower_body"), patterns)),
        clean_content(content, desk),
    )
    return lowercased_df.withColumn(CLEANED_BODY, body).drop("lower_body")
