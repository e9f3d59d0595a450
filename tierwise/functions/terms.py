"""Tokenize text into the accent-free words and n-grams used as features."""

import sys
import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.config import VocabularySettings
from tierwise.functions.strings import WORD_CHARACTER, evaluate_once, null_to_empty

# Spark SQL has no Unicode normalization, but the ICU library that ships with Spark does.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


@cache
def _combining_characters() -> str:
    """Build a character class of all code points with a non-zero canonical combining class."""
    code_points = [cp for cp in range(sys.maxunicode) if unicodedata.combining(chr(cp))]
    ranges = []
    for _, group in groupby(
        enumerate(code_points), key=lambda entry: entry[1] - entry[0]
    ):
        run = [cp for _, cp in group]
        ranges.append(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}")
    # The first two checks rule out nearly every character before the long range list is searched.
    return rf"[\P{{ASCII}}&&\P{{L}}&&[{''.join(ranges)}]]"


def strip_accents(text: Column | str) -> Column:
    """Apply Unicode NFKD normalization and remove combining characters. Null becomes ''."""

    def normalize(value: Column) -> Column:
        decomposed = F.java_method(
            F.lit(ICU_NORMALIZER), F.lit("decompose"), value, F.lit(True)
        )
        stripped = F.regexp_replace(decomposed, _combining_characters(), "")
        is_ascii = F.octet_length(value) == F.length(value)
        return F.when(is_ascii, value).otherwise(stripped)

    return evaluate_once(null_to_empty(text), normalize)


def tokenize_words(text: Column | str) -> Column:
    """Extract accent-free tokens of two or more letters, digits or underscores, in order."""
    return F.regexp_extract_all(strip_accents(text), F.lit(WORD_CHARACTER + "{2,}"), 0)


def _ngrams(tokens: Column, n: int) -> Column:
    """Build n-grams recursively by appending the next token to each (n-1)-gram."""
    if n == 1:
        return tokens
    ngram_count = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    return F.zip_with(
        F.slice(_ngrams(tokens, n - 1), 1, ngram_count),
        F.slice(tokens, n, ngram_count),
        lambda prefix, token: F.concat(prefix, F.lit(" "), token),
    )


def terms_from_tokens(
    tokens: Column, settings: VocabularySettings = VocabularySettings()
) -> Column:
    """Return all n-grams of the tokens, including repeats; unigrams and bigrams by default."""
    lengths = range(settings.min_words, settings.max_words + 1)
    return F.concat(*(_ngrams(tokens, length) for length in lengths))


def terms(
    text: Column | str, settings: VocabularySettings = VocabularySettings()
) -> Column:
    """Tokenize the text with `tokenize_words` and return its terms."""
    return evaluate_once(
        tokenize_words(text), lambda tokens: terms_from_tokens(tokens, settings)
    )


def word_count(text: Column) -> Column:
    """Count the words in a term or cleaned text, assuming single spaces between them."""
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return F.when(text == "", 0).otherwise(n_spaces + 1)


def count_term_occurrences(occurrences: Column) -> Column:
    """Return a (term, term_count) struct for each distinct term in an array, without a shuffle."""

    def run_length_encode(sorted_terms: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_terms,
                lambda term, i: F.when(
                    ~F.equal_null(term, F.get(sorted_terms, i + 1)), i
                ),
            )
        )
        return evaluate_once(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, run_index: F.struct(
                    sorted_terms[end].alias("term"),
                    (end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1)))
                    .cast("long")
                    .alias("term_count"),
                ),
            ),
        )

    return evaluate_once(F.sort_array(occurrences), run_length_encode)
