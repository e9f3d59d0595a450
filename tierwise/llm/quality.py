"""Line-level quality filtering: drop non-prose lines, then score documents by how much was removed.

All rules are row-level Spark SQL expressions, so they need no shuffle or Python UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.strings import evaluate_once, null_to_empty
from tierwise.llm.frames import with_struct_fields
from tierwise.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, split_words

REPEAT_WIDTH = 3
SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = rf"""[.!?…؟।]["'”’»)\]]*(?:{WHITESPACE_PATTERN}|$)|[。！？]"""
PUNCTUATION_RUN = r"[!?#*$%&<>~^=]{2,}"
MENU_SEPARATOR = r"\|| [>»›•·] "

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the line-level and document-level quality filters."""

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Longer lines containing a boilerplate phrase are treated as prose that mentions it.
    max_notice_chars: int = 200
    # Lines with at most this many words per separator are menus; per punctuation run, noise.
    words_per_separator: int = 4
    words_per_punctuation_run: int = 4
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def _exceeds_match_density(
    line: Column, pattern: str, words_per_match: int, at_least: int
) -> Column:
    def is_dense(n_matches: Column) -> Column:
        return (n_matches >= at_least) & (
            n_matches * words_per_match >= F.size(split_words(line))
        )

    return evaluate_once(F.regexp_count(line, F.lit(pattern)), is_dense)


def _contains_phrase(line: Column, phrases: tuple[str, ...]) -> Column:
    phrase_array = F.lit(list(phrases)).cast("array<string>")
    return evaluate_once(
        F.lower(line),
        lambda text: F.exists(phrase_array, lambda phrase: text.contains(phrase)),
    )


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule the line fails, or null. Lines without words always pass.

    - navigation: the line is a link label or a list of short, delimited items.
    - boilerplate: the line is short and contains a boilerplate phrase.
    - punctuation: the line has no sentence terminator, or has many runs like '!!' and '$$$'.
    """
    is_short = F.length(line) <= rules.max_notice_chars
    is_label = F.btrim(F.lower(line), F.lit(" \t\r.!…»>")).isin(
        *rules.navigation_labels
    )
    is_menu = _exceeds_match_density(
        line, MENU_SEPARATOR, rules.words_per_separator, at_least=1
    )
    is_noise = _exceeds_match_density(
        line, PUNCTUATION_RUN, rules.words_per_punctuation_run, at_least=2
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when((is_short & is_label) | is_menu, "navigation")
        .when(
            is_short & _contains_phrase(line, rules.boilerplate_phrases), "boilerplate"
        )
        .when(~line.rlike(SENTENCE_END) | is_noise, "punctuation")
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items with a non-unique key. Sorting the items must make equal keys adjacent."""

    def has_adjacent_duplicate(keys: Column, i: Column) -> Column:
        return (keys[i] == F.get(keys, i - 1)) | (keys[i] == F.get(keys, i + 1))

    return evaluate_once(
        F.sort_array(items),
        lambda sorted_items: evaluate_once(
            F.transform(sorted_items, key),
            lambda keys: F.filter(
                sorted_items, lambda _, i: has_adjacent_duplicate(keys, i)
            ),
        ),
    )


def _count_repeat_words(all_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Integers sort much faster than strings, so trigrams are first compared by hash, with their
    position packed into the low 32 bits. Only those with matching hashes are compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(REPEAT_WIDTH)]

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def format_ngram_with_position(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1)
        return F.concat_ws(" ", *get_ngram(start), start)

    def get_word_positions(text: Column) -> Column:
        start = F.substring_index(text, " ", -1).cast("int")
        return F.sequence(start, start + REPEAT_WIDTH - 1)

    last_start = F.size(all_words) - REPEAT_WIDTH
    packed_hashes = F.transform(
        F.sequence(F.lit(0), last_start), pack_hash_and_position
    )
    candidates = F.transform(
        _items_with_duplicate_keys(
            packed_hashes, lambda packed: F.shiftright(packed, 32)
        ),
        format_ngram_with_position,
    )
    duplicates = _items_with_duplicate_keys(
        candidates, lambda text: F.substring_index(text, " ", REPEAT_WIDTH)
    )
    covered_positions = F.array_distinct(
        F.flatten(F.transform(duplicates, get_word_positions))
    )
    return F.when(last_start > 0, F.size(covered_positions)).otherwise(0)


def _count_duplicate_lines(lines: Column) -> Column:
    return evaluate_once(
        F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
        lambda nonblank_lines: F.size(nonblank_lines)
        - F.size(F.array_distinct(nonblank_lines)),
    )


def _word_metrics(all_words: Column) -> Column:
    return F.struct(
        F.size(all_words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", all_words)).cast("long").alias("word_chars"),
        _count_repeat_words(all_words).cast("long").alias("n_repeat_words"),
    )


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    def build_metrics(failures: Column) -> Column:
        valid_lines = F.filter(lines, lambda _, i: failures[i].isNull())
        return F.struct(
            _count_duplicate_lines(lines).cast("long").alias("n_dup_lines"),
            F.size(F.array_compact(failures)).cast("long").alias("n_removed_lines"),
            F.sort_array(F.array_distinct(F.array_compact(failures))).alias(
                "failed_rules"
            ),
            F.concat_ws("\n", valid_lines).alias("clean_text"),
        )

    return evaluate_once(
        F.transform(lines, lambda line: first_failed_rule(line, rules)), build_metrics
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add cleaned text, quality metrics and pass/fail flags to each row.

    - `clean_text`: the lines that pass `first_failed_rule`. `n_removed_lines` and `failed_rules`
      describe the removed lines, and `lost_share` is the fraction of characters removed.
    - Metrics on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
      lines that duplicate an earlier line) and `n_repeat_words` (words in repeated trigrams).
    - `base_failed`: the text has too few words or too many repeated words.
    - `kept`: `base_failed` is false and `lost_share` is at most `max_lost_share`.

    Null text is treated as empty and rejected. Rows are evaluated independently, so null or
    duplicate ids do not affect the result.
    """
    text = null_to_empty("text")
    with_metrics = with_struct_fields(
        docs, evaluate_once(split_words(text), _word_metrics)
    )
    with_metrics = with_struct_fields(
        with_metrics,
        evaluate_once(F.split(text, "\n"), lambda lines: _line_metrics(lines, rules)),
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    n_removed_chars = F.length(text) - F.length("clean_text")
    assessed = with_metrics.withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            "lost_share": F.coalesce(
                F.try_divide(n_removed_chars, F.length(text)), F.lit(0.0)
            ),
            "base_failed": (n_words < rules.min_words) | too_repetitive,
        }
    )
    passes_filters = ~F.col("base_failed") & (
        F.col("lost_share") <= rules.max_lost_share
    )
    return assessed.withColumn("kept", passes_filters)
