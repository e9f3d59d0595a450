"""Text cleaning for email subjects and bodies, shared by training and scoring."""

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.config import DeskConfig
from tierwise.functions.strings import (
    WORD_END,
    WORD_START,
    case_insensitive_hint,
    contains_any,
    evaluate_once,
    null_to_empty,
    collapse_separators,
    whole_word_pattern,
)

# English month and weekday names, which indicate an email's date but not its topic.
MONTHS = "january february march april may june july august september october november december"
SHORT_MONTHS = "jan feb mar apr jun jul aug sep oct nov dec"
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday"

# The only non-ASCII letters in lowercased text that match an ASCII letter case-insensitively.
# Body cleaning swaps them for uppercase placeholders, as ASCII character classes match much faster.
CASE_VARIANTS = {"ı": "I", "ſ": "S"}


class NoisePattern(NamedTuple):
    """A regex whose matches are replaced with a space in lowercased text.

    If `hints` are given, every match must contain one of them. A substring search is far cheaper
    than a regex, so texts without a hint skip the pattern. Hints must exclude letters that have
    `CASE_VARIANTS`. A pattern with its own lookbehind must provide an equivalent without the
    lookbehind in `for_ascii`.
    """

    pattern: str
    hints: tuple[str, ...] = ()
    for_ascii: str | None = None


REPLY_PREFIXES = NoisePattern(
    rf"(?=[swyfr])(?:sv|wg|ynt|fwd?|{WORD_START}re?)\s*:", (":",)
)
BRACKETS = NoisePattern(r"[\[\]]", ("[", "]"))


def _content_noise_patterns(desk: DeskConfig) -> list[NoisePattern]:
    """Return patterns for email headers, dates, masks and boilerplate, to be applied in order."""
    vendor, brand, address = (
        re.escape(phrase.lower())
        for phrase in (desk.vendor, desk.phone_brand, desk.address_mask)
    )
    return [
        REPLY_PREFIXES,
        BRACKETS,
        NoisePattern(f"{vendor} support issue submit", ("upport ",)),
        NoisePattern(whole_word_pattern("null", "nan"), ("null", "nan")),
        NoisePattern("(?:from|subject|sent) :", (" :",)),
        NoisePattern(
            whole_word_pattern(
                *MONTHS.split(), *SHORT_MONTHS.split(), *WEEKDAYS.split()
            )
        ),
        NoisePattern(r"\d\d[:.]\d\d"),
        NoisePattern(
            rf"{address}|\*{{5}}\([a-zA-Z]+\)",
            (case_insensitive_hint(desk.address_mask), "*"),
        ),
        NoisePattern(
            rf"dear(?: (?:customer|user)|(?<=^dear){WORD_END})",
            ("dear",),
            for_ascii=rf"dear (?:customer|user)|^dear{WORD_END}",
        ),
        NoisePattern(whole_word_pattern("hello", "hallo", "hi", "good morning")),
        NoisePattern(
            "thank you(?: very (?:much|kindly)| for (?:your )?"
            "(?:patience|cooperation|reply|response|contacting|availability|providing))?",
            ("thank you",),
        ),
        NoisePattern(f"sent from my {brand}(?: cell)? phone", ("from my ",)),
        NoisePattern("original message", ("nal me",)),
        NoisePattern("customer support team", ("upport team",)),
        NoisePattern("we apologize for the inconvenience", ("we apolog",)),
    ]


def _with_case_variants(noise: NoisePattern) -> NoisePattern:
    """Extend the pattern to match case variant placeholders, leaving escapes such as \\s intact."""
    pattern = noise.pattern
    for variant, placeholder in CASE_VARIANTS.items():
        letter = placeholder.lower()
        pattern = re.sub(
            rf"(?<!\\)[{letter}{variant}]", f"[{letter}{placeholder}]", pattern
        )
    return noise._replace(pattern=pattern)


def ascii_patterns(desk: DeskConfig) -> list[str]:
    """Return the `clean_content` patterns for ASCII text in RE2 syntax, which lacks lookarounds."""

    def to_re2(noise: NoisePattern) -> str:
        pattern = noise.for_ascii or noise.pattern
        # A leading lookahead is only an optimization, so it is safe to drop.
        pattern = re.sub(
            r"^\(\?=[^)]*\)", "", _with_case_variants(NoisePattern(pattern)).pattern
        )
        pattern = pattern.replace(WORD_START, r"\b").replace(WORD_END, r"\b")
        return re.sub(
            r"\\.", lambda m: "[[:space:]]" if m[0] == r"\s" else m[0], pattern
        )

    return [to_re2(noise) for noise in _content_noise_patterns(desk)]


def _remove_noise(text: Column, noise: NoisePattern) -> Column:
    pattern = f"(?U){noise.pattern}"
    if not noise.hints:
        return F.regexp_replace(text, pattern, " ")
    return evaluate_once(
        text,
        lambda value: F.when(
            contains_any(value, noise.hints), F.regexp_replace(value, pattern, " ")
        ).otherwise(value),
    )


def clean_summary(summary: Column | str) -> Column:
    """Lowercase a subject and remove reply prefixes and brackets, keeping digits and accents."""
    return collapse_separators(
        reduce(
            _remove_noise, [REPLY_PREFIXES, BRACKETS], F.lower(null_to_empty(summary))
        )
    )


def clean_content(content: Column | str, desk: DeskConfig = DeskConfig()) -> Column:
    """Reduce an email body to lowercase unaccented words, removing dates, masks and boilerplate."""
    text = F.lower(null_to_empty(content))
    for variant, placeholder in CASE_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(placeholder))
    for noise in _content_noise_patterns(desk):
        text = _remove_noise(text, _with_case_variants(noise))
    text = collapse_separators(text, gap="[^a-zA-Z]")
    for variant, placeholder in CASE_VARIANTS.items():
        text = F.replace(text, F.lit(placeholder), F.lit(variant))
    return text


def combine_texts(
    cleaned_summary: Column | str, cleaned_content: Column | str
) -> Column:
    """Concatenate the cleaned subject and body into the classifier input."""
    return F.trim(F.concat_ws(" ", cleaned_summary, cleaned_content))
