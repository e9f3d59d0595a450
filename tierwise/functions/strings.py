"""Unicode-aware string helpers and regex building blocks."""

import re
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. SQL's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java's \b treats combining marks as word characters, so word boundaries are defined explicitly.
# The {1,2} quantifier lets the lookbehind span both halves of a surrogate pair.
WORD_CHARACTER = r"[\p{L}\p{N}_]"
WORD_START = rf"(?<!{WORD_CHARACTER}{{1,2}})"
WORD_END = rf"(?!{WORD_CHARACTER})"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return trim(null_to_empty(text)) == ""


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings."""
    return reduce(or_, (F.contains(text, F.lit(substring)) for substring in substrings))


def case_insensitive_hint(phrase: str) -> str:
    """Return a substring present in every case-insensitive match of `phrase`, once lowercased.

    Excludes 'i' and 's', which also match 'ı' and 'ſ'.
    """
    return max(re.findall("[a-hj-rt-z0-9@. ]+", phrase.lower()), key=len, default="")


def collapse_separators(text: Column, gap: str = r"\s") -> Column:
    """Replace each run of the character class `gap` with one space and trim the result.

    Single ASCII spaces need no change, so the pattern skips them. This saves one
    replacement per word.
    """
    return F.trim(F.regexp_replace(text, rf"(?U){gap}(?:{gap}+|(?<! ))", " "))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def first_letter_lookahead(phrases: Iterable[str]) -> str:
    """Build a lookahead for the phrases' first letters, so most positions skip the alternation."""
    letters_by_position = zip(*(phrase[:3] for phrase in phrases))
    classes = (
        f"[{re.escape(''.join(sorted(set(letters))))}]"
        for letters in letters_by_position
    )
    return f"(?={''.join(classes)})"


def whole_word_pattern(*words: str) -> str:
    """Build a regex that matches any of `words` as a whole word."""
    return f"{first_letter_lookahead(words)}{WORD_START}(?:{'|'.join(words)}){WORD_END}"
