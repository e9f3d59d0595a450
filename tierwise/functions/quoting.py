"""Split emails into original and quoted passages and remove support desk footers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.config import DeskConfig
from tierwise.functions.strings import (
    WORD_START,
    case_insensitive_hint,
    contains_any,
    null_to_empty,
    first_letter_lookahead,
    trim,
)

PERSON_MASK = r"\*{5}\(PERSON\)"
PHONE_MASK = r"\*{5}\(PHONE\)"


def _quote_pattern(desk: DeskConfig) -> str:
    # Markers that email clients insert before a quoted message. Each contains a ':' or a '*'.
    markers = [
        rf"From\s?:\s?{re.escape(desk.address_mask)} Sent\s?:.{{30,70}}Subject\s?:",
        r"On.{30,60}wrote:",
        rf"{WORD_START}R[eE]\s?:",
        rf"{PERSON_MASK} Support issue submit",
        rf"\s?{PHONE_MASK}\s*\z",
    ]
    # The lookahead checks the first two characters of all markers at once.
    return rf"(?dU)(?=[^a-z][rneE*])(?:{'|'.join(markers)})"


def _footer_pattern(desk: DeskConfig) -> str:
    vendor = re.escape(desk.vendor)
    signer = f"(?:{vendor}|{PERSON_MASK})"
    # The desk's standard footers in English, German, French, Spanish and Italian.
    footers = [
        f"{signer} Customer Support team,?",
        rf"{signer} {re.escape(desk.legal_footer)}\.?",
        f"{signer} Kundenservice,?",
        f"L'équipe d'assistance à la clientèle d'{vendor},?",
        f"{signer} Soporte Servicio al Cliente,?",
        f"Il tuo team ad {signer}",
    ]
    lookahead = first_letter_lookahead([desk.vendor, "*****", "L'équipe", "Il tuo"])
    return f"(?iu){lookahead}(?:{'|'.join(footers)})"


def _may_have_footer(text: Column | str, desk: DeskConfig) -> Column:
    """Prefilter cheaply so most texts skip the regex: each footer contains the vendor or a mask."""
    return contains_any(F.lower(text), [case_insensitive_hint(desk.vendor), "*"])


def split_quotes(content: Column, desk: DeskConfig = DeskConfig()) -> Column:
    """Split an email on quote markers, keeping empty parts. Null input returns null."""
    needs_split = content.isNull() | contains_any(content, ":*")
    return F.when(needs_split, F.split(content, _quote_pattern(desk))).otherwise(
        F.array(content)
    )


def strip_footers(text: Column | str, desk: DeskConfig = DeskConfig()) -> Column:
    """Remove the desk's standard footers and trim the result."""
    stripped = F.regexp_replace(text, _footer_pattern(desk), "")
    return trim(
        F.when(_may_have_footer(text, desk), stripped).otherwise(null_to_empty(text))
    )


def count_footers(text: Column | str, desk: DeskConfig = DeskConfig()) -> Column:
    """Count the footers that `strip_footers` removes."""
    n_footers = F.regexp_count(text, F.lit(_footer_pattern(desk)))
    return F.when(_may_have_footer(text, desk), n_footers).otherwise(0)


def extract_passages(content: Column, desk: DeskConfig = DeskConfig()) -> Column:
    """Return an email's non-empty original and quoted passages in order, with footers removed."""
    stripped = F.transform(
        split_quotes(content, desk), lambda part: strip_footers(part, desk)
    )
    return F.array_remove(stripped, "")
