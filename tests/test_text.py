"""Test text cleaning, quote splitting and deduplication. All email text is synthetic."""

import random
import re
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tests.made_up_desk import COMBINING_ACUTE, NO_BREAK_SPACE, IDEOGRAPHIC_SPACE
from tests.support import evaluate_on_texts, assert_rows_equal
from tierwise.config import DeskConfig
from tierwise.functions.cleaning import clean_content, clean_summary
from tierwise.functions.quoting import count_footers, split_quotes, strip_footers
from tierwise.functions.strings import WHITE_SPACE, trim
from tierwise.operators.dedup import dedup_passages
from tierwise.queries import text_sql
from tierwise.queries.labels_sql import WHITESPACE_PATTERN

# Noise fragments, near matches and edge-case characters used to generate random texts.
TEXT_FRAGMENTS = [
    *"re Re RE r fw FWD sv ſv wg ynt : : [ ] null nan from subject sent may Jan sunday".split(),
    *"12 30 . , _ ١٢ ² dear Dear customer user hello hı Hi İ é ß Σ 𝐇 😀 ‿ x wrote: On".split(),
    *[" "] * 14,
    *(
        "\n",
        "\r\n",
        "\t",
        "\x85",
        NO_BREAK_SPACE,
        IDEOGRAPHIC_SPACE,
        COMBINING_ACUTE,
        "good morning",
    ),
    *(
        "thank you",
        " very much",
        " for your reply",
        "orıgınal meſsage",
        "customer support team",
    ),
    *(
        "xxxxx@xxxx.test",
        "*****(PERSON)",
        "*****(PHONE)",
        "Quorvexa",
        " Support issue submit",
    ),
    *(
        "Sent from my Quorvexa cell phone",
        "We apologize for the inconvenience",
        " KUNDENSERVICE,",
    ),
    *(
        "From : xxxxx@xxxx.test Sent :",
        " Subject :",
        "On Friday, 24 March 2024 at 18:06 ",
    ),
    *("L'ÉQUIPE d'assistance à la clientèle d'Quorvexa", "Il tuo team ad "),
]


@pytest.fixture(scope="module")
def random_texts():
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]


def remove_patterns(text, patterns, flags=re.NOFLAG):
    cleaned = reduce(
        lambda acc, p: re.sub(p, " ", acc, flags=flags), patterns, text.lower()
    )
    return " ".join(cleaned.split())


def test_clean_content_examples(spark):
    examples = {
        None: "",
        "Hi there": "there",
        "FWD: Re: invoice 12:30": "invoice",
        "I may pay in March": "i pay in",
        "Dear customer, thank you very much": "",
        "Dear team, my dear team": "team my dear team",
        "café": "caf",
        "éhello hello": "hello",
        "*****(PERSON) paid [2] apps": "paid apps",
        "проблема": "",
        "null nan value": "value",
        "ödeme alınmadı": "deme alınmadı",
    }
    assert evaluate_on_texts(spark, clean_content, examples) == list(examples.values())


def test_clean_summary_examples(spark):
    examples = {
        None: "",
        "RE: [Café] 12:30": "café 12:30",
        "Store: x": "store: x",
        "csv:a": "c a",
    }
    assert evaluate_on_texts(spark, clean_summary, examples) == list(examples.values())


def test_cleaners_match_python_regex(spark, random_texts):
    noise_patterns = text_sql.CONTENT_NOISE
    expected = [
        remove_patterns(text, noise_patterns, re.IGNORECASE) for text in random_texts
    ]
    assert evaluate_on_texts(spark, clean_content, random_texts) == expected
    assert evaluate_on_texts(spark, clean_summary, random_texts) == [
        remove_patterns(text, noise_patterns[:2]) for text in random_texts
    ]


def test_quote_and_footer_functions_match_python_regex(spark, random_texts):
    quote_pattern = text_sql.QUOTE_MARKERS.replace(WHITESPACE_PATTERN, r"\s").replace(
        "R[eE]", r"\bR[eE]"
    )
    footer_pattern = re.compile(text_sql.FOOTERS.replace("''", "'"), re.IGNORECASE)
    removals = [footer_pattern.subn("", text) for text in random_texts]
    assert evaluate_on_texts(spark, split_quotes, random_texts) == [
        re.split(quote_pattern, text) for text in random_texts
    ]
    assert evaluate_on_texts(spark, strip_footers, random_texts) == [
        body.strip() for body, _ in removals
    ]
    assert evaluate_on_texts(spark, count_footers, random_texts) == [
        count for _, count in removals
    ]


def test_trim_handles_unicode_whitespace(spark):
    texts = [
        f"{WHITE_SPACE}a{IDEOGRAPHIC_SPACE}b{WHITE_SPACE}",
        WHITE_SPACE,
        "\N{ZERO WIDTH SPACE}",
    ]
    assert evaluate_on_texts(spark, trim, texts) == [
        f"a{IDEOGRAPHIC_SPACE}b",
        "",
        "\N{ZERO WIDTH SPACE}",
    ]


def test_custom_desk_config_values_are_matched_literally(spark):
    desk = DeskConfig("Big (Shop)", "Sirius+", "who@mask.example", "Inc. is made up")
    email = "a Big (Shop) support issue submit b who@mask.example c Sent from my Sirius+ phone d"
    assert evaluate_on_texts(
        spark, lambda text: clean_content(text, desk), [email]
    ) == ["a b c d"]
    footers = ["a BIG (SHOP) Inc. is made up.", "a Quorvexa Kundenservice"]
    assert evaluate_on_texts(
        spark, lambda text: strip_footers(text, desk), footers
    ) == ["a", footers[1]]


def test_long_texts_are_fully_cleaned(spark):
    text = "start" + " " * 200_000 + "12:30 [x] " * 20_000 + "Re: end"
    assert evaluate_on_texts(spark, clean_content, [text]) == [
        "start " + "x " * 20_000 + "end"
    ]


def test_deduplicates_repeated_passage_in_large_ticket(spark):
    emails_df = spark.range(30_000).select(
        F.col("id").alias("row_id"),
        F.lit(1).alias("ticket_id"),
        F.format_string("mail %d Re: same quote", "id").alias("interaction_content"),
    )
    counts_df = (
        dedup_passages(emails_df).groupBy("n_kept").agg(F.count("*"), F.min("row_id"))
    )
    assert_rows_equal(counts_df, [(2, 1, 0), (1, 29_999, 1)])
