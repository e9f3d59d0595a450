r"""DuckDB SQL equivalents of the text queries, for the default help desk.

DuckDB's \b, \s and \d are ASCII-only. The queries work around this by replacing the affected
characters with placeholders before matching.
"""

from tierwise.functions.cleaning import MONTHS, SHORT_MONTHS, WEEKDAYS
from tierwise.queries.labels_sql import NORMALIZED_LABELS, WHITESPACE_PATTERN, trim_sql

# Patterns for email headers, dates, PII masks and pleasantries, in the order they are applied.
CONTENT_NOISE = (
    r"(sv|wg|ynt|fwd?|\bre?)\s*:",
    r"[\[\]]",
    "quorvexa support issue submit",
    r"\b(null|nan)\b",
    "(from|subject|sent) :",
    *(
        rf"\b({words.replace(' ', '|')})\b"
        for words in (MONTHS, SHORT_MONTHS, WEEKDAYS)
    ),
    r"\d\d[:.]\d\d",
    r"xxxxx@xxxx\.test|\*{5}\([a-z]+\)",
    r"dear (customer|user)|^dear\b",
    r"\b(hello|hallo|hi|good morning)\b",
    "thank you( very (much|kindly)| for (your )?"
    "(patience|cooperation|reply|response|contacting|availability|providing))?",
    "sent from my quorvexa( cell)? phone",
    "original message",
    "customer support team",
    "we apologize for the inconvenience",
    "[^a-z]+",
)

# Private-use placeholder for a mid-word R, so that it does not match the start of a quote marker.
INNER_R_PLACEHOLDER = chr(0xE000)

# Delimiters between an email and the email it quotes.
QUOTE_MARKERS = (
    r"From\s?:\s?xxxxx@xxxx\.test Sent\s?:.{30,70}Subject\s?:|On.{30,60}wrote:|R[eE]\s?:"
    r"|\*{5}\(PERSON\) Support issue submit|\s?\*{5}\(PHONE\)\s*$"
).replace(r"\s", WHITESPACE_PATTERN)

# Standard help desk footers.
FOOTERS = (
    r"VENDOR Customer Support team,?|VENDOR Ltd is registered in Port Elsmarrow\.?"
    "|VENDOR Kundenservice,?|L''équipe d''assistance à la clientèle d''Quorvexa,?"
    "|VENDOR Soporte Servicio al Cliente,?|Il tuo team ad VENDOR"
).replace("VENDOR", r"(?:Quorvexa|\*{5}\(PERSON\))")


def _regexp_replace_sql(
    text: str, pattern: str, replacement: str, flags: str = "g"
) -> str:
    return f"regexp_replace({text}, '{pattern}', '{replacement}', '{flags}')"


def _lower_sql(text: str) -> str:
    """Return SQL for full Unicode lowercasing, which special-cases dotted I and final sigma."""
    dotted_i_replaced = f"replace(coalesce({text}, ''), 'İ', 'i' || chr(775))"
    return "lower({})".format(
        _regexp_replace_sql(dotted_i_replaced, r"(\pL)Σ(\PL|$)", r"\1ς\2")
    )


def cleaned_summary(summary: str) -> str:
    """Return a SQL expression for the cleaned subject."""
    escaped = _regexp_replace_sql(
        _lower_sql(summary), rf"([\pL\pN_])r(e?{WHITESPACE_PATTERN}*:)", r"\1R\2"
    )
    stripped = _regexp_replace_sql(
        escaped, rf"(sv|wg|ynt|fwd?|re?){WHITESPACE_PATTERN}*:|[\[\]]", " "
    )
    return f"trim(replace({_regexp_replace_sql(stripped, WHITESPACE_PATTERN + '+', ' ')}, 'R', 'r'))"


def clean_content_sql(content: str) -> str:
    """Return a SQL expression for the cleaned email body."""
    text = f"translate({_lower_sql(content)}, 'ıſ', 'IS')"
    placeholders = {
        rf"[^ \PZ]|[\v\x{{85}}]": "\t",
        r"\p{Nd}": "0",
        r"[^\PL[:ascii:]]|[^\PN0]": "_",
    }
    for char_pattern, placeholder in placeholders.items():
        text = _regexp_replace_sql(text, char_pattern, placeholder)
    for pattern in CONTENT_NOISE:
        text = _regexp_replace_sql(text, pattern, " ", "gi")
    return f"translate(trim({text}), 'IS', 'ıſ')"


def combine_text_sql(summary: str, content: str) -> str:
    """Return a SQL expression for the classifier input: the cleaned subject and body."""
    return f"trim({cleaned_summary(summary)} || ' ' || {clean_content_sql(content)})"


def _strip_footers_sql(text: str) -> str:
    return trim_sql(_regexp_replace_sql(f"coalesce({text}, '')", FOOTERS, "", "gi"))


def _split_fragments_sql(relation: str) -> str:
    inner_r_pattern = rf"([\pL\pN_])R([eE]{WHITESPACE_PATTERN}?:)"
    escaped = _regexp_replace_sql(
        "interaction_content", inner_r_pattern, rf"\1{INNER_R_PLACEHOLDER}\2"
    )
    return f"""
SELECT row_id, ticket_id, (generate_subscripts(pieces, 1) - 1)::INT AS fragment_no,
       replace(unnest(pieces), '{INNER_R_PLACEHOLDER}', 'R') AS fragment
FROM (SELECT *, regexp_split_to_array({escaped}, '{QUOTE_MARKERS}') AS pieces FROM {relation})
"""


def _dedup_passages_sql(relation: str) -> str:
    return f"""
WITH mails AS (FROM {relation}),
firsts AS (
    SELECT row_id, fragment_no, passage
    FROM (SELECT *, {_strip_footers_sql("fragment")} AS passage FROM ({_split_fragments_sql("mails")}))
    WHERE ticket_id IS NOT NULL AND passage <> ''
    QUALIFY row_number() OVER (PARTITION BY ticket_id, passage ORDER BY row_id, fragment_no) = 1
),
kept AS (
    SELECT row_id, string_agg(passage, ' ' ORDER BY fragment_no) AS joined, count(*) AS n
    FROM firsts
    GROUP BY ALL
)
SELECT mails.*,
       CASE WHEN ticket_id IS NULL THEN '' ELSE coalesce(joined, interaction_content, '') END
           AS deduped_content,
       coalesce(n, 0)::INT AS n_kept
FROM mails LEFT JOIN kept USING (row_id)
"""


CLEANED_CONTENTS = f"SELECT row_id, {clean_content_sql('interaction_content')} AS clean_content FROM interactions"

CLEANED_SUMMARIES = f"SELECT row_id, {cleaned_summary('ticket_summary')} AS clean_summary FROM interactions"

QUOTED_CHAIN_FRAGMENTS = f"SELECT row_id, fragment_no, fragment FROM ({_split_fragments_sql('interactions')})"

CONTENTS_WITHOUT_FOOTERS = f"""
SELECT row_id, {_strip_footers_sql("interaction_content")} AS stripped_content,
       len(regexp_extract_all(coalesce(interaction_content, ''), '(?i){FOOTERS}'))::INT AS n_removed
FROM interactions
"""

DEDUPED_CONTENTS = f"SELECT row_id, ticket_id, deduped_content, n_kept FROM ({_dedup_passages_sql('interactions')})"

TRAINING_CORPUS = f"""
SELECT row_id, ticket_id, {cleaned_summary("mail.ticket_summary")} AS ticket_summary,
       {combine_text_sql("mail.ticket_summary", "deduped_content")} AS text_combined, y1, y2, y3, y4
FROM ({_dedup_passages_sql(f"({NORMALIZED_LABELS})")}) AS mail
"""

PREPARED_MESSAGES = f"""
SELECT message_id, {combine_text_sql("ticket_summary", "interaction_content")} AS text_combined,
       {trim_sql("concat(ticket_summary, interaction_content)")} = '' AS is_blank
FROM new_messages
"""

TRAIN_SERVE_SKEW = f"""
WITH served AS (
    SELECT row_id, {combine_text_sql("ticket_summary", "interaction_content")} AS serving
    FROM interactions
)
SELECT y2, count(*) AS n_rows, count(*) FILTER (text_combined <> serving) AS n_different,
       n_different / n_rows AS different_share,
       sum(len(regexp_extract_all(text_combined, '[^ ]+')))::BIGINT AS training_words,
       sum(len(regexp_extract_all(serving, '[^ ]+')))::BIGINT AS serving_words
FROM ({TRAINING_CORPUS}) JOIN served USING (row_id)
GROUP BY y2
"""

LABEL_CONFLICTS = f"""
SELECT sha256(text_combined) AS text_sha256, level, label, count(*) AS n_rows,
       min(row_id) AS first_row_id, count(*) / sum(count(*)) OVER same_text AS share
FROM ({TRAINING_CORPUS}) UNPIVOT (label FOR level IN (y2, y3, y4))
WHERE label <> '__MISSING__'
GROUP BY text_combined, level, label
WINDOW same_text AS (PARTITION BY text_combined, level)
QUALIFY count(*) OVER same_text > 1
"""
