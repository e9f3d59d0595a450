"""DuckDB statements that give the same rows as the de-duplication queries, the plain way."""

_LOWER_CASED = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _word_window_ctes(text: str, width: int) -> str:
    """The tables `split`, `numbered` and `windows`: up to `width` words from every word on."""
    return rf"""
split AS (
    SELECT doc_id, regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM numbered
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    )
)"""


WORDS_LOST_TO_REPEATS = f"""
WITH {_word_window_ctes("text", 20)},
repeats AS (
    FROM windows WHERE width = 20
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

JACCARD_GROUPS = f"""
WITH RECURSIVE {_word_window_ctes(_LOWER_CASED, 5)},
sets AS (
    SELECT doc_id, list_distinct(list(passage)) AS shingles
    FROM split LEFT JOIN (FROM windows WHERE width = 5 OR place = 1) USING (doc_id)
    GROUP BY doc_id
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings one JOIN postings other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS node FROM sets
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = node
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(node) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
