"""DuckDB SQL equivalents of the label queries."""

WHITESPACE_PATTERN = r"[\s\v\x{85}\pZ]"


def trim_sql(text: str) -> str:
    """Return a SQL expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_label_sql(label: str) -> str:
    """Return a SQL expression for the trimmed label, or the missing token if null or blank."""
    return f"coalesce(nullif({trim_sql(label)}, ''), '__MISSING__')"


NORMALIZED_LABELS = f"""
SELECT row_id, ticket_id,
       coalesce(ticket_summary, '') AS ticket_summary,
       coalesce(interaction_content, '') AS interaction_content,
       coalesce({trim_sql("type_1")}, 'nan') AS y1,
       {normalize_label_sql("type_2")} AS y2, {normalize_label_sql("type_3")} AS y3, {normalize_label_sql("type_4")} AS y4
FROM interactions
WHERE {trim_sql("type_2")} <> ''
"""

LABEL_COUNTS = f"""
SELECT level, label, count(*) AS n_rows
FROM ({NORMALIZED_LABELS}) UNPIVOT (label FOR level IN (y2, y3, y4))
GROUP BY ALL
"""

DROPPED_ROWS = f"""
SELECT CASE WHEN grouping(source_file) = 1 THEN 'all' ELSE 'file' END AS scope,
       coalesce(source_file, '') AS source_file,
       count(*) AS n_rows,
       count(*) FILTER (coalesce({trim_sql("type_2")}, '') = '') AS n_dropped,
       n_rows - n_dropped AS n_kept,
       coalesce(100 * n_dropped / nullif(n_rows, 0), 0) AS dropped_pct
FROM interactions
GROUP BY ROLLUP (source_file)
"""

DATA_SUMMARY = f"""
SELECT count(*) AS n_rows,
       count(DISTINCT y1) AS n_y1_classes,
       count(*) FILTER (ticket_summary = '') AS missing_text_summary,
       count(*) FILTER (interaction_content = '') AS missing_text_content
FROM ({NORMALIZED_LABELS})
"""

LABEL_DISTRIBUTION = f"""
SELECT *, row_number() OVER (PARTITION BY level ORDER BY n_rows DESC, label)::INT AS label_rank
FROM ({LABEL_COUNTS})
QUALIFY level = 'y2' OR label_rank <= 10
"""

LABEL_PATHS = f"""
WITH tickets AS ({NORMALIZED_LABELS}),
nodes AS (
    SELECT 1 AS depth, y2, '' AS y3, '' AS y4, ticket_id, count(*) OVER () AS n_parent FROM tickets
    UNION ALL
    SELECT 2, y2, y3, '', ticket_id, count(*) OVER (PARTITION BY y2) FROM tickets
    UNION ALL
    SELECT 3, y2, y3, y4, ticket_id, count(*) OVER (PARTITION BY y2, y3) FROM tickets
)
SELECT depth, y2, y3, y4, count(*) AS n_rows, count(DISTINCT ticket_id) AS n_tickets,
       count(*) / any_value(n_parent) AS share_of_parent
FROM nodes
GROUP BY ALL
"""

CLASS_WEIGHTS = f"""
SELECT level, label,
       (row_number() OVER (PARTITION BY level ORDER BY label) - 1)::INT AS class_index,
       n_rows,
       avg(n_rows) OVER (PARTITION BY level) / n_rows AS weight
FROM ({LABEL_COUNTS})
WHERE label <> '__MISSING__'
"""

LEVEL_TRAINING_SETS = f"""
WITH levels(level, depth) AS (VALUES ('y2', 1), ('y3', 2), ('y4', 3)),
labelled AS (
    SELECT [y2, y3, y4] AS path, unnest([1, 2, 3]) AS depth FROM ({NORMALIZED_LABELS})
),
counted AS (
    SELECT level,
           count(*) FILTER (path[depth] <> '__MISSING__') AS n_rows,
           count(*) FILTER (path[depth] = '__MISSING__') AS n_skipped,
           count(DISTINCT nullif(path[depth], '__MISSING__')) AS n_classes,
           count(*) FILTER (
               path[depth] <> '__MISSING__' AND list_contains(path[:depth], '__MISSING__')
           ) AS n_missing_parent
    FROM levels LEFT JOIN labelled USING (depth)
    GROUP BY ALL
)
SELECT *,
       (sum(n_classes) OVER (ORDER BY level) - n_classes)::BIGINT AS n_parent_features,
       n_rows < 2 OR n_classes < 2 AS degenerate
FROM counted
"""

SPLIT_QUOTAS = f"""
WITH folded AS (
    SELECT CASE WHEN count(*) OVER (PARTITION BY y2) < 3 THEN '__rare__' ELSE y2 END AS stratum
    FROM ({NORMALIZED_LABELS})
),
sizes AS (SELECT stratum, count(*) AS n_rows FROM folded GROUP BY ALL),
strata AS (
    SELECT CASE WHEN (SELECT min(n_rows) FROM sizes) < 2 THEN '__all__' ELSE stratum END AS stratum,
           sum(n_rows) AS n_rows
    FROM sizes
    GROUP BY 1
),
totals AS (SELECT *, sum(n_rows) OVER () AS n, n - (n + 4) // 5 AS train FROM strata),
shares AS (SELECT *, n_rows * train // n AS whole, n_rows * train % n AS remainder FROM totals),
quotas AS (
    SELECT stratum, n_rows,
           whole + (
               row_number() OVER (ORDER BY remainder DESC, stratum) <= train - sum(whole) OVER ()
           )::INT AS n_train
    FROM shares
)
SELECT stratum, n_rows::BIGINT AS n_rows, n_train::BIGINT AS n_train,
       (n_rows - n_train)::BIGINT AS n_test
FROM quotas
"""

MISSPELT_LABELS = f"""
WITH classes AS (
    SELECT *, lower(label) AS low,
           CASE WHEN length(low) <= 3 THEN [low]
                ELSE [left(low, kept) || substr(low, kept + 2) FOR kept IN range(length(low) + 1)]
           END AS spellings
    FROM ({LABEL_COUNTS})
    WHERE label <> '__MISSING__'
)
SELECT level, rare.label, rare.n_rows, usual.label AS suggested_label, usual.n_rows AS n_suggested
FROM classes AS rare JOIN classes AS usual USING (level)
WHERE list_has_any(rare.spellings, usual.spellings) AND usual.n_rows >= 10 * rare.n_rows
QUALIFY row_number() OVER (
    PARTITION BY level, rare.label ORDER BY usual.n_rows DESC, usual.label
) = 1
"""
