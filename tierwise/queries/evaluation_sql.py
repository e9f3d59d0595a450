"""DuckDB SQL equivalents of the evaluation queries."""


def build_scoring_sql(source: str) -> str:
    """Build a query that adds the first error's depth and the chained score to each prediction."""
    return f"""
SELECT *,
       coalesce(list_position([
           y2_true NOT IN ('__MISSING__', y2_pred),
           y3_true NOT IN ('__MISSING__', y3_pred),
           y4_true NOT IN ('__MISSING__', y4_pred)
       ], true), 4) AS broken_at,
       [(truth <> '__MISSING__')::INT FOR truth IN [y2_true, y3_true, y4_true]] AS applies,
       coalesce(list_sum(applies[:broken_at - 1]) / nullif(list_sum(applies), 0), 0) AS score
FROM {source}
"""


_SCORED_CASES = build_scoring_sql("label_chains")

_LEVEL_PREDICTIONS = f"""
SELECT case_id, model, score, 'y' || (depth + 1) AS level,
       [y2_true, y3_true, y4_true][depth] AS truth,
       [y2_pred, y3_pred, y4_pred][depth] AS predicted,
       nullif([y2_conf, y3_conf, y4_conf][depth], 'NaN'::DOUBLE) AS confidence,
       CASE WHEN applies[depth] = 0 THEN 'not_applicable'
            WHEN depth < broken_at THEN 'correct'
            WHEN depth = broken_at THEN 'broken_here'
            ELSE 'broken_earlier' END AS state
FROM (SELECT *, unnest([1, 2, 3]) AS depth FROM ({_SCORED_CASES}))
"""

_SAMPLES = f"FROM ({_LEVEL_PREDICTIONS}) WHERE truth <> '__MISSING__'"

_CLASSES = f"""
SELECT *, (row_number() OVER (PARTITION BY model, level ORDER BY class_name) - 1)::INT AS place
FROM (SELECT DISTINCT model, level, unnest([truth, predicted]) AS class_name {_SAMPLES})
"""

_CLASS_SCORES = f"""
SELECT model, level, class_name,
       coalesce(avg((truth = predicted)::INT) FILTER (predicted = class_name), 0) AS "precision",
       coalesce(avg((truth = predicted)::INT) FILTER (truth = class_name), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score,
       (count(*) FILTER (truth = class_name))::DOUBLE AS support
FROM ({_CLASSES}) JOIN ({_SAMPLES}) USING (model, level)
GROUP BY model, level, class_name
"""

CHAINED_SCORES = f"""
SELECT case_id, model,
       any_value(state) FILTER (level = 'y2') AS y2_state,
       any_value(state) FILTER (level = 'y3') AS y3_state,
       any_value(state) FILTER (level = 'y4') AS y4_state,
       any_value(score) AS score
FROM ({_LEVEL_PREDICTIONS})
GROUP BY case_id, model
"""

CHAINED_ACCURACY = f"""
SELECT model, count(*) AS n_rows, avg(score) AS chained_accuracy FROM ({_SCORED_CASES}) GROUP BY model
"""

CHAIN_BREAKDOWN = f"""
SELECT model, level,
       count(*) FILTER (state = 'correct') AS correct,
       count(*) FILTER (state = 'broken_here') AS broken_at_this_level,
       count(*) FILTER (state = 'broken_earlier') AS broken_at_earlier_level,
       count(*) FILTER (state = 'not_applicable') AS not_applicable,
       count(*) - not_applicable AS applicable_total,
       coalesce(correct / nullif(applicable_total, 0), 0) AS level_accuracy
FROM ({_LEVEL_PREDICTIONS})
GROUP BY model, level
"""

LEVEL_METRICS = f"""
WITH levels AS (
    SELECT model, level, count(*) FILTER (truth <> '__MISSING__') AS n_samples,
           coalesce(avg((truth = predicted)::INT) FILTER (truth <> '__MISSING__'), 0) AS accuracy
    FROM ({_LEVEL_PREDICTIONS})
    GROUP BY model, level
)
SELECT model, level, n_samples, accuracy,
       coalesce(avg("precision"), 0) AS precision_macro,
       coalesce(avg(recall), 0) AS recall_macro,
       coalesce(avg(f1_score), 0) AS f1_macro
FROM levels LEFT JOIN ({_CLASS_SCORES}) USING (model, level)
GROUP BY ALL
"""

SCORE_SHEET = f"""
SELECT model, level, n_samples, accuracy, level_accuracy, f1_macro, chained_accuracy
FROM ({LEVEL_METRICS})
JOIN ({CHAIN_BREAKDOWN}) USING (model, level)
JOIN ({CHAINED_ACCURACY}) USING (model)
"""

CLASS_REPORT = f"""
WITH classes AS ({_CLASS_SCORES})
SELECT model, level, 'class' AS row_kind, class_name, "precision", recall, f1_score, support
FROM classes
UNION ALL
SELECT model, level, 'summary', 'accuracy', accuracy, accuracy, accuracy, accuracy
FROM (SELECT model, level, avg((truth = predicted)::INT) AS accuracy {_SAMPLES} GROUP BY ALL)
UNION ALL
SELECT model, level, 'summary', 'macro avg',
       avg("precision"), avg(recall), avg(f1_score), sum(support)
FROM classes GROUP BY model, level
UNION ALL
SELECT model, level, 'summary', 'weighted avg', weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1_score, support), sum(support)
FROM classes GROUP BY model, level
"""

CONFUSION_MATRIX = f"""
WITH classes AS ({_CLASSES}), samples AS ({_SAMPLES})
SELECT t.model, t.level, t.class_name AS true_label, p.class_name AS predicted_label,
       t.place AS true_index, p.place AS predicted_index, count(s.case_id) AS n_rows
FROM classes AS t
JOIN classes AS p ON t.model = p.model AND t.level = p.level
LEFT JOIN samples AS s ON s.model = t.model AND s.level = t.level
                      AND s.truth = t.class_name AND s.predicted = p.class_name
GROUP BY ALL
"""

FIRST_ERRORS = """
SELECT model, case_id, ticket_id,
       coalesce(nullif(ticket_summary, ''), text_combined, '')[:120] AS message_excerpt,
       y2_true, y2_pred, y3_true, y3_pred, y4_true, y4_pred,
       round_even(nullif(y2_conf, 'NaN'::DOUBLE), 3) AS y2_conf
FROM label_chains
WHERE y2_true <> y2_pred
   OR y3_true NOT IN ('__MISSING__', y3_pred)
   OR y4_true NOT IN ('__MISSING__', y4_pred)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY case_id) <= 10
"""

MODEL_COMPARISON = f"""
WITH cases AS ({_SCORED_CASES})
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_cases,
       avg(a.score) AS accuracy_a, avg(b.score) AS accuracy_b,
       count(*) FILTER (a.score > b.score) AS n_a_better,
       count(*) FILTER (a.score < b.score) AS n_b_better,
       count(*) FILTER (a.score = b.score) AS n_tied,
       count(*) FILTER (
           a.y2_pred = b.y2_pred AND a.y3_pred = b.y3_pred AND a.y4_pred = b.y4_pred
       ) AS n_same_chain
FROM cases AS a JOIN cases AS b ON a.case_id = b.case_id AND a.model < b.model
GROUP BY ALL
"""

BAND_ACCURACY = f"""
SELECT model, level,
       CASE WHEN confidence IS NULL THEN 'none' WHEN confidence >= 0.7 THEN 'high'
            WHEN confidence >= 0.4 THEN 'medium' ELSE 'low' END AS band,
       count(*) AS n_rows,
       count(*) FILTER (truth = predicted) AS n_correct,
       n_correct / n_rows AS accuracy,
       avg(confidence) AS mean_confidence,
       count(*) FILTER (confidence < 0.5) AS n_uncertain
{_SAMPLES}
GROUP BY model, level, band
"""

THRESHOLD_SWEEP = f"""
WITH trials AS (
    SELECT *, coalesce(NOT isnan(y2_conf + y3_conf + y4_conf), false)
              AND least(y2_conf, y3_conf, y4_conf) >= threshold_pct / 100 AS accepted
    FROM (SELECT *, unnest(range(0, 101, 10))::INT AS threshold_pct FROM ({_SCORED_CASES}))
)
SELECT model, threshold_pct, count(*) FILTER (accepted) AS n_accepted,
       n_accepted / count(*) AS coverage, avg(score) FILTER (accepted) AS chained_accuracy
FROM trials
GROUP BY model, threshold_pct
"""
