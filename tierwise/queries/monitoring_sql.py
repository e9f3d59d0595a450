"""DuckDB SQL equivalents of the monitoring queries."""

from tierwise.queries.evaluation_sql import build_scoring_sql
from tierwise.queries.labels_sql import (
    LABEL_COUNTS,
    NORMALIZED_LABELS,
    normalize_label_sql,
    trim_sql,
)

LOG_ENTRIES = """
SELECT DISTINCT *,
       make_timestamp(epoch_us(prediction_timestamp_utc))::DATE AS prediction_day,
       date_trunc('week', prediction_day)::DATE AS week_start,
       y2_predicted AS y2_pred, y3_predicted AS y3_pred, y4_predicted AS y4_pred
FROM prediction_log
"""

CURRENT_PREDICTIONS = """
SELECT message_id, log_id, y2_predicted, y2_confidence, y3_predicted, y3_confidence,
       y4_predicted, y4_confidence, model_version, prediction_timestamp_utc
FROM prediction_log
WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY prediction_timestamp_utc DESC, log_id DESC
) = 1
"""

APPROVED_LABELS = f"""
SELECT message_id, feedback_id, reviewed_at,
       {normalize_label_sql("type_2")} AS y2, {normalize_label_sql("type_3")} AS y3, {normalize_label_sql("type_4")} AS y4
FROM label_feedback
WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY reviewed_at DESC, feedback_id DESC) = 1
    AND verdict = 'approved' AND {trim_sql("type_2")} <> ''
"""

REVIEW_QUEUE = f"""
WITH predictions AS (
    SELECT *, [y2_confidence, y3_confidence, y4_confidence] AS confidences,
           list_min(confidences) AS min_confidence
    FROM ({CURRENT_PREDICTIONS})
)
SELECT message_id, log_id, min_confidence,
       'y' || (list_position(confidences, min_confidence) + 1) AS weakest_level,
       CASE WHEN min_confidence >= 0.4 THEN 'medium' ELSE 'low' END AS band,
       row_number() OVER (ORDER BY min_confidence, prediction_timestamp_utc, message_id)
           AS queue_position
FROM predictions
ANTI JOIN (FROM label_feedback WHERE verdict IN ('approved', 'rejected')) USING (message_id)
WHERE min_confidence < 0.5
"""

PREDICTION_DRIFT = f"""
WITH baseline AS (
    SELECT level, label, n_rows / sum(n_rows) OVER (PARTITION BY level) AS expected
    FROM ({LABEL_COUNTS})
    WHERE label <> '__MISSING__'
),
predicted AS (
    SELECT week_start, model_version, level, label, count(*) AS n
    FROM (
        SELECT *, unnest(['y2', 'y3', 'y4']) AS level, unnest([y2_pred, y3_pred, y4_pred]) AS label
        FROM ({LOG_ENTRIES})
    )
    GROUP BY ALL
),
totals AS (SELECT week_start, model_version, level, sum(n) AS total FROM predicted GROUP BY ALL),
expected AS (SELECT * EXCLUDE (total) FROM totals JOIN baseline USING (level))
SELECT week_start, model_version, level, total::BIGINT AS n_predictions,
       coalesce(sum(n) FILTER (expected.expected IS NULL), 0)::BIGINT AS n_unseen,
       CASE WHEN count(expected.expected) > 0
            THEN sum(abs(coalesce(n / total, 0) - coalesce(expected.expected, 0))) / 2
       END AS label_distance
FROM predicted
FULL JOIN expected USING (week_start, model_version, level, label)
JOIN totals USING (week_start, model_version, level)
GROUP BY week_start, model_version, level, total
"""

_LABELLED_ENTRIES = f"""(
    SELECT entries.*, y2 AS y2_true, y3 AS y3_true, y4 AS y4_true
    FROM ({LOG_ENTRIES}) AS entries LEFT JOIN ({APPROVED_LABELS}) USING (message_id)
)"""

WEEKLY_PERFORMANCE = f"""
SELECT week_start, model_version, count(*) AS n_predictions, count(y2_true) AS n_labelled,
       avg((y2_true = y2_pred)::INT) AS y2_accuracy,
       avg(score) FILTER (y2_true IS NOT NULL) AS chained_accuracy
FROM ({build_scoring_sql(_LABELLED_ENTRIES)})
GROUP BY ALL
"""

RETRAINING_ALERTS = f"""
SELECT week_start, model_version, 'drift' AS reason, label_distance AS observed,
       n_predictions AS n_rows
FROM ({PREDICTION_DRIFT})
WHERE level = 'y2' AND round(label_distance, 9) > 0.15 AND n_predictions >= 10
UNION ALL
SELECT week_start, model_version, 'performance', chained_accuracy, n_labelled
FROM ({WEEKLY_PERFORMANCE})
WHERE round(chained_accuracy, 9) < 0.65 AND n_labelled >= 10
"""

UNSEEN_PATHS = f"""
WITH trained AS (
    SELECT DISTINCT unnest(['y3', 'y4']) AS child_level,
           unnest([y2, y3]) AS parent_label, unnest([y3, y4]) AS child_label
    FROM ({NORMALIZED_LABELS})
),
served AS (
    SELECT model_version, n_entries, unnest(['y3', 'y4']) AS child_level,
           unnest([y2_pred, y3_pred]) AS parent_label, unnest([y3_pred, y4_pred]) AS child_label
    FROM (SELECT *, count(*) OVER (PARTITION BY model_version) AS n_entries FROM ({LOG_ENTRIES}))
),
unseen AS (
    SELECT model_version, child_level, parent_label, child_label,
           count(*) AS n_predictions, count(*) / any_value(n_entries) AS share
    FROM served
    ANTI JOIN (FROM trained WHERE '__MISSING__' NOT IN (parent_label, child_label))
        USING (child_level, parent_label, child_label)
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM trained
    WHERE trained.child_level = unseen.child_level AND trained.child_label = unseen.child_label
) AS child_known
FROM unseen
"""

REVIEW_AGREEMENT = f"""
WITH approved AS (
    SELECT DISTINCT feedback_id, message_id,
           {normalize_label_sql("type_2")} AS y2, {normalize_label_sql("type_3")} AS y3, {normalize_label_sql("type_4")} AS y4
    FROM label_feedback
    WHERE message_id IS NOT NULL AND verdict = 'approved' AND {trim_sql("type_2")} <> ''
),
votes AS (
    FROM approved UNPIVOT (label FOR level IN (y2, y3, y4))
    WHERE label <> '__MISSING__'
    QUALIFY count(*) OVER (PARTITION BY message_id, level) > 1
),
compared AS (
    SELECT level, avg((own.label = other.label)::INT) AS with_any,
           avg((own.label = other.label)::INT) FILTER (own.message_id = other.message_id)
               AS with_panel
    FROM votes AS own JOIN votes AS other USING (level)
    WHERE own.feedback_id <> other.feedback_id
    GROUP BY level, own.feedback_id
)
SELECT level, count(*) AS n_reviews, avg(with_panel) AS agreement,
       avg(with_any) AS chance_agreement,
       1 - (1 - agreement) / nullif(1 - chance_agreement, 0) AS alpha
FROM compared
GROUP BY level
"""
