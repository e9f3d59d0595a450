"""DuckDB SQL equivalents of the monitoring streams' final results."""

from tierwise.queries.evaluation_sql import build_scoring_sql
from tierwise.queries.labels_sql import normalize_label_sql, trim_sql
from tierwise.queries.monitoring_sql import LOG_ENTRIES

DAILY_BANDS = f"""
SELECT prediction_day, model_version, level,
       count(*) FILTER (confidence >= 0.7 AND NOT isnan(confidence)) AS n_high,
       count(*) FILTER (confidence >= 0.4 AND confidence < 0.7) AS n_medium,
       count(*) FILTER (confidence < 0.4) AS n_low,
       count(*) FILTER (confidence IS NULL OR isnan(confidence)) AS n_none,
       count(*) FILTER (confidence < 0.5) AS n_uncertain
FROM (
    SELECT *, unnest(['y2', 'y3', 'y4']) AS level,
           unnest([y2_confidence, y3_confidence, y4_confidence]) AS confidence
    FROM ({LOG_ENTRIES})
)
GROUP BY ALL
"""

_PREDICTION_FEEDBACK_PAIRS = f"""(
    SELECT *, epoch_us(reviewed_at) - epoch_us(prediction_timestamp_utc) AS delay,
           {normalize_label_sql("type_2")} AS y2_true,
           {normalize_label_sql("type_3")} AS y3_true,
           {normalize_label_sql("type_4")} AS y4_true
    FROM ({LOG_ENTRIES}) JOIN (SELECT DISTINCT * FROM label_feedback) USING (message_id)
    WHERE verdict = 'approved' AND {trim_sql("type_2")} <> ''
)"""

MATCHED_FEEDBACK = f"""
SELECT log_id, feedback_id, message_id, model_version, delay // 1000000 AS delay_seconds, score
FROM ({build_scoring_sql(_PREDICTION_FEEDBACK_PAIRS)})
WHERE delay BETWEEN 0 AND 72 * 3600 * 1000000::BIGINT
"""
