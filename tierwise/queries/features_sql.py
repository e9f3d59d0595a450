"""DuckDB SQL for parent one-hot encoding. DuckDB lacks the normalization the term queries need."""

from tierwise.queries.labels_sql import CLASS_WEIGHTS

PARENT_BLOCKS = f"""
WITH classes AS ({CLASS_WEIGHTS}),
parents AS (
    SELECT case_id, model, unnest(['true', 'predicted']) AS origin,
           unnest([y2_true, y2_pred]) AS y2, unnest([y3_true, y3_pred]) AS y3,
           array(SELECT label FROM classes WHERE level = 'y2' ORDER BY label) AS y2_classes,
           array(SELECT label FROM classes WHERE level = 'y3' ORDER BY label) AS y3_classes
    FROM label_chains
)
SELECT case_id, model, origin,
       [(name = y2)::INT FOR name IN y2_classes] AS y2_block,
       [(name = y3)::INT FOR name IN y3_classes] AS y3_block
FROM parents
"""
