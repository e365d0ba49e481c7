WITH r AS (SELECT activity_id, CAST(dense_rank() OVER (ORDER BY activity_id) - 1 AS BIGINT) AS row_index FROM (SELECT DISTINCT activity_id FROM activity_raw))
SELECT activity_id, 'activity' AS row_subtype, row_index FROM r
