WITH r AS (SELECT activity_id, CAST(dense_rank() OVER (ORDER BY activity_id) - 1 AS BIGINT) AS row_index FROM (SELECT DISTINCT activity_id FROM activity_raw))
SELECT activity_id, row_index,
  sha256(concat_ws(chr(31), CAST(activity_id AS VARCHAR), 'activity', CAST(row_index AS VARCHAR))) AS hash_business_key
FROM r
