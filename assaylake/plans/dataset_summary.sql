WITH cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, load_meta_id DESC, page_no DESC, item_pos DESC) AS _rn
    FROM activity_raw) WHERE _rn = 1)
SELECT count(*) AS row_count, 50 AS column_count, count(DISTINCT sha256(CAST(activity_id AS VARCHAR))) AS distinct_hashes,
  0 AS null_hashes, arg_min(sha256(CAST(activity_id AS VARCHAR)), activity_id) AS first_hash FROM cur
