WITH cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, load_meta_id DESC, page_no DESC, item_pos DESC, standard_value DESC NULLS LAST) AS _rn
    FROM activity_raw) WHERE _rn = 1)
SELECT activity_id, standard_value FROM cur WHERE activity_id IN (SELECT DISTINCT activity_id FROM activity_raw ORDER BY activity_id LIMIT 1000)
