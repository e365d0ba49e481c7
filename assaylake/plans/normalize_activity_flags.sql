SELECT activity_id, load_meta_id, page_no, item_pos,
  CASE WHEN standard_flag IN (0, 1) THEN standard_flag END AS standard_flag,
  CASE WHEN potential_duplicate IN (0, 1) THEN potential_duplicate END AS potential_duplicate,
  curated_by IS NOT NULL AS curated
FROM activity_raw
