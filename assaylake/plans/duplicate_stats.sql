WITH s AS (
SELECT 'activity_raw' AS table_name, (SELECT count(*) FROM activity_raw) AS total,
  (SELECT count(DISTINCT activity_id) + max(CASE WHEN activity_id IS NULL THEN 1 ELSE 0 END) FROM activity_raw) AS distinct_keys,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_raw)) AS distinct_rows
UNION ALL
SELECT 'assay_raw' AS table_name, (SELECT count(*) FROM assay_raw) AS total,
  (SELECT count(DISTINCT assay_chembl_id) + max(CASE WHEN assay_chembl_id IS NULL THEN 1 ELSE 0 END) FROM assay_raw) AS distinct_keys,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM assay_raw)) AS distinct_rows
UNION ALL
SELECT 'molecule_raw' AS table_name, (SELECT count(*) FROM molecule_raw) AS total,
  (SELECT count(DISTINCT molecule_chembl_id) + max(CASE WHEN molecule_chembl_id IS NULL THEN 1 ELSE 0 END) FROM molecule_raw) AS distinct_keys,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM molecule_raw)) AS distinct_rows
UNION ALL
SELECT 'document_raw' AS table_name, (SELECT count(*) FROM document_raw) AS total,
  (SELECT count(DISTINCT document_chembl_id) + max(CASE WHEN document_chembl_id IS NULL THEN 1 ELSE 0 END) FROM document_raw) AS distinct_keys,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM document_raw)) AS distinct_rows
UNION ALL
SELECT 'target_raw' AS table_name, (SELECT count(*) FROM target_raw) AS total,
  (SELECT count(DISTINCT target_chembl_id) + max(CASE WHEN target_chembl_id IS NULL THEN 1 ELSE 0 END) FROM target_raw) AS distinct_keys,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM target_raw)) AS distinct_rows)
SELECT table_name, total, distinct_keys, total - distinct_keys AS duplicates,
  CASE WHEN total = 0 THEN 0.0 ELSE (total - distinct_keys) / total END AS duplicate_ratio, distinct_rows FROM s
