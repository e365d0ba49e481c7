WITH cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, load_meta_id DESC, page_no DESC, item_pos DESC, assay_chembl_id DESC NULLS LAST, molecule_chembl_id DESC NULLS LAST, target_chembl_id DESC NULLS LAST, document_chembl_id DESC NULLS LAST, testitem_chembl_id DESC NULLS LAST, parent_molecule_chembl_id DESC NULLS LAST) AS _rn
    FROM activity_raw) WHERE _rn = 1),
t AS (
SELECT 'assay_chembl_id' AS column_name, count(assay_chembl_id) AS total,
  count(*) FILTER (WHERE regexp_full_match(assay_chembl_id, 'CHEMBL[0-9]+')) AS valid FROM cur UNION ALL
SELECT 'molecule_chembl_id' AS column_name, count(molecule_chembl_id) AS total,
  count(*) FILTER (WHERE regexp_full_match(molecule_chembl_id, 'CHEMBL[0-9]+')) AS valid FROM cur UNION ALL
SELECT 'target_chembl_id' AS column_name, count(target_chembl_id) AS total,
  count(*) FILTER (WHERE regexp_full_match(target_chembl_id, 'CHEMBL[0-9]+')) AS valid FROM cur UNION ALL
SELECT 'document_chembl_id' AS column_name, count(document_chembl_id) AS total,
  count(*) FILTER (WHERE regexp_full_match(document_chembl_id, 'CHEMBL[0-9]+')) AS valid FROM cur UNION ALL
SELECT 'testitem_chembl_id' AS column_name, count(testitem_chembl_id) AS total,
  count(*) FILTER (WHERE regexp_full_match(testitem_chembl_id, 'CHEMBL[0-9]+')) AS valid FROM cur UNION ALL
SELECT 'parent_molecule_chembl_id' AS column_name, count(parent_molecule_chembl_id) AS total,
  count(*) FILTER (WHERE regexp_full_match(parent_molecule_chembl_id, 'CHEMBL[0-9]+')) AS valid FROM cur)
SELECT column_name, total, valid, total - valid AS invalid, CASE WHEN total = 0 THEN NULL ELSE (total - valid) / total END AS invalid_ratio FROM t
