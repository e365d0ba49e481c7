WITH refs AS (
  SELECT 'activity_raw' AS child_table, 'assay_chembl_id' AS column_name, 'assay_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(assay_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(assay_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM activity_raw
  UNION ALL SELECT 'activity_raw' AS child_table, 'molecule_chembl_id' AS column_name, 'molecule_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(molecule_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(molecule_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM activity_raw
  UNION ALL SELECT 'activity_raw' AS child_table, 'parent_molecule_chembl_id' AS column_name, 'molecule_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(parent_molecule_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(parent_molecule_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM activity_raw
  UNION ALL SELECT 'activity_raw' AS child_table, 'target_chembl_id' AS column_name, 'target_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(target_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(target_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM activity_raw
  UNION ALL SELECT 'activity_raw' AS child_table, 'document_chembl_id' AS column_name, 'document_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(document_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(document_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM activity_raw
  UNION ALL SELECT 'activity_raw' AS child_table, 'record_id' AS column_name, 'compound_record' AS parent_table, CAST(record_id AS VARCHAR) AS id FROM activity_raw
  UNION ALL SELECT 'assay_raw' AS child_table, 'target_chembl_id' AS column_name, 'target_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(target_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(target_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM assay_raw
  UNION ALL SELECT 'assay_raw' AS child_table, 'document_chembl_id' AS column_name, 'document_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(document_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(document_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM assay_raw
  UNION ALL SELECT 'molecule_raw' AS child_table, 'parent_chembl_id' AS column_name, 'molecule_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(molecule_hierarchy.parent_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(molecule_hierarchy.parent_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM molecule_raw),
landed AS (
  SELECT 'assay_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(assay_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(assay_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM assay_raw
  UNION SELECT 'molecule_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(molecule_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(molecule_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM molecule_raw
  UNION SELECT 'target_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(target_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(target_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM target_raw
  UNION SELECT 'document_raw' AS parent_table, CASE WHEN regexp_full_match(upper(regexp_replace(document_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(document_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM document_raw
  UNION SELECT 'compound_record' AS parent_table, CAST(record_id AS VARCHAR) AS id FROM compound_record),
kept AS (SELECT DISTINCT CASE WHEN regexp_full_match(upper(regexp_replace(molecule_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(molecule_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS id FROM (
WITH d AS (SELECT DISTINCT molecule_chembl_id, fetched_at, molecule_structures, molecule_properties FROM molecule_raw),
k AS (
  SELECT molecule_chembl_id, fetched_at, nullif(regexp_replace(upper(struct_extract(molecule_structures, 'standard_inchi_key')), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS key, struct_extract(molecule_structures, 'canonical_smiles') AS smiles,
    CAST(struct_extract(molecule_structures, 'canonical_smiles') IS NOT NULL AS INT) + CAST(struct_extract(molecule_properties, 'full_mwt') IS NOT NULL AS INT) + CAST(struct_extract(molecule_properties, 'alogp') IS NOT NULL AS INT) AS filled
  FROM d)
SELECT molecule_chembl_id, fetched_at, key AS standard_inchi_key FROM (
  SELECT *, row_number() OVER (PARTITION BY coalesce('key:' || key, 'id:' || molecule_chembl_id)
    ORDER BY filled DESC, smiles DESC NULLS LAST, molecule_chembl_id ASC, fetched_at DESC) AS _rn FROM k) WHERE _rn = 1
)),
r AS (
  SELECT refs.*, landed.id IS NULL AS missing, parent_table = 'molecule_raw' AND landed.id IS NOT NULL AND kept.id IS NULL AS merged
  FROM refs LEFT JOIN landed USING (parent_table, id) LEFT JOIN kept ON kept.id = refs.id)
SELECT child_table, column_name, parent_table, count(DISTINCT id) AS referenced_ids,
  count(DISTINCT id) FILTER (missing) AS missing_ids, count(id) FILTER (missing) AS missing_rows, count(DISTINCT id) FILTER (merged) AS merged_ids
FROM r GROUP BY ALL
