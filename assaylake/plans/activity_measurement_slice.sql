WITH cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, load_meta_id DESC, page_no DESC, item_pos DESC, assay_chembl_id DESC NULLS LAST, molecule_chembl_id DESC NULLS LAST, standard_type DESC NULLS LAST, standard_relation DESC NULLS LAST, standard_value DESC NULLS LAST, standard_units DESC NULLS LAST) AS _rn
    FROM activity_raw) WHERE _rn = 1),
allowed AS (SELECT DISTINCT id FROM vocabulary WHERE dictionary = 'activity_standard_type' AND status = 'active'),
x AS (
  SELECT activity_id, (CASE WHEN regexp_full_match(upper(regexp_replace(assay_chembl_id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(assay_chembl_id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END) AS assay_chembl_id, (CASE WHEN regexp_full_match(upper(regexp_replace(molecule_chembl_id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(molecule_chembl_id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END) AS molecule_chembl_id,
    regexp_replace(standard_type, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS st, (CASE WHEN regexp_replace(standard_relation, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('=', '<', '>', '~') THEN regexp_replace(standard_relation, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') WHEN regexp_replace(standard_relation, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '≠' THEN '~' END) AS standard_relation, (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(standard_value, '(,|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])+', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) >= 0 THEN TRY_CAST(regexp_extract(regexp_replace(standard_value, '(,|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])+', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END) AS standard_value,
    (CASE lower(regexp_replace(standard_units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'nanomolar' THEN 'nM' WHEN 'nmol' THEN 'nM' WHEN 'nm' THEN 'nM' WHEN 'µm' THEN 'μM' WHEN 'um' THEN 'μM' WHEN 'micromolar' THEN 'μM' WHEN 'microm' THEN 'μM' WHEN 'umol' THEN 'μM' WHEN 'millimolar' THEN 'mM' WHEN 'millim' THEN 'mM' WHEN 'mmol' THEN 'mM' WHEN 'percent' THEN '%' WHEN 'pct' THEN '%' WHEN 'ratios' THEN 'ratio' ELSE regexp_replace(standard_units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END) AS standard_units
  FROM cur)
SELECT activity_id, assay_chembl_id, molecule_chembl_id,
  CASE WHEN st IN (SELECT id FROM allowed) THEN st END AS standard_type,
  standard_relation, standard_value, standard_units, sha256(CAST(activity_id AS VARCHAR)) AS id_hash
FROM x WHERE assay_chembl_id IS NOT NULL AND molecule_chembl_id IS NOT NULL
