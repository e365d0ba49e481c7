WITH comp AS (
  SELECT DISTINCT target_chembl_id, component_id, protein_class_ids FROM target_component WHERE upper(regexp_replace(component_type, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'PROTEIN'),
links AS (SELECT DISTINCT target_chembl_id, unnest(protein_class_ids) AS pcid FROM comp),
j AS (SELECT l.target_chembl_id, p.protein_class_id, p.class_level, p.pref_name, p.protein_class_desc FROM links l JOIN protein_class p ON l.pcid = p.protein_class_id),
firstname AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_chembl_id, pref_name ORDER BY class_level, protein_class_id) AS _rn FROM j) WHERE _rn = 1),
agg AS (
  SELECT target_chembl_id, string_agg(pref_name, '|' ORDER BY class_level, protein_class_id) AS protein_class_list FROM firstname GROUP BY target_chembl_id),
top AS (
  SELECT target_chembl_id, pref_name AS top_name, protein_class_desc AS top_desc FROM (
    SELECT *, row_number() OVER (PARTITION BY target_chembl_id ORDER BY class_level, protein_class_id) AS _rn FROM j) WHERE _rn = 1)
SELECT t.target_chembl_id, agg.protein_class_list, top.top_name AS protein_class_top,
  CASE WHEN (coalesce(regexp_replace(t.protein_class_desc, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') = '') THEN top.top_desc ELSE t.protein_class_desc END AS protein_class_desc
FROM target_raw t LEFT JOIN agg USING (target_chembl_id) LEFT JOIN top USING (target_chembl_id)
