WITH f AS (
  SELECT 'standard_type' AS field, 'activity_standard_type' AS dict, regexp_replace(standard_type, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value FROM activity_raw
  UNION ALL SELECT 'standard_units' AS field, 'activity_units' AS dict, regexp_replace(standard_units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value FROM activity_raw
  UNION ALL SELECT 'assay_type' AS field, 'assay_type' AS dict, regexp_replace(assay_type, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value FROM activity_raw
  UNION ALL SELECT 'data_validity_comment' AS field, 'data_validity_comment' AS dict, regexp_replace(data_validity_comment, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value FROM activity_raw
  UNION ALL SELECT 'standard_relation' AS field, 'activity_relation' AS dict, regexp_replace(standard_relation, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value FROM activity_raw),
obs AS (SELECT field, dict, value, count(*) AS n FROM f WHERE value IS NOT NULL AND value <> '' GROUP BY field, dict, value)
SELECT field, value,
  CASE WHEN EXISTS (SELECT 1 FROM vocabulary v WHERE v.dictionary = obs.dict AND v.id = obs.value AND v.status = 'active') THEN 'ok'
       WHEN EXISTS (SELECT 1 FROM vocabulary v WHERE v.dictionary = obs.dict AND v.id = obs.value AND v.status = 'deprecated') THEN 'deprecated'
       WHEN EXISTS (SELECT 1 FROM vocabulary v WHERE v.dictionary = obs.dict AND ((v.id = obs.value AND v.status = 'alias') OR list_contains(v.aliases, obs.value))) THEN 'alias'
       ELSE 'new' END AS label,
  n
FROM obs
