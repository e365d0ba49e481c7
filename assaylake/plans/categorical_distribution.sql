WITH l AS (
  SELECT 'units' AS column_name, regexp_replace(units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM activity_raw
  UNION ALL SELECT 'standard_units' AS column_name, regexp_replace(standard_units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM activity_raw
  UNION ALL SELECT 'relation' AS column_name, regexp_replace(relation, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM activity_raw
  UNION ALL SELECT 'standard_relation' AS column_name, regexp_replace(standard_relation, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM activity_raw
  UNION ALL SELECT 'uo_units' AS column_name, regexp_replace(uo_units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM activity_raw
  UNION ALL SELECT 'qudt_units' AS column_name, regexp_replace(qudt_units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM activity_raw),
b AS (SELECT column_name, CASE WHEN v IS NULL THEN 'null' WHEN v = '' THEN '__empty__' ELSE v END AS value, v FROM l),
c AS (SELECT column_name, value, count(*) AS cnt, count(v) AS filled FROM b GROUP BY column_name, value),
cols AS (SELECT column_name, sum(cnt) AS rows_ FROM c GROUP BY column_name HAVING sum(filled) > 0),
r AS (SELECT column_name, value, cnt, rows_, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value ASC) AS rk FROM c JOIN cols USING (column_name)),
k AS (SELECT column_name, CASE WHEN rk <= 20 THEN value ELSE '__other__' END AS value, sum(cnt) AS cnt, any_value(rows_) AS rows_ FROM r GROUP BY ALL),
o AS (
  SELECT *, round(CAST(cnt AS DECIMAL(38, 12)) / rows_, 6) AS rr,
    value = max(value) OVER (PARTITION BY column_name) AS last_ FROM k)
SELECT column_name, value, cnt AS count,
  CAST(CASE WHEN last_ THEN greatest(0, 1 - coalesce(sum(CASE WHEN NOT last_ THEN rr END) OVER (PARTITION BY column_name), 0)) ELSE rr END AS DOUBLE) AS ratio
FROM o
