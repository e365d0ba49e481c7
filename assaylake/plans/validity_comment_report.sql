WITH c AS (SELECT nullif(regexp_replace(data_validity_comment, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS comment FROM activity_raw),
tot AS (SELECT count(*) AS t FROM c),
cnt AS (SELECT comment, count(*) AS n FROM c GROUP BY comment),
known AS (SELECT DISTINCT regexp_replace(id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k FROM vocabulary WHERE dictionary = 'data_validity_comment' AND status = 'active')
SELECT 'missing' AS section, CAST(NULL AS VARCHAR) AS comment, n, n / t AS ratio FROM cnt, tot WHERE comment IS NULL
UNION ALL
SELECT * FROM (SELECT 'top', comment, n, n / t FROM cnt, tot WHERE comment IS NOT NULL ORDER BY n DESC, comment LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'unknown', comment, n, n / t FROM cnt, tot
  WHERE comment IS NOT NULL AND comment NOT IN (SELECT k FROM known) ORDER BY n DESC, comment LIMIT 10)
