WITH v AS (SELECT *, count(*) OVER (PARTITION BY dictionary, id) AS copies FROM vocabulary)
SELECT dictionary, id, 'blank_id' AS rule FROM v WHERE (coalesce(regexp_replace(id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') = '')
UNION ALL SELECT dictionary, id, 'repeated_id' FROM v WHERE copies > 1
UNION ALL SELECT dictionary, id, 'unknown_status' FROM v WHERE status IS NULL OR status NOT IN ('active', 'alias', 'deprecated')
