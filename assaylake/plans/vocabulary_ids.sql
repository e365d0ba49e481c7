WITH v AS (SELECT *, count(*) OVER (PARTITION BY dictionary, id) AS copies FROM vocabulary),
ok AS (SELECT * FROM v WHERE NOT (coalesce(regexp_replace(id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') = '') AND copies = 1 AND status IN ('active', 'alias', 'deprecated')),
mr AS (SELECT dictionary, count(DISTINCT release) > 1 AS mixed_release FROM ok GROUP BY dictionary)
SELECT ok.dictionary, id, status, release, mr.mixed_release FROM ok JOIN mr USING (dictionary) WHERE status IN ('active', 'alias')
