WITH rel AS (SELECT load_meta_id, page_no, nullif(regexp_replace(source_release, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS r FROM load_page),
u AS (
  SELECT a.activity_id, a.fetched_at FROM activity_raw a JOIN rel ON a.load_meta_id = rel.load_meta_id AND a.page_no = rel.page_no
  WHERE rel.r = 'r35' AND a.fetched_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 86400 SECOND
    AND a.fetched_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
h AS (SELECT activity_id, max(fetched_at) AS m FROM u GROUP BY activity_id)
SELECT i.activity_id, h.m IS NOT NULL AS cache_hit, h.m AS cached_fetched_at
FROM (SELECT DISTINCT activity_id FROM activity_raw) i LEFT JOIN h USING (activity_id)
