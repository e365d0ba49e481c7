WITH p AS (SELECT *, lower(regexp_replace(status, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS st, nullif(regexp_replace(source_release, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS rel FROM load_page),
lin AS (
  SELECT load_meta_id, arg_min(entity, page_no) AS entity, arg_min(job_id, page_no) AS job_id, count(*) AS pages,
    sum(records_returned) AS records_fetched, sum(retry_count) AS retry_count,
    CASE WHEN bool_or(st = 'error') THEN 'error' WHEN bool_or(st IS DISTINCT FROM 'success') THEN 'warning' ELSE 'success' END AS status,
    min(started_at) AS request_started_at, max(finished_at) AS request_finished_at, max(ingested_at) AS ingested_at,
    arg_min(rel, page_no) FILTER (WHERE rel IS NOT NULL) AS source_release, count(DISTINCT rel) > 1 AS mixed_release
  FROM p GROUP BY load_meta_id)
SELECT * FROM lin
