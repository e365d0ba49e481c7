WITH req AS (
  SELECT load_meta_id, page_no, max(records_returned) AS reported, bool_or(lower(regexp_replace(status, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) <> 'error') AS answered
  FROM load_page WHERE lower(regexp_replace(entity, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) = 'activity' GROUP BY ALL),
got AS (SELECT load_meta_id, page_no, count(DISTINCT item_pos) AS landed FROM activity_raw GROUP BY ALL),
p AS (
  SELECT load_meta_id, page_no, coalesce(reported, 0) AS reported, coalesce(landed, 0) AS landed,
    coalesce(landed, 0) > 0 OR coalesce(answered, false) AS served
  FROM req FULL JOIN got USING (load_meta_id, page_no)),
numbers AS (SELECT load_meta_id, unnest(range(0, max(page_no) + 1)) AS page_no FROM p GROUP BY load_meta_id),
missing AS (SELECT load_meta_id, count(*) AS n FROM numbers ANTI JOIN (SELECT * FROM p WHERE served) USING (load_meta_id, page_no) GROUP BY 1),
l AS (
  SELECT load_meta_id, count(*) AS pages, CAST(sum(reported) AS BIGINT) AS reported_records, CAST(sum(landed) AS BIGINT) AS landed_records,
    count(*) FILTER (reported <> landed) AS mismatched_pages FROM p GROUP BY 1)
SELECT l.*, coalesce(n, 0) AS missing_pages, mismatched_pages = 0 AND coalesce(n, 0) = 0 AS complete
FROM l LEFT JOIN missing USING (load_meta_id)
