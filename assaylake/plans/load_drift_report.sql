WITH l AS (
  SELECT load_meta_id, min(fetched_at) AS first_, count(*) AS row_count, (count(*) - count(DISTINCT activity_id)) / count(*) AS duplicate_rate,
    quantile_cont(CASE WHEN NOT isnan(pchembl_value) THEN pchembl_value END, 0.95) AS pchembl_p95
  FROM activity_raw GROUP BY 1),
b AS (
  SELECT *, lag(load_meta_id) OVER o AS previous_load, lag(row_count) OVER o AS n, lag(duplicate_rate) OVER o AS d, lag(pchembl_p95) OVER o AS p
  FROM l WINDOW o AS (ORDER BY first_, load_meta_id)),
c AS (
  SELECT load_meta_id, previous_load, row_count, duplicate_rate, pchembl_p95, (row_count - n) / n AS row_count_change,
    duplicate_rate - d AS duplicate_rate_change, abs(pchembl_p95 - p) / nullif(p, 0) AS p95_change FROM b)
SELECT *, CASE WHEN abs(row_count_change) > 0.25 OR abs(duplicate_rate_change) > 0.05 OR p95_change > 0.1 THEN 'warn' ELSE 'pass' END AS status FROM c
