WITH g AS (
  SELECT activity_id, count(*) AS n_rows, count(DISTINCT load_meta_id) AS n_loads FROM activity_raw GROUP BY activity_id HAVING count(*) > 1),
d AS (
  SELECT activity_id, count(*) AS nd FROM (SELECT DISTINCT * FROM activity_raw WHERE activity_id IN (SELECT activity_id FROM g)) GROUP BY activity_id)
SELECT g.activity_id, n_rows, n_loads, nd = 1 AS identical FROM g JOIN d USING (activity_id)
