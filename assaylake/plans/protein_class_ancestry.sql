WITH RECURSIVE walk(start, cur, depth, names) AS (
  SELECT protein_class_id, parent_id, 1, [pref_name] FROM protein_class
  UNION ALL
  SELECT w.start, p.parent_id, w.depth + 1, list_prepend(p.pref_name, w.names)
  FROM walk w JOIN protein_class p ON w.cur = p.protein_class_id WHERE w.depth < 64),
ends AS (SELECT * FROM walk w WHERE w.cur IS NULL OR NOT EXISTS (SELECT 1 FROM protein_class p WHERE p.protein_class_id = w.cur))
SELECT e.start AS protein_class_id, e.names AS ancestors, CAST(e.depth AS INTEGER) AS depth,
  e.names = list_filter([pc.l1, pc.l2, pc.l3, pc.l4, pc.l5, pc.l6, pc.l7, pc.l8], lambda x: x IS NOT NULL) AND e.depth = pc.class_level AS consistent
FROM ends e JOIN protein_class pc ON pc.protein_class_id = e.start
