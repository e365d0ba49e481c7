WITH vd AS (
  SELECT cid, description FROM (
    SELECT regexp_replace(id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cid, description,
      row_number() OVER (PARTITION BY regexp_replace(id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ORDER BY id ASC, description ASC NULLS LAST) AS _rn
    FROM vocabulary WHERE dictionary = 'data_validity_comment') WHERE _rn = 1),
a AS (SELECT activity_id, load_meta_id, page_no, item_pos, nullif(regexp_replace(data_validity_comment, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS c FROM activity_raw)
SELECT a.activity_id, a.load_meta_id, a.page_no, a.item_pos, a.c AS data_validity_comment,
  coalesce(vd.description, a.c) AS data_validity_description
FROM a LEFT JOIN vd ON a.c = vd.cid
