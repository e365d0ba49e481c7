WITH a AS (SELECT DISTINCT assay_chembl_id FROM assay_raw),
m AS (
  SELECT * FROM (
    SELECT assay_chembl_id, assay_class_id, l1, l2, l3, pref_name,
      row_number() OVER (PARTITION BY assay_chembl_id, assay_class_id ORDER BY l1 ASC NULLS LAST, l2 ASC NULLS LAST, l3 ASC NULLS LAST, pref_name ASC NULLS LAST) AS _rn
    FROM assay_class_map) WHERE _rn = 1),
c AS (
  SELECT assay_chembl_id,
    list({'assay_class_id': assay_class_id, 'l1': l1, 'l2': l2, 'l3': l3, 'pref_name': pref_name} ORDER BY assay_class_id) AS cls,
    string_agg(CAST(assay_class_id AS VARCHAR), ';' ORDER BY assay_class_id) AS ids
  FROM m GROUP BY assay_chembl_id)
SELECT a.assay_chembl_id, c.cls AS classifications, c.ids AS assay_class_id FROM a LEFT JOIN c USING (assay_chembl_id)
