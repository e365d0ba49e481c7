WITH v AS (SELECT CASE WHEN NOT isnan(CAST(activity_id AS DOUBLE)) THEN CAST(activity_id AS DOUBLE) END AS x0, CASE WHEN NOT isnan(CAST(assay_tax_id AS DOUBLE)) THEN CAST(assay_tax_id AS DOUBLE) END AS x1, CASE WHEN NOT isnan(CAST(item_pos AS DOUBLE)) THEN CAST(item_pos AS DOUBLE) END AS x2, CASE WHEN NOT isnan(CAST(page_no AS DOUBLE)) THEN CAST(page_no AS DOUBLE) END AS x3, CASE WHEN NOT isnan(CAST(pchembl_value AS DOUBLE)) THEN CAST(pchembl_value AS DOUBLE) END AS x4, CASE WHEN NOT isnan(CAST(potential_duplicate AS DOUBLE)) THEN CAST(potential_duplicate AS DOUBLE) END AS x5, CASE WHEN NOT isnan(CAST(record_id AS DOUBLE)) THEN CAST(record_id AS DOUBLE) END AS x6, CASE WHEN NOT isnan(CAST(src_id AS DOUBLE)) THEN CAST(src_id AS DOUBLE) END AS x7, CASE WHEN NOT isnan(CAST(standard_flag AS DOUBLE)) THEN CAST(standard_flag AS DOUBLE) END AS x8, CASE WHEN NOT isnan(CAST(target_tax_id AS DOUBLE)) THEN CAST(target_tax_id AS DOUBLE) END AS x9 FROM activity_raw)
SELECT 'activity_id' AS feature, 'activity_id' AS other, CASE WHEN count(*) FILTER (WHERE x0 IS NOT NULL AND x0 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x0 END) > 0 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x0 END) > 0 THEN corr(x0, x0) END AS correlation FROM v
UNION ALL
SELECT 'activity_id' AS feature, 'assay_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x0 IS NOT NULL AND x1 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x0 END) > 0 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x1 END) > 0 THEN corr(x0, x1) END AS correlation FROM v
UNION ALL
SELECT 'activity_id' AS feature, 'item_pos' AS other, CASE WHEN count(*) FILTER (WHERE x0 IS NOT NULL AND x2 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x0 END) > 0 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x2 END) > 0 THEN corr(x0, x2) END AS correlation FROM v
UNION ALL
SELECT 'activity_id' AS feature, 'page_no' AS other, CASE WHEN count(*) FILTER (WHERE x0 IS NOT NULL AND x3 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x0 END) > 0 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x3 END) > 0 THEN corr(x0, x3) END AS correlation FROM v
UNION ALL
SELECT 'activity_id' AS feature, 'pchembl_value' AS other, CASE WHEN count(*) FILTER (WHERE x0 IS NOT NULL AND x4 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x0 END) > 0 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x4 END) > 0 THEN corr(x0, x4) END AS correlation FROM v
UNION ALL
SELECT 'activity_id' AS feature, 'potential_duplicate' AS other, CASE WHEN count(*) FILTER (WHERE x0 IS NOT NULL AND x5 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x0 END) > 0 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x5 END) > 0 THEN corr(x0, x5) END AS correlation FROM v
UNION ALL
SELECT 'activity_id' AS feature, 'record_id' AS other, CASE WHEN count(*) FILTER (WHERE x0 IS NOT NULL AND x6 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x0 END) > 0 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x6 END) > 0 THEN corr(x0, x6) END AS correlation FROM v
UNION ALL
SELECT 'activity_id' AS feature, 'src_id' AS other, CASE WHEN count(*) FILTER (WHERE x0 IS NOT NULL AND x7 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x0 END) > 0 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x7 END) > 0 THEN corr(x0, x7) END AS correlation FROM v
UNION ALL
SELECT 'activity_id' AS feature, 'standard_flag' AS other, CASE WHEN count(*) FILTER (WHERE x0 IS NOT NULL AND x8 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x0 END) > 0 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x8 END) > 0 THEN corr(x0, x8) END AS correlation FROM v
UNION ALL
SELECT 'activity_id' AS feature, 'target_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x0 IS NOT NULL AND x9 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x0 END) > 0 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x9 END) > 0 THEN corr(x0, x9) END AS correlation FROM v
UNION ALL
SELECT 'assay_tax_id' AS feature, 'activity_id' AS other, CASE WHEN count(*) FILTER (WHERE x1 IS NOT NULL AND x0 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x1 END) > 0 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x0 END) > 0 THEN corr(x1, x0) END AS correlation FROM v
UNION ALL
SELECT 'assay_tax_id' AS feature, 'assay_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x1 IS NOT NULL AND x1 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x1 END) > 0 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x1 END) > 0 THEN corr(x1, x1) END AS correlation FROM v
UNION ALL
SELECT 'assay_tax_id' AS feature, 'item_pos' AS other, CASE WHEN count(*) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x1 END) > 0 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x2 END) > 0 THEN corr(x1, x2) END AS correlation FROM v
UNION ALL
SELECT 'assay_tax_id' AS feature, 'page_no' AS other, CASE WHEN count(*) FILTER (WHERE x1 IS NOT NULL AND x3 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x1 END) > 0 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x3 END) > 0 THEN corr(x1, x3) END AS correlation FROM v
UNION ALL
SELECT 'assay_tax_id' AS feature, 'pchembl_value' AS other, CASE WHEN count(*) FILTER (WHERE x1 IS NOT NULL AND x4 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x1 END) > 0 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x4 END) > 0 THEN corr(x1, x4) END AS correlation FROM v
UNION ALL
SELECT 'assay_tax_id' AS feature, 'potential_duplicate' AS other, CASE WHEN count(*) FILTER (WHERE x1 IS NOT NULL AND x5 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x1 END) > 0 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x5 END) > 0 THEN corr(x1, x5) END AS correlation FROM v
UNION ALL
SELECT 'assay_tax_id' AS feature, 'record_id' AS other, CASE WHEN count(*) FILTER (WHERE x1 IS NOT NULL AND x6 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x1 END) > 0 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x6 END) > 0 THEN corr(x1, x6) END AS correlation FROM v
UNION ALL
SELECT 'assay_tax_id' AS feature, 'src_id' AS other, CASE WHEN count(*) FILTER (WHERE x1 IS NOT NULL AND x7 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x1 END) > 0 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x7 END) > 0 THEN corr(x1, x7) END AS correlation FROM v
UNION ALL
SELECT 'assay_tax_id' AS feature, 'standard_flag' AS other, CASE WHEN count(*) FILTER (WHERE x1 IS NOT NULL AND x8 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x1 END) > 0 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x8 END) > 0 THEN corr(x1, x8) END AS correlation FROM v
UNION ALL
SELECT 'assay_tax_id' AS feature, 'target_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x1 IS NOT NULL AND x9 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x1 END) > 0 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x9 END) > 0 THEN corr(x1, x9) END AS correlation FROM v
UNION ALL
SELECT 'item_pos' AS feature, 'activity_id' AS other, CASE WHEN count(*) FILTER (WHERE x2 IS NOT NULL AND x0 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x2 END) > 0 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x0 END) > 0 THEN corr(x2, x0) END AS correlation FROM v
UNION ALL
SELECT 'item_pos' AS feature, 'assay_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x2 IS NOT NULL AND x1 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x2 END) > 0 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x1 END) > 0 THEN corr(x2, x1) END AS correlation FROM v
UNION ALL
SELECT 'item_pos' AS feature, 'item_pos' AS other, CASE WHEN count(*) FILTER (WHERE x2 IS NOT NULL AND x2 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x2 END) > 0 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x2 END) > 0 THEN corr(x2, x2) END AS correlation FROM v
UNION ALL
SELECT 'item_pos' AS feature, 'page_no' AS other, CASE WHEN count(*) FILTER (WHERE x2 IS NOT NULL AND x3 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x2 END) > 0 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x3 END) > 0 THEN corr(x2, x3) END AS correlation FROM v
UNION ALL
SELECT 'item_pos' AS feature, 'pchembl_value' AS other, CASE WHEN count(*) FILTER (WHERE x2 IS NOT NULL AND x4 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x2 END) > 0 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x4 END) > 0 THEN corr(x2, x4) END AS correlation FROM v
UNION ALL
SELECT 'item_pos' AS feature, 'potential_duplicate' AS other, CASE WHEN count(*) FILTER (WHERE x2 IS NOT NULL AND x5 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x2 END) > 0 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x5 END) > 0 THEN corr(x2, x5) END AS correlation FROM v
UNION ALL
SELECT 'item_pos' AS feature, 'record_id' AS other, CASE WHEN count(*) FILTER (WHERE x2 IS NOT NULL AND x6 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x2 END) > 0 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x6 END) > 0 THEN corr(x2, x6) END AS correlation FROM v
UNION ALL
SELECT 'item_pos' AS feature, 'src_id' AS other, CASE WHEN count(*) FILTER (WHERE x2 IS NOT NULL AND x7 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x2 END) > 0 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x7 END) > 0 THEN corr(x2, x7) END AS correlation FROM v
UNION ALL
SELECT 'item_pos' AS feature, 'standard_flag' AS other, CASE WHEN count(*) FILTER (WHERE x2 IS NOT NULL AND x8 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x2 END) > 0 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x8 END) > 0 THEN corr(x2, x8) END AS correlation FROM v
UNION ALL
SELECT 'item_pos' AS feature, 'target_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x2 IS NOT NULL AND x9 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x2 END) > 0 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x9 END) > 0 THEN corr(x2, x9) END AS correlation FROM v
UNION ALL
SELECT 'page_no' AS feature, 'activity_id' AS other, CASE WHEN count(*) FILTER (WHERE x3 IS NOT NULL AND x0 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x3 END) > 0 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x0 END) > 0 THEN corr(x3, x0) END AS correlation FROM v
UNION ALL
SELECT 'page_no' AS feature, 'assay_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x3 IS NOT NULL AND x1 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x3 END) > 0 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x1 END) > 0 THEN corr(x3, x1) END AS correlation FROM v
UNION ALL
SELECT 'page_no' AS feature, 'item_pos' AS other, CASE WHEN count(*) FILTER (WHERE x3 IS NOT NULL AND x2 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x3 END) > 0 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x2 END) > 0 THEN corr(x3, x2) END AS correlation FROM v
UNION ALL
SELECT 'page_no' AS feature, 'page_no' AS other, CASE WHEN count(*) FILTER (WHERE x3 IS NOT NULL AND x3 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x3 END) > 0 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x3 END) > 0 THEN corr(x3, x3) END AS correlation FROM v
UNION ALL
SELECT 'page_no' AS feature, 'pchembl_value' AS other, CASE WHEN count(*) FILTER (WHERE x3 IS NOT NULL AND x4 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x3 END) > 0 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x4 END) > 0 THEN corr(x3, x4) END AS correlation FROM v
UNION ALL
SELECT 'page_no' AS feature, 'potential_duplicate' AS other, CASE WHEN count(*) FILTER (WHERE x3 IS NOT NULL AND x5 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x3 END) > 0 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x5 END) > 0 THEN corr(x3, x5) END AS correlation FROM v
UNION ALL
SELECT 'page_no' AS feature, 'record_id' AS other, CASE WHEN count(*) FILTER (WHERE x3 IS NOT NULL AND x6 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x3 END) > 0 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x6 END) > 0 THEN corr(x3, x6) END AS correlation FROM v
UNION ALL
SELECT 'page_no' AS feature, 'src_id' AS other, CASE WHEN count(*) FILTER (WHERE x3 IS NOT NULL AND x7 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x3 END) > 0 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x7 END) > 0 THEN corr(x3, x7) END AS correlation FROM v
UNION ALL
SELECT 'page_no' AS feature, 'standard_flag' AS other, CASE WHEN count(*) FILTER (WHERE x3 IS NOT NULL AND x8 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x3 END) > 0 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x8 END) > 0 THEN corr(x3, x8) END AS correlation FROM v
UNION ALL
SELECT 'page_no' AS feature, 'target_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x3 IS NOT NULL AND x9 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x3 END) > 0 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x9 END) > 0 THEN corr(x3, x9) END AS correlation FROM v
UNION ALL
SELECT 'pchembl_value' AS feature, 'activity_id' AS other, CASE WHEN count(*) FILTER (WHERE x4 IS NOT NULL AND x0 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x4 END) > 0 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x0 END) > 0 THEN corr(x4, x0) END AS correlation FROM v
UNION ALL
SELECT 'pchembl_value' AS feature, 'assay_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x4 IS NOT NULL AND x1 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x4 END) > 0 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x1 END) > 0 THEN corr(x4, x1) END AS correlation FROM v
UNION ALL
SELECT 'pchembl_value' AS feature, 'item_pos' AS other, CASE WHEN count(*) FILTER (WHERE x4 IS NOT NULL AND x2 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x4 END) > 0 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x2 END) > 0 THEN corr(x4, x2) END AS correlation FROM v
UNION ALL
SELECT 'pchembl_value' AS feature, 'page_no' AS other, CASE WHEN count(*) FILTER (WHERE x4 IS NOT NULL AND x3 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x4 END) > 0 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x3 END) > 0 THEN corr(x4, x3) END AS correlation FROM v
UNION ALL
SELECT 'pchembl_value' AS feature, 'pchembl_value' AS other, CASE WHEN count(*) FILTER (WHERE x4 IS NOT NULL AND x4 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x4 END) > 0 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x4 END) > 0 THEN corr(x4, x4) END AS correlation FROM v
UNION ALL
SELECT 'pchembl_value' AS feature, 'potential_duplicate' AS other, CASE WHEN count(*) FILTER (WHERE x4 IS NOT NULL AND x5 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x4 END) > 0 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x5 END) > 0 THEN corr(x4, x5) END AS correlation FROM v
UNION ALL
SELECT 'pchembl_value' AS feature, 'record_id' AS other, CASE WHEN count(*) FILTER (WHERE x4 IS NOT NULL AND x6 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x4 END) > 0 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x6 END) > 0 THEN corr(x4, x6) END AS correlation FROM v
UNION ALL
SELECT 'pchembl_value' AS feature, 'src_id' AS other, CASE WHEN count(*) FILTER (WHERE x4 IS NOT NULL AND x7 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x4 END) > 0 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x7 END) > 0 THEN corr(x4, x7) END AS correlation FROM v
UNION ALL
SELECT 'pchembl_value' AS feature, 'standard_flag' AS other, CASE WHEN count(*) FILTER (WHERE x4 IS NOT NULL AND x8 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x4 END) > 0 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x8 END) > 0 THEN corr(x4, x8) END AS correlation FROM v
UNION ALL
SELECT 'pchembl_value' AS feature, 'target_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x4 IS NOT NULL AND x9 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x4 END) > 0 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x9 END) > 0 THEN corr(x4, x9) END AS correlation FROM v
UNION ALL
SELECT 'potential_duplicate' AS feature, 'activity_id' AS other, CASE WHEN count(*) FILTER (WHERE x5 IS NOT NULL AND x0 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x5 END) > 0 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x0 END) > 0 THEN corr(x5, x0) END AS correlation FROM v
UNION ALL
SELECT 'potential_duplicate' AS feature, 'assay_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x5 IS NOT NULL AND x1 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x5 END) > 0 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x1 END) > 0 THEN corr(x5, x1) END AS correlation FROM v
UNION ALL
SELECT 'potential_duplicate' AS feature, 'item_pos' AS other, CASE WHEN count(*) FILTER (WHERE x5 IS NOT NULL AND x2 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x5 END) > 0 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x2 END) > 0 THEN corr(x5, x2) END AS correlation FROM v
UNION ALL
SELECT 'potential_duplicate' AS feature, 'page_no' AS other, CASE WHEN count(*) FILTER (WHERE x5 IS NOT NULL AND x3 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x5 END) > 0 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x3 END) > 0 THEN corr(x5, x3) END AS correlation FROM v
UNION ALL
SELECT 'potential_duplicate' AS feature, 'pchembl_value' AS other, CASE WHEN count(*) FILTER (WHERE x5 IS NOT NULL AND x4 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x5 END) > 0 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x4 END) > 0 THEN corr(x5, x4) END AS correlation FROM v
UNION ALL
SELECT 'potential_duplicate' AS feature, 'potential_duplicate' AS other, CASE WHEN count(*) FILTER (WHERE x5 IS NOT NULL AND x5 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x5 END) > 0 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x5 END) > 0 THEN corr(x5, x5) END AS correlation FROM v
UNION ALL
SELECT 'potential_duplicate' AS feature, 'record_id' AS other, CASE WHEN count(*) FILTER (WHERE x5 IS NOT NULL AND x6 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x5 END) > 0 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x6 END) > 0 THEN corr(x5, x6) END AS correlation FROM v
UNION ALL
SELECT 'potential_duplicate' AS feature, 'src_id' AS other, CASE WHEN count(*) FILTER (WHERE x5 IS NOT NULL AND x7 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x5 END) > 0 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x7 END) > 0 THEN corr(x5, x7) END AS correlation FROM v
UNION ALL
SELECT 'potential_duplicate' AS feature, 'standard_flag' AS other, CASE WHEN count(*) FILTER (WHERE x5 IS NOT NULL AND x8 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x5 END) > 0 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x8 END) > 0 THEN corr(x5, x8) END AS correlation FROM v
UNION ALL
SELECT 'potential_duplicate' AS feature, 'target_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x5 IS NOT NULL AND x9 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x5 END) > 0 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x9 END) > 0 THEN corr(x5, x9) END AS correlation FROM v
UNION ALL
SELECT 'record_id' AS feature, 'activity_id' AS other, CASE WHEN count(*) FILTER (WHERE x6 IS NOT NULL AND x0 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x6 END) > 0 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x0 END) > 0 THEN corr(x6, x0) END AS correlation FROM v
UNION ALL
SELECT 'record_id' AS feature, 'assay_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x6 IS NOT NULL AND x1 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x6 END) > 0 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x1 END) > 0 THEN corr(x6, x1) END AS correlation FROM v
UNION ALL
SELECT 'record_id' AS feature, 'item_pos' AS other, CASE WHEN count(*) FILTER (WHERE x6 IS NOT NULL AND x2 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x6 END) > 0 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x2 END) > 0 THEN corr(x6, x2) END AS correlation FROM v
UNION ALL
SELECT 'record_id' AS feature, 'page_no' AS other, CASE WHEN count(*) FILTER (WHERE x6 IS NOT NULL AND x3 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x6 END) > 0 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x3 END) > 0 THEN corr(x6, x3) END AS correlation FROM v
UNION ALL
SELECT 'record_id' AS feature, 'pchembl_value' AS other, CASE WHEN count(*) FILTER (WHERE x6 IS NOT NULL AND x4 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x6 END) > 0 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x4 END) > 0 THEN corr(x6, x4) END AS correlation FROM v
UNION ALL
SELECT 'record_id' AS feature, 'potential_duplicate' AS other, CASE WHEN count(*) FILTER (WHERE x6 IS NOT NULL AND x5 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x6 END) > 0 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x5 END) > 0 THEN corr(x6, x5) END AS correlation FROM v
UNION ALL
SELECT 'record_id' AS feature, 'record_id' AS other, CASE WHEN count(*) FILTER (WHERE x6 IS NOT NULL AND x6 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x6 END) > 0 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x6 END) > 0 THEN corr(x6, x6) END AS correlation FROM v
UNION ALL
SELECT 'record_id' AS feature, 'src_id' AS other, CASE WHEN count(*) FILTER (WHERE x6 IS NOT NULL AND x7 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x6 END) > 0 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x7 END) > 0 THEN corr(x6, x7) END AS correlation FROM v
UNION ALL
SELECT 'record_id' AS feature, 'standard_flag' AS other, CASE WHEN count(*) FILTER (WHERE x6 IS NOT NULL AND x8 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x6 END) > 0 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x8 END) > 0 THEN corr(x6, x8) END AS correlation FROM v
UNION ALL
SELECT 'record_id' AS feature, 'target_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x6 IS NOT NULL AND x9 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x6 END) > 0 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x9 END) > 0 THEN corr(x6, x9) END AS correlation FROM v
UNION ALL
SELECT 'src_id' AS feature, 'activity_id' AS other, CASE WHEN count(*) FILTER (WHERE x7 IS NOT NULL AND x0 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x7 END) > 0 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x0 END) > 0 THEN corr(x7, x0) END AS correlation FROM v
UNION ALL
SELECT 'src_id' AS feature, 'assay_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x7 IS NOT NULL AND x1 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x7 END) > 0 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x1 END) > 0 THEN corr(x7, x1) END AS correlation FROM v
UNION ALL
SELECT 'src_id' AS feature, 'item_pos' AS other, CASE WHEN count(*) FILTER (WHERE x7 IS NOT NULL AND x2 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x7 END) > 0 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x2 END) > 0 THEN corr(x7, x2) END AS correlation FROM v
UNION ALL
SELECT 'src_id' AS feature, 'page_no' AS other, CASE WHEN count(*) FILTER (WHERE x7 IS NOT NULL AND x3 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x7 END) > 0 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x3 END) > 0 THEN corr(x7, x3) END AS correlation FROM v
UNION ALL
SELECT 'src_id' AS feature, 'pchembl_value' AS other, CASE WHEN count(*) FILTER (WHERE x7 IS NOT NULL AND x4 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x7 END) > 0 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x4 END) > 0 THEN corr(x7, x4) END AS correlation FROM v
UNION ALL
SELECT 'src_id' AS feature, 'potential_duplicate' AS other, CASE WHEN count(*) FILTER (WHERE x7 IS NOT NULL AND x5 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x7 END) > 0 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x5 END) > 0 THEN corr(x7, x5) END AS correlation FROM v
UNION ALL
SELECT 'src_id' AS feature, 'record_id' AS other, CASE WHEN count(*) FILTER (WHERE x7 IS NOT NULL AND x6 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x7 END) > 0 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x6 END) > 0 THEN corr(x7, x6) END AS correlation FROM v
UNION ALL
SELECT 'src_id' AS feature, 'src_id' AS other, CASE WHEN count(*) FILTER (WHERE x7 IS NOT NULL AND x7 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x7 END) > 0 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x7 END) > 0 THEN corr(x7, x7) END AS correlation FROM v
UNION ALL
SELECT 'src_id' AS feature, 'standard_flag' AS other, CASE WHEN count(*) FILTER (WHERE x7 IS NOT NULL AND x8 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x7 END) > 0 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x8 END) > 0 THEN corr(x7, x8) END AS correlation FROM v
UNION ALL
SELECT 'src_id' AS feature, 'target_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x7 IS NOT NULL AND x9 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x7 END) > 0 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x9 END) > 0 THEN corr(x7, x9) END AS correlation FROM v
UNION ALL
SELECT 'standard_flag' AS feature, 'activity_id' AS other, CASE WHEN count(*) FILTER (WHERE x8 IS NOT NULL AND x0 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x8 END) > 0 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x0 END) > 0 THEN corr(x8, x0) END AS correlation FROM v
UNION ALL
SELECT 'standard_flag' AS feature, 'assay_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x8 IS NOT NULL AND x1 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x8 END) > 0 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x1 END) > 0 THEN corr(x8, x1) END AS correlation FROM v
UNION ALL
SELECT 'standard_flag' AS feature, 'item_pos' AS other, CASE WHEN count(*) FILTER (WHERE x8 IS NOT NULL AND x2 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x8 END) > 0 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x2 END) > 0 THEN corr(x8, x2) END AS correlation FROM v
UNION ALL
SELECT 'standard_flag' AS feature, 'page_no' AS other, CASE WHEN count(*) FILTER (WHERE x8 IS NOT NULL AND x3 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x8 END) > 0 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x3 END) > 0 THEN corr(x8, x3) END AS correlation FROM v
UNION ALL
SELECT 'standard_flag' AS feature, 'pchembl_value' AS other, CASE WHEN count(*) FILTER (WHERE x8 IS NOT NULL AND x4 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x8 END) > 0 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x4 END) > 0 THEN corr(x8, x4) END AS correlation FROM v
UNION ALL
SELECT 'standard_flag' AS feature, 'potential_duplicate' AS other, CASE WHEN count(*) FILTER (WHERE x8 IS NOT NULL AND x5 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x8 END) > 0 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x5 END) > 0 THEN corr(x8, x5) END AS correlation FROM v
UNION ALL
SELECT 'standard_flag' AS feature, 'record_id' AS other, CASE WHEN count(*) FILTER (WHERE x8 IS NOT NULL AND x6 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x8 END) > 0 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x6 END) > 0 THEN corr(x8, x6) END AS correlation FROM v
UNION ALL
SELECT 'standard_flag' AS feature, 'src_id' AS other, CASE WHEN count(*) FILTER (WHERE x8 IS NOT NULL AND x7 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x8 END) > 0 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x7 END) > 0 THEN corr(x8, x7) END AS correlation FROM v
UNION ALL
SELECT 'standard_flag' AS feature, 'standard_flag' AS other, CASE WHEN count(*) FILTER (WHERE x8 IS NOT NULL AND x8 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x8 END) > 0 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x8 END) > 0 THEN corr(x8, x8) END AS correlation FROM v
UNION ALL
SELECT 'standard_flag' AS feature, 'target_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x8 IS NOT NULL AND x9 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x8 END) > 0 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x9 END) > 0 THEN corr(x8, x9) END AS correlation FROM v
UNION ALL
SELECT 'target_tax_id' AS feature, 'activity_id' AS other, CASE WHEN count(*) FILTER (WHERE x9 IS NOT NULL AND x0 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x0 IS NOT NULL THEN x9 END) > 0 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x0 END) > 0 THEN corr(x9, x0) END AS correlation FROM v
UNION ALL
SELECT 'target_tax_id' AS feature, 'assay_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x9 IS NOT NULL AND x1 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x1 IS NOT NULL THEN x9 END) > 0 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x1 END) > 0 THEN corr(x9, x1) END AS correlation FROM v
UNION ALL
SELECT 'target_tax_id' AS feature, 'item_pos' AS other, CASE WHEN count(*) FILTER (WHERE x9 IS NOT NULL AND x2 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x2 IS NOT NULL THEN x9 END) > 0 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x2 END) > 0 THEN corr(x9, x2) END AS correlation FROM v
UNION ALL
SELECT 'target_tax_id' AS feature, 'page_no' AS other, CASE WHEN count(*) FILTER (WHERE x9 IS NOT NULL AND x3 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x3 IS NOT NULL THEN x9 END) > 0 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x3 END) > 0 THEN corr(x9, x3) END AS correlation FROM v
UNION ALL
SELECT 'target_tax_id' AS feature, 'pchembl_value' AS other, CASE WHEN count(*) FILTER (WHERE x9 IS NOT NULL AND x4 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x4 IS NOT NULL THEN x9 END) > 0 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x4 END) > 0 THEN corr(x9, x4) END AS correlation FROM v
UNION ALL
SELECT 'target_tax_id' AS feature, 'potential_duplicate' AS other, CASE WHEN count(*) FILTER (WHERE x9 IS NOT NULL AND x5 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x5 IS NOT NULL THEN x9 END) > 0 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x5 END) > 0 THEN corr(x9, x5) END AS correlation FROM v
UNION ALL
SELECT 'target_tax_id' AS feature, 'record_id' AS other, CASE WHEN count(*) FILTER (WHERE x9 IS NOT NULL AND x6 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x6 IS NOT NULL THEN x9 END) > 0 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x6 END) > 0 THEN corr(x9, x6) END AS correlation FROM v
UNION ALL
SELECT 'target_tax_id' AS feature, 'src_id' AS other, CASE WHEN count(*) FILTER (WHERE x9 IS NOT NULL AND x7 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x7 IS NOT NULL THEN x9 END) > 0 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x7 END) > 0 THEN corr(x9, x7) END AS correlation FROM v
UNION ALL
SELECT 'target_tax_id' AS feature, 'standard_flag' AS other, CASE WHEN count(*) FILTER (WHERE x9 IS NOT NULL AND x8 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x8 IS NOT NULL THEN x9 END) > 0 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x8 END) > 0 THEN corr(x9, x8) END AS correlation FROM v
UNION ALL
SELECT 'target_tax_id' AS feature, 'target_tax_id' AS other, CASE WHEN count(*) FILTER (WHERE x9 IS NOT NULL AND x9 IS NOT NULL) >= 2 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x9 END) > 0 AND var_samp(CASE WHEN x9 IS NOT NULL THEN x9 END) > 0 THEN corr(x9, x9) END AS correlation FROM v
