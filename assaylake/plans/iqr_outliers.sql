WITH q AS (
SELECT 'activity_id' AS column_name, quantile_cont(CASE WHEN NOT isnan(CAST(activity_id AS DOUBLE)) THEN CAST(activity_id AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(CAST(activity_id AS DOUBLE)) THEN CAST(activity_id AS DOUBLE) END, 0.75) AS q3, count(CASE WHEN NOT isnan(CAST(activity_id AS DOUBLE)) THEN CAST(activity_id AS DOUBLE) END) AS n FROM activity_raw
UNION ALL
SELECT 'record_id' AS column_name, quantile_cont(CASE WHEN NOT isnan(CAST(record_id AS DOUBLE)) THEN CAST(record_id AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(CAST(record_id AS DOUBLE)) THEN CAST(record_id AS DOUBLE) END, 0.75) AS q3, count(CASE WHEN NOT isnan(CAST(record_id AS DOUBLE)) THEN CAST(record_id AS DOUBLE) END) AS n FROM activity_raw
UNION ALL
SELECT 'src_id' AS column_name, quantile_cont(CASE WHEN NOT isnan(CAST(src_id AS DOUBLE)) THEN CAST(src_id AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(CAST(src_id AS DOUBLE)) THEN CAST(src_id AS DOUBLE) END, 0.75) AS q3, count(CASE WHEN NOT isnan(CAST(src_id AS DOUBLE)) THEN CAST(src_id AS DOUBLE) END) AS n FROM activity_raw
UNION ALL
SELECT 'standard_flag' AS column_name, quantile_cont(CASE WHEN NOT isnan(CAST(standard_flag AS DOUBLE)) THEN CAST(standard_flag AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(CAST(standard_flag AS DOUBLE)) THEN CAST(standard_flag AS DOUBLE) END, 0.75) AS q3, count(CASE WHEN NOT isnan(CAST(standard_flag AS DOUBLE)) THEN CAST(standard_flag AS DOUBLE) END) AS n FROM activity_raw
UNION ALL
SELECT 'pchembl_value' AS column_name, quantile_cont(CASE WHEN NOT isnan(CAST(pchembl_value AS DOUBLE)) THEN CAST(pchembl_value AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(CAST(pchembl_value AS DOUBLE)) THEN CAST(pchembl_value AS DOUBLE) END, 0.75) AS q3, count(CASE WHEN NOT isnan(CAST(pchembl_value AS DOUBLE)) THEN CAST(pchembl_value AS DOUBLE) END) AS n FROM activity_raw
UNION ALL
SELECT 'potential_duplicate' AS column_name, quantile_cont(CASE WHEN NOT isnan(CAST(potential_duplicate AS DOUBLE)) THEN CAST(potential_duplicate AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(CAST(potential_duplicate AS DOUBLE)) THEN CAST(potential_duplicate AS DOUBLE) END, 0.75) AS q3, count(CASE WHEN NOT isnan(CAST(potential_duplicate AS DOUBLE)) THEN CAST(potential_duplicate AS DOUBLE) END) AS n FROM activity_raw
UNION ALL
SELECT 'assay_tax_id' AS column_name, quantile_cont(CASE WHEN NOT isnan(CAST(assay_tax_id AS DOUBLE)) THEN CAST(assay_tax_id AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(CAST(assay_tax_id AS DOUBLE)) THEN CAST(assay_tax_id AS DOUBLE) END, 0.75) AS q3, count(CASE WHEN NOT isnan(CAST(assay_tax_id AS DOUBLE)) THEN CAST(assay_tax_id AS DOUBLE) END) AS n FROM activity_raw
UNION ALL
SELECT 'target_tax_id' AS column_name, quantile_cont(CASE WHEN NOT isnan(CAST(target_tax_id AS DOUBLE)) THEN CAST(target_tax_id AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(CAST(target_tax_id AS DOUBLE)) THEN CAST(target_tax_id AS DOUBLE) END, 0.75) AS q3, count(CASE WHEN NOT isnan(CAST(target_tax_id AS DOUBLE)) THEN CAST(target_tax_id AS DOUBLE) END) AS n FROM activity_raw
UNION ALL
SELECT 'page_no' AS column_name, quantile_cont(CASE WHEN NOT isnan(CAST(page_no AS DOUBLE)) THEN CAST(page_no AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(CAST(page_no AS DOUBLE)) THEN CAST(page_no AS DOUBLE) END, 0.75) AS q3, count(CASE WHEN NOT isnan(CAST(page_no AS DOUBLE)) THEN CAST(page_no AS DOUBLE) END) AS n FROM activity_raw
UNION ALL
SELECT 'item_pos' AS column_name, quantile_cont(CASE WHEN NOT isnan(CAST(item_pos AS DOUBLE)) THEN CAST(item_pos AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(CAST(item_pos AS DOUBLE)) THEN CAST(item_pos AS DOUBLE) END, 0.75) AS q3, count(CASE WHEN NOT isnan(CAST(item_pos AS DOUBLE)) THEN CAST(item_pos AS DOUBLE) END) AS n FROM activity_raw),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q WHERE n > 0 AND q3 > q1),
o AS (
SELECT 'activity_id' AS column_name, count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(activity_id AS DOUBLE)) THEN CAST(activity_id AS DOUBLE) END < b.lower_bound OR CASE WHEN NOT isnan(CAST(activity_id AS DOUBLE)) THEN CAST(activity_id AS DOUBLE) END > b.upper_bound) AS outliers FROM activity_raw, b WHERE b.column_name = 'activity_id'
UNION ALL
SELECT 'record_id' AS column_name, count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(record_id AS DOUBLE)) THEN CAST(record_id AS DOUBLE) END < b.lower_bound OR CASE WHEN NOT isnan(CAST(record_id AS DOUBLE)) THEN CAST(record_id AS DOUBLE) END > b.upper_bound) AS outliers FROM activity_raw, b WHERE b.column_name = 'record_id'
UNION ALL
SELECT 'src_id' AS column_name, count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(src_id AS DOUBLE)) THEN CAST(src_id AS DOUBLE) END < b.lower_bound OR CASE WHEN NOT isnan(CAST(src_id AS DOUBLE)) THEN CAST(src_id AS DOUBLE) END > b.upper_bound) AS outliers FROM activity_raw, b WHERE b.column_name = 'src_id'
UNION ALL
SELECT 'standard_flag' AS column_name, count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(standard_flag AS DOUBLE)) THEN CAST(standard_flag AS DOUBLE) END < b.lower_bound OR CASE WHEN NOT isnan(CAST(standard_flag AS DOUBLE)) THEN CAST(standard_flag AS DOUBLE) END > b.upper_bound) AS outliers FROM activity_raw, b WHERE b.column_name = 'standard_flag'
UNION ALL
SELECT 'pchembl_value' AS column_name, count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(pchembl_value AS DOUBLE)) THEN CAST(pchembl_value AS DOUBLE) END < b.lower_bound OR CASE WHEN NOT isnan(CAST(pchembl_value AS DOUBLE)) THEN CAST(pchembl_value AS DOUBLE) END > b.upper_bound) AS outliers FROM activity_raw, b WHERE b.column_name = 'pchembl_value'
UNION ALL
SELECT 'potential_duplicate' AS column_name, count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(potential_duplicate AS DOUBLE)) THEN CAST(potential_duplicate AS DOUBLE) END < b.lower_bound OR CASE WHEN NOT isnan(CAST(potential_duplicate AS DOUBLE)) THEN CAST(potential_duplicate AS DOUBLE) END > b.upper_bound) AS outliers FROM activity_raw, b WHERE b.column_name = 'potential_duplicate'
UNION ALL
SELECT 'assay_tax_id' AS column_name, count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(assay_tax_id AS DOUBLE)) THEN CAST(assay_tax_id AS DOUBLE) END < b.lower_bound OR CASE WHEN NOT isnan(CAST(assay_tax_id AS DOUBLE)) THEN CAST(assay_tax_id AS DOUBLE) END > b.upper_bound) AS outliers FROM activity_raw, b WHERE b.column_name = 'assay_tax_id'
UNION ALL
SELECT 'target_tax_id' AS column_name, count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(target_tax_id AS DOUBLE)) THEN CAST(target_tax_id AS DOUBLE) END < b.lower_bound OR CASE WHEN NOT isnan(CAST(target_tax_id AS DOUBLE)) THEN CAST(target_tax_id AS DOUBLE) END > b.upper_bound) AS outliers FROM activity_raw, b WHERE b.column_name = 'target_tax_id'
UNION ALL
SELECT 'page_no' AS column_name, count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(page_no AS DOUBLE)) THEN CAST(page_no AS DOUBLE) END < b.lower_bound OR CASE WHEN NOT isnan(CAST(page_no AS DOUBLE)) THEN CAST(page_no AS DOUBLE) END > b.upper_bound) AS outliers FROM activity_raw, b WHERE b.column_name = 'page_no'
UNION ALL
SELECT 'item_pos' AS column_name, count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(item_pos AS DOUBLE)) THEN CAST(item_pos AS DOUBLE) END < b.lower_bound OR CASE WHEN NOT isnan(CAST(item_pos AS DOUBLE)) THEN CAST(item_pos AS DOUBLE) END > b.upper_bound) AS outliers FROM activity_raw, b WHERE b.column_name = 'item_pos')
SELECT b.column_name, q1, q3, lower_bound, upper_bound, outliers, outliers / n AS ratio FROM b JOIN o USING (column_name)
