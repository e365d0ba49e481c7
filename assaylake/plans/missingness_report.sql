WITH m AS (
SELECT 'activity_id' AS column_name, count(*) FILTER (WHERE activity_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'src_id' AS column_name, count(*) FILTER (WHERE src_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'assay_chembl_id' AS column_name, count(*) FILTER (WHERE assay_chembl_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'molecule_chembl_id' AS column_name, count(*) FILTER (WHERE molecule_chembl_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'testitem_chembl_id' AS column_name, count(*) FILTER (WHERE testitem_chembl_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'parent_molecule_chembl_id' AS column_name, count(*) FILTER (WHERE parent_molecule_chembl_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'target_chembl_id' AS column_name, count(*) FILTER (WHERE target_chembl_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'document_chembl_id' AS column_name, count(*) FILTER (WHERE document_chembl_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'relation' AS column_name, count(*) FILTER (WHERE relation IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'value' AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'units' AS column_name, count(*) FILTER (WHERE units IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'text_value' AS column_name, count(*) FILTER (WHERE text_value IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'upper_value' AS column_name, count(*) FILTER (WHERE upper_value IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'lower_value' AS column_name, count(*) FILTER (WHERE lower_value IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'standard_type' AS column_name, count(*) FILTER (WHERE standard_type IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'standard_relation' AS column_name, count(*) FILTER (WHERE standard_relation IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'standard_value' AS column_name, count(*) FILTER (WHERE standard_value IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'standard_upper_value' AS column_name, count(*) FILTER (WHERE standard_upper_value IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'standard_units' AS column_name, count(*) FILTER (WHERE standard_units IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'standard_text_value' AS column_name, count(*) FILTER (WHERE standard_text_value IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'standard_flag' AS column_name, count(*) FILTER (WHERE standard_flag IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'pchembl_value' AS column_name, count(*) FILTER (WHERE pchembl_value IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'potential_duplicate' AS column_name, count(*) FILTER (WHERE potential_duplicate IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'assay_type' AS column_name, count(*) FILTER (WHERE assay_type IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'assay_description' AS column_name, count(*) FILTER (WHERE assay_description IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'assay_organism' AS column_name, count(*) FILTER (WHERE assay_organism IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'assay_tax_id' AS column_name, count(*) FILTER (WHERE assay_tax_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'target_organism' AS column_name, count(*) FILTER (WHERE target_organism IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'target_tax_id' AS column_name, count(*) FILTER (WHERE target_tax_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'target_pref_name' AS column_name, count(*) FILTER (WHERE target_pref_name IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'molecule_pref_name' AS column_name, count(*) FILTER (WHERE molecule_pref_name IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'canonical_smiles' AS column_name, count(*) FILTER (WHERE canonical_smiles IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'bao_endpoint' AS column_name, count(*) FILTER (WHERE bao_endpoint IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'bao_format' AS column_name, count(*) FILTER (WHERE bao_format IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'bao_label' AS column_name, count(*) FILTER (WHERE bao_label IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'uo_units' AS column_name, count(*) FILTER (WHERE uo_units IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'qudt_units' AS column_name, count(*) FILTER (WHERE qudt_units IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'activity_comment' AS column_name, count(*) FILTER (WHERE activity_comment IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'data_validity_comment' AS column_name, count(*) FILTER (WHERE data_validity_comment IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'curated_by' AS column_name, count(*) FILTER (WHERE curated_by IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'ligand_efficiency' AS column_name, count(*) FILTER (WHERE ligand_efficiency IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'activity_properties' AS column_name, count(*) FILTER (WHERE activity_properties IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'assay' AS column_name, count(*) FILTER (WHERE assay IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'molecule' AS column_name, count(*) FILTER (WHERE molecule IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'load_meta_id' AS column_name, count(*) FILTER (WHERE load_meta_id IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'page_no' AS column_name, count(*) FILTER (WHERE page_no IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'item_pos' AS column_name, count(*) FILTER (WHERE item_pos IS NULL) AS null_count, count(*) AS n FROM activity_raw
UNION ALL
SELECT 'fetched_at' AS column_name, count(*) FILTER (WHERE fetched_at IS NULL) AS null_count, count(*) AS n FROM activity_raw)
SELECT column_name, null_count, CASE WHEN n = 0 THEN 0.0 ELSE null_count / n END AS null_ratio,
  CAST(row_number() OVER (ORDER BY null_count DESC, column_name ASC) AS INTEGER) AS rank FROM m
