WITH c AS (SELECT count(assay_chembl_id) AS assay_chembl_id, count(target_chembl_id) AS target_chembl_id, count(document_chembl_id) AS document_chembl_id, count(cell_chembl_id) AS cell_chembl_id, count(tissue_chembl_id) AS tissue_chembl_id, count(description) AS description, count(assay_type) AS assay_type, count(assay_type_description) AS assay_type_description, count(assay_test_type) AS assay_test_type, count(assay_category) AS assay_category, count(assay_group) AS assay_group, count(assay_organism) AS assay_organism, count(assay_tax_id) AS assay_tax_id, count(assay_strain) AS assay_strain, count(assay_tissue) AS assay_tissue, count(assay_cell_type) AS assay_cell_type, count(assay_subcellular_fraction) AS assay_subcellular_fraction, count(src_id) AS src_id, count(src_assay_id) AS src_assay_id, count(confidence_score) AS confidence_score, count(confidence_description) AS confidence_description, count(variant_sequence) AS variant_sequence, count(curation_level) AS curation_level, count(assay_classifications) AS assay_classifications, count(assay_parameters) AS assay_parameters FROM assay_raw)
SELECT 'assay_chembl_id' AS field, 'all_null' AS state FROM c WHERE assay_chembl_id = 0
UNION ALL
SELECT 'target_chembl_id' AS field, 'all_null' AS state FROM c WHERE target_chembl_id = 0
UNION ALL
SELECT 'document_chembl_id' AS field, 'all_null' AS state FROM c WHERE document_chembl_id = 0
UNION ALL
SELECT 'cell_chembl_id' AS field, 'all_null' AS state FROM c WHERE cell_chembl_id = 0
UNION ALL
SELECT 'tissue_chembl_id' AS field, 'all_null' AS state FROM c WHERE tissue_chembl_id = 0
UNION ALL
SELECT 'description' AS field, 'all_null' AS state FROM c WHERE description = 0
UNION ALL
SELECT 'assay_type' AS field, 'all_null' AS state FROM c WHERE assay_type = 0
UNION ALL
SELECT 'assay_type_description' AS field, 'all_null' AS state FROM c WHERE assay_type_description = 0
UNION ALL
SELECT 'assay_test_type' AS field, 'all_null' AS state FROM c WHERE assay_test_type = 0
UNION ALL
SELECT 'assay_category' AS field, 'all_null' AS state FROM c WHERE assay_category = 0
UNION ALL
SELECT 'assay_group' AS field, 'all_null' AS state FROM c WHERE assay_group = 0
UNION ALL
SELECT 'assay_organism' AS field, 'all_null' AS state FROM c WHERE assay_organism = 0
UNION ALL
SELECT 'assay_tax_id' AS field, 'all_null' AS state FROM c WHERE assay_tax_id = 0
UNION ALL
SELECT 'assay_strain' AS field, 'all_null' AS state FROM c WHERE assay_strain = 0
UNION ALL
SELECT 'assay_tissue' AS field, 'all_null' AS state FROM c WHERE assay_tissue = 0
UNION ALL
SELECT 'assay_cell_type' AS field, 'all_null' AS state FROM c WHERE assay_cell_type = 0
UNION ALL
SELECT 'assay_subcellular_fraction' AS field, 'all_null' AS state FROM c WHERE assay_subcellular_fraction = 0
UNION ALL
SELECT 'src_id' AS field, 'all_null' AS state FROM c WHERE src_id = 0
UNION ALL
SELECT 'src_assay_id' AS field, 'all_null' AS state FROM c WHERE src_assay_id = 0
UNION ALL
SELECT 'confidence_score' AS field, 'all_null' AS state FROM c WHERE confidence_score = 0
UNION ALL
SELECT 'confidence_description' AS field, 'all_null' AS state FROM c WHERE confidence_description = 0
UNION ALL
SELECT 'variant_sequence' AS field, 'all_null' AS state FROM c WHERE variant_sequence = 0
UNION ALL
SELECT 'curation_level' AS field, 'all_null' AS state FROM c WHERE curation_level = 0
UNION ALL
SELECT 'assay_classifications' AS field, 'all_null' AS state FROM c WHERE assay_classifications = 0
UNION ALL
SELECT 'assay_parameters' AS field, 'all_null' AS state FROM c WHERE assay_parameters = 0
