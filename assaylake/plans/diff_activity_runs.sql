WITH cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, load_meta_id DESC, page_no DESC, item_pos DESC, record_id DESC NULLS LAST, src_id DESC NULLS LAST, assay_chembl_id DESC NULLS LAST, molecule_chembl_id DESC NULLS LAST, testitem_chembl_id DESC NULLS LAST, parent_molecule_chembl_id DESC NULLS LAST, target_chembl_id DESC NULLS LAST, document_chembl_id DESC NULLS LAST, type DESC NULLS LAST, relation DESC NULLS LAST, value DESC NULLS LAST, units DESC NULLS LAST, text_value DESC NULLS LAST, upper_value DESC NULLS LAST, lower_value DESC NULLS LAST, standard_type DESC NULLS LAST, standard_relation DESC NULLS LAST, standard_value DESC NULLS LAST, standard_upper_value DESC NULLS LAST, standard_units DESC NULLS LAST, standard_text_value DESC NULLS LAST, standard_flag DESC NULLS LAST, pchembl_value DESC NULLS LAST, potential_duplicate DESC NULLS LAST, assay_type DESC NULLS LAST, assay_description DESC NULLS LAST, assay_organism DESC NULLS LAST, assay_tax_id DESC NULLS LAST, target_organism DESC NULLS LAST, target_tax_id DESC NULLS LAST, target_pref_name DESC NULLS LAST, molecule_pref_name DESC NULLS LAST, canonical_smiles DESC NULLS LAST, bao_endpoint DESC NULLS LAST, bao_format DESC NULLS LAST, bao_label DESC NULLS LAST, uo_units DESC NULLS LAST, qudt_units DESC NULLS LAST, activity_comment DESC NULLS LAST, data_validity_comment DESC NULLS LAST, curated_by DESC NULLS LAST, ligand_efficiency DESC NULLS LAST, activity_properties DESC NULLS LAST, assay DESC NULLS LAST, molecule DESC NULLS LAST) AS _rn
    FROM activity_raw) WHERE _rn = 1),
ea AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at ASC, load_meta_id ASC, page_no ASC, item_pos ASC, record_id ASC NULLS FIRST, src_id ASC NULLS FIRST, assay_chembl_id ASC NULLS FIRST, molecule_chembl_id ASC NULLS FIRST, testitem_chembl_id ASC NULLS FIRST, parent_molecule_chembl_id ASC NULLS FIRST, target_chembl_id ASC NULLS FIRST, document_chembl_id ASC NULLS FIRST, type ASC NULLS FIRST, relation ASC NULLS FIRST, value ASC NULLS FIRST, units ASC NULLS FIRST, text_value ASC NULLS FIRST, upper_value ASC NULLS FIRST, lower_value ASC NULLS FIRST, standard_type ASC NULLS FIRST, standard_relation ASC NULLS FIRST, standard_value ASC NULLS FIRST, standard_upper_value ASC NULLS FIRST, standard_units ASC NULLS FIRST, standard_text_value ASC NULLS FIRST, standard_flag ASC NULLS FIRST, pchembl_value ASC NULLS FIRST, potential_duplicate ASC NULLS FIRST, assay_type ASC NULLS FIRST, assay_description ASC NULLS FIRST, assay_organism ASC NULLS FIRST, assay_tax_id ASC NULLS FIRST, target_organism ASC NULLS FIRST, target_tax_id ASC NULLS FIRST, target_pref_name ASC NULLS FIRST, molecule_pref_name ASC NULLS FIRST, canonical_smiles ASC NULLS FIRST, bao_endpoint ASC NULLS FIRST, bao_format ASC NULLS FIRST, bao_label ASC NULLS FIRST, uo_units ASC NULLS FIRST, qudt_units ASC NULLS FIRST, activity_comment ASC NULLS FIRST, data_validity_comment ASC NULLS FIRST, curated_by ASC NULLS FIRST, ligand_efficiency ASC NULLS FIRST, activity_properties ASC NULLS FIRST, assay ASC NULLS FIRST, molecule ASC NULLS FIRST) AS _rn
    FROM activity_raw) WHERE _rn = 1),
d AS (SELECT a.activity_id, list_filter([CASE WHEN a.activity_comment IS DISTINCT FROM b.activity_comment THEN 'activity_comment' END, CASE WHEN a.activity_properties IS DISTINCT FROM b.activity_properties THEN 'activity_properties' END, CASE WHEN a.assay IS DISTINCT FROM b.assay THEN 'assay' END, CASE WHEN a.assay_chembl_id IS DISTINCT FROM b.assay_chembl_id THEN 'assay_chembl_id' END, CASE WHEN a.assay_description IS DISTINCT FROM b.assay_description THEN 'assay_description' END, CASE WHEN a.assay_organism IS DISTINCT FROM b.assay_organism THEN 'assay_organism' END, CASE WHEN a.assay_tax_id IS DISTINCT FROM b.assay_tax_id THEN 'assay_tax_id' END, CASE WHEN a.assay_type IS DISTINCT FROM b.assay_type THEN 'assay_type' END, CASE WHEN a.bao_endpoint IS DISTINCT FROM b.bao_endpoint THEN 'bao_endpoint' END, CASE WHEN a.bao_format IS DISTINCT FROM b.bao_format THEN 'bao_format' END, CASE WHEN a.bao_label IS DISTINCT FROM b.bao_label THEN 'bao_label' END, CASE WHEN a.canonical_smiles IS DISTINCT FROM b.canonical_smiles THEN 'canonical_smiles' END, CASE WHEN a.curated_by IS DISTINCT FROM b.curated_by THEN 'curated_by' END, CASE WHEN a.data_validity_comment IS DISTINCT FROM b.data_validity_comment THEN 'data_validity_comment' END, CASE WHEN a.document_chembl_id IS DISTINCT FROM b.document_chembl_id THEN 'document_chembl_id' END, CASE WHEN a.ligand_efficiency IS DISTINCT FROM b.ligand_efficiency THEN 'ligand_efficiency' END, CASE WHEN a.lower_value IS DISTINCT FROM b.lower_value THEN 'lower_value' END, CASE WHEN a.molecule IS DISTINCT FROM b.molecule THEN 'molecule' END, CASE WHEN a.molecule_chembl_id IS DISTINCT FROM b.molecule_chembl_id THEN 'molecule_chembl_id' END, CASE WHEN a.molecule_pref_name IS DISTINCT FROM b.molecule_pref_name THEN 'molecule_pref_name' END, CASE WHEN a.parent_molecule_chembl_id IS DISTINCT FROM b.parent_molecule_chembl_id THEN 'parent_molecule_chembl_id' END, CASE WHEN a.pchembl_value IS DISTINCT FROM b.pchembl_value THEN 'pchembl_value' END, CASE WHEN a.potential_duplicate IS DISTINCT FROM b.potential_duplicate THEN 'potential_duplicate' END, CASE WHEN a.qudt_units IS DISTINCT FROM b.qudt_units THEN 'qudt_units' END, CASE WHEN a.record_id IS DISTINCT FROM b.record_id THEN 'record_id' END, CASE WHEN a.relation IS DISTINCT FROM b.relation THEN 'relation' END, CASE WHEN a.src_id IS DISTINCT FROM b.src_id THEN 'src_id' END, CASE WHEN a.standard_flag IS DISTINCT FROM b.standard_flag THEN 'standard_flag' END, CASE WHEN a.standard_relation IS DISTINCT FROM b.standard_relation THEN 'standard_relation' END, CASE WHEN a.standard_text_value IS DISTINCT FROM b.standard_text_value THEN 'standard_text_value' END, CASE WHEN a.standard_type IS DISTINCT FROM b.standard_type THEN 'standard_type' END, CASE WHEN a.standard_units IS DISTINCT FROM b.standard_units THEN 'standard_units' END, CASE WHEN a.standard_upper_value IS DISTINCT FROM b.standard_upper_value THEN 'standard_upper_value' END, CASE WHEN a.standard_value IS DISTINCT FROM b.standard_value THEN 'standard_value' END, CASE WHEN a.target_chembl_id IS DISTINCT FROM b.target_chembl_id THEN 'target_chembl_id' END, CASE WHEN a.target_organism IS DISTINCT FROM b.target_organism THEN 'target_organism' END, CASE WHEN a.target_pref_name IS DISTINCT FROM b.target_pref_name THEN 'target_pref_name' END, CASE WHEN a.target_tax_id IS DISTINCT FROM b.target_tax_id THEN 'target_tax_id' END, CASE WHEN a.testitem_chembl_id IS DISTINCT FROM b.testitem_chembl_id THEN 'testitem_chembl_id' END, CASE WHEN a.text_value IS DISTINCT FROM b.text_value THEN 'text_value' END, CASE WHEN a.type IS DISTINCT FROM b.type THEN 'type' END, CASE WHEN a.units IS DISTINCT FROM b.units THEN 'units' END, CASE WHEN a.uo_units IS DISTINCT FROM b.uo_units THEN 'uo_units' END, CASE WHEN a.upper_value IS DISTINCT FROM b.upper_value THEN 'upper_value' END, CASE WHEN a.value IS DISTINCT FROM b.value THEN 'value' END], lambda x: x IS NOT NULL) AS changed_columns FROM ea a JOIN cur b USING (activity_id))
SELECT activity_id, changed_columns FROM d WHERE len(changed_columns) > 0
