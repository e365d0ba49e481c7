WITH v AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT activity_id, fetched_at, load_meta_id, standard_value, standard_units, row(record_id, src_id, assay_chembl_id, molecule_chembl_id, testitem_chembl_id, parent_molecule_chembl_id,
      target_chembl_id, document_chembl_id, "type", relation, "value", units, text_value, upper_value, lower_value,
      standard_type, standard_relation, standard_value, standard_upper_value, standard_units, standard_text_value,
      standard_flag, pchembl_value, potential_duplicate, assay_type, assay_description, assay_organism,
      assay_tax_id, target_organism, target_tax_id, target_pref_name, molecule_pref_name, canonical_smiles,
      bao_endpoint, bao_format, bao_label, uo_units, qudt_units, activity_comment, data_validity_comment,
      curated_by, ligand_efficiency, activity_properties, assay, molecule) AS content,
      row_number() OVER (PARTITION BY activity_id, fetched_at ORDER BY load_meta_id DESC, page_no DESC, item_pos DESC,
        record_id DESC NULLS LAST, src_id DESC NULLS LAST, assay_chembl_id DESC NULLS LAST, molecule_chembl_id DESC
        NULLS LAST, testitem_chembl_id DESC NULLS LAST, parent_molecule_chembl_id DESC NULLS LAST, target_chembl_id
        DESC NULLS LAST, document_chembl_id DESC NULLS LAST, "type" DESC NULLS LAST, relation DESC NULLS LAST, "value"
        DESC NULLS LAST, units DESC NULLS LAST, text_value DESC NULLS LAST, upper_value DESC NULLS LAST, lower_value
        DESC NULLS LAST, standard_type DESC NULLS LAST, standard_relation DESC NULLS LAST, standard_value DESC NULLS
        LAST, standard_upper_value DESC NULLS LAST, standard_units DESC NULLS LAST, standard_text_value DESC NULLS
        LAST, standard_flag DESC NULLS LAST, pchembl_value DESC NULLS LAST, potential_duplicate DESC NULLS LAST,
        assay_type DESC NULLS LAST, assay_description DESC NULLS LAST, assay_organism DESC NULLS LAST, assay_tax_id
        DESC NULLS LAST, target_organism DESC NULLS LAST, target_tax_id DESC NULLS LAST, target_pref_name DESC NULLS
        LAST, molecule_pref_name DESC NULLS LAST, canonical_smiles DESC NULLS LAST, bao_endpoint DESC NULLS LAST,
        bao_format DESC NULLS LAST, bao_label DESC NULLS LAST, uo_units DESC NULLS LAST, qudt_units DESC NULLS LAST,
        activity_comment DESC NULLS LAST, data_validity_comment DESC NULLS LAST, curated_by DESC NULLS LAST,
        ligand_efficiency DESC NULLS LAST, activity_properties DESC NULLS LAST, (assay IS NOT NULL) DESC,
        assay.organism DESC NULLS LAST, assay.tax_id DESC NULLS LAST, (molecule IS NOT NULL) DESC, molecule.pref_name
        DESC NULLS LAST) AS _rn
    FROM activity_raw) WHERE _rn = 1),
s AS (
  SELECT * FROM (SELECT *, lag(fetched_at) OVER w IS NULL OR lag(content) OVER w IS DISTINCT FROM content AS begins FROM v
    WINDOW w AS (PARTITION BY activity_id ORDER BY fetched_at)) WHERE begins)
SELECT activity_id, row_number() OVER w AS state, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, load_meta_id, standard_value, standard_units
FROM s WINDOW w AS (PARTITION BY activity_id ORDER BY fetched_at)
