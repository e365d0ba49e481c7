WITH cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT activity_id, CASE WHEN regexp_full_match(upper(regexp_replace(assay_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(assay_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS assay,
      CASE WHEN regexp_full_match(upper(regexp_replace(molecule_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(molecule_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS molecule,
      CASE WHEN regexp_full_match(upper(regexp_replace(target_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(target_chembl_id, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g')) END AS target, pchembl_value AS p, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, load_meta_id DESC, page_no DESC, item_pos DESC,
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
    FROM activity_raw) WHERE _rn = 1)
SELECT molecule AS molecule_chembl_id, target AS target_chembl_id, count(*) AS measurements, count(DISTINCT assay) AS assays,
  min(p) AS min_pchembl, quantile_cont(p, 0.5) AS median_pchembl, max(p) AS max_pchembl
FROM cur
WHERE assay IS NOT NULL AND molecule IS NOT NULL AND target IS NOT NULL AND p >= 0 AND NOT isnan(p)
GROUP BY molecule, target
