WITH cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT activity_id, CASE WHEN pchembl_value >= 0 AND NOT isnan(pchembl_value) THEN pchembl_value END AS stored,
      regexp_replace(standard_type, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g') AS t,
      regexp_replace(standard_relation, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g') AS r,
      try_cast(nullif(regexp_extract(regexp_replace(standard_value, '[\pZ\x09-\x0D\x1C-\x1F\x{85}]|,', '', 'g'), '[+-]?[0-9]+(?:[.][0-9]*)?(?:[eE][+-]?[0-9]+)?'), '') AS DOUBLE) AS v,
      regexp_replace(standard_units, '^[\pZ\x09-\x0D\x1C-\x1F\x{85}]+|[\pZ\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g') AS u, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, load_meta_id DESC, page_no DESC, item_pos DESC,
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
f AS (
  SELECT activity_id, stored,
    CASE WHEN t IN ('IC50', 'XC50', 'EC50', 'AC50', 'Ki', 'Kd', 'Potency') AND r = '=' AND v > 0 THEN v END AS v,
    CASE WHEN lower(u) IN ('nm', 'nanomolar', 'nmol') THEN 9
      WHEN u = 'μM' OR lower(u) IN ('µm', 'um', 'micromolar', 'microm', 'umol') THEN 6
      WHEN u = 'mM' OR lower(u) IN ('millimolar', 'millim', 'mmol') THEN 3 END AS power
  FROM cur),
c AS (SELECT activity_id, stored, CASE WHEN power - log10(v) >= 0 THEN power - log10(v) END AS computed FROM f)
SELECT activity_id, coalesce(stored, computed) AS pchembl_value, computed AS computed_pchembl,
  CASE WHEN stored IS NOT NULL THEN 'stored' WHEN computed IS NOT NULL THEN 'computed' END AS origin
FROM c
