SELECT activity_id, load_meta_id, page_no, item_pos,
  coalesce(assay_organism, struct_extract(assay, 'organism')) AS assay_organism,
  coalesce(assay_tax_id, struct_extract(assay, 'tax_id')) AS assay_tax_id,
  coalesce(molecule_pref_name, struct_extract(molecule, 'pref_name')) AS molecule_pref_name
FROM activity_raw
