SELECT molecule_chembl_id, fetched_at,
  struct_extract(molecule_hierarchy, 'molecule_chembl_id') AS molecule_hierarchy__molecule_chembl_id,
  struct_extract(molecule_hierarchy, 'parent_chembl_id') AS molecule_hierarchy__parent_chembl_id,
  struct_extract(molecule_structures, 'canonical_smiles') AS molecule_structures__canonical_smiles,
  struct_extract(molecule_structures, 'standard_inchi') AS molecule_structures__standard_inchi,
  nullif(regexp_replace(upper(struct_extract(molecule_structures, 'standard_inchi_key')), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS molecule_structures__standard_inchi_key
FROM (SELECT DISTINCT * FROM molecule_raw)
