WITH d AS (SELECT DISTINCT molecule_chembl_id, fetched_at, molecule_structures, molecule_properties FROM molecule_raw),
k AS (
  SELECT molecule_chembl_id, fetched_at, nullif(regexp_replace(upper(struct_extract(molecule_structures, 'standard_inchi_key')), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS key, struct_extract(molecule_structures, 'canonical_smiles') AS smiles,
    CAST(struct_extract(molecule_structures, 'canonical_smiles') IS NOT NULL AS INT) + CAST(struct_extract(molecule_properties, 'full_mwt') IS NOT NULL AS INT) + CAST(struct_extract(molecule_properties, 'alogp') IS NOT NULL AS INT) AS filled
  FROM d)
SELECT molecule_chembl_id, fetched_at, key AS standard_inchi_key FROM (
  SELECT *, row_number() OVER (PARTITION BY coalesce('key:' || key, 'id:' || molecule_chembl_id)
    ORDER BY filled DESC, smiles DESC NULLS LAST, molecule_chembl_id ASC, fetched_at DESC) AS _rn FROM k) WHERE _rn = 1
