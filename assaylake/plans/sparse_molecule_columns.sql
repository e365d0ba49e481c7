WITH d AS (SELECT DISTINCT * FROM molecule_raw),
s AS (
SELECT 'molecule_chembl_id' AS column_name, count(*) FILTER (WHERE molecule_chembl_id IS NULL) / count(*) AS share FROM d
UNION ALL
SELECT 'pref_name' AS column_name, count(*) FILTER (WHERE pref_name IS NULL) / count(*) AS share FROM d
UNION ALL
SELECT 'molecule_type' AS column_name, count(*) FILTER (WHERE molecule_type IS NULL) / count(*) AS share FROM d
UNION ALL
SELECT 'availability_type' AS column_name, count(*) FILTER (WHERE availability_type IS NULL) / count(*) AS share FROM d
UNION ALL
SELECT 'chirality' AS column_name, count(*) FILTER (WHERE chirality IS NULL) / count(*) AS share FROM d
UNION ALL
SELECT 'first_approval' AS column_name, count(*) FILTER (WHERE first_approval IS NULL) / count(*) AS share FROM d
UNION ALL
SELECT 'first_in_class' AS column_name, count(*) FILTER (WHERE first_in_class IS NULL) / count(*) AS share FROM d
UNION ALL
SELECT 'indication_class' AS column_name, count(*) FILTER (WHERE indication_class IS NULL) / count(*) AS share FROM d
UNION ALL
SELECT 'helm_notation' AS column_name, count(*) FILTER (WHERE helm_notation IS NULL) / count(*) AS share FROM d
UNION ALL
SELECT 'molecule_properties__cx_logp', count(*) FILTER (WHERE struct_extract(molecule_properties, 'cx_logp') IS NULL) / count(*) FROM d
UNION ALL
SELECT 'molecule_properties__cx_logd', count(*) FILTER (WHERE struct_extract(molecule_properties, 'cx_logd') IS NULL) / count(*) FROM d
UNION ALL
SELECT 'molecule_properties__mw_monoisotopic', count(*) FILTER (WHERE struct_extract(molecule_properties, 'mw_monoisotopic') IS NULL) / count(*) FROM d
UNION ALL
SELECT 'molecule_properties__hba_lipinski', count(*) FILTER (WHERE struct_extract(molecule_properties, 'hba_lipinski') IS NULL) / count(*) FROM d
UNION ALL
SELECT 'molecule_properties__hbd_lipinski', count(*) FILTER (WHERE struct_extract(molecule_properties, 'hbd_lipinski') IS NULL) / count(*) FROM d
UNION ALL
SELECT 'molecule_properties__molecular_species', count(*) FILTER (WHERE struct_extract(molecule_properties, 'molecular_species') IS NULL) / count(*) FROM d
UNION ALL
SELECT 'molecule_properties__num_lipinski_ro5_violations', count(*) FILTER (WHERE struct_extract(molecule_properties, 'num_lipinski_ro5_violations') IS NULL) / count(*) FROM d)
SELECT column_name, 100 * share AS null_pct FROM s WHERE share > 0.95
