WITH cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, load_meta_id DESC, page_no DESC, item_pos DESC,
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
    FROM activity_raw) WHERE _rn = 1), asy AS (
  SELECT (CASE WHEN regexp_full_match(upper(regexp_replace(assay_chembl_id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(assay_chembl_id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END) AS aid, assay_organism, assay_tax_id,
    row_number() OVER (PARTITION BY (CASE WHEN regexp_full_match(upper(regexp_replace(assay_chembl_id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(assay_chembl_id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END) ORDER BY fetched_at DESC, load_meta_id DESC, assay_organism DESC NULLS LAST, assay_tax_id DESC NULLS LAST) AS _rn
  FROM assay_raw),
la AS (SELECT aid, regexp_replace(assay_organism, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS org, (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(CAST(assay_tax_id AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CAST(assay_tax_id AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(regexp_replace(CAST(assay_tax_id AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CAST(assay_tax_id AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(regexp_replace(CAST(assay_tax_id AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CAST(assay_tax_id AS VARCHAR), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) END) AS tax FROM asy WHERE _rn = 1 AND aid IS NOT NULL)
SELECT c.activity_id, CASE WHEN la.org IS NOT NULL AND la.org <> '' THEN la.org ELSE c.assay_organism END AS assay_organism,
  coalesce(CASE WHEN la.tax >= 1 THEN la.tax END, CASE WHEN c.assay_tax_id >= 1 THEN c.assay_tax_id END) AS assay_tax_id
FROM cur c LEFT JOIN la ON (CASE WHEN regexp_full_match(upper(regexp_replace(c.assay_chembl_id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'CHEMBL[0-9]+') THEN upper(regexp_replace(c.assay_chembl_id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END) = la.aid
