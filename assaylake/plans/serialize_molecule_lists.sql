SELECT molecule_chembl_id, fetched_at,
  coalesce(array_to_string(list_transform(coalesce(atc_classifications, []), lambda x: coalesce(regexp_replace(x, '([\\|/])', '\\\1', 'g'), '') || '|'), ''), '') AS atc_classifications,
  (CASE WHEN len(coalesce(molecule_synonyms, [])) > 0 THEN 'molecule_synonym|syn_type|synonyms' || '/' || array_to_string(list_transform(molecule_synonyms, lambda e: coalesce(regexp_replace(e.molecule_synonym, '([\\|/])', '\\\1', 'g'), '') || '|' || coalesce(regexp_replace(e.syn_type, '([\\|/])', '\\\1', 'g'), '') || '|' || coalesce(regexp_replace(e.synonyms, '([\\|/])', '\\\1', 'g'), '')), '/') ELSE '' END) AS molecule_synonyms__flat,
  (CASE WHEN len(coalesce(cross_references, [])) > 0 THEN 'xref_id|xref_name|xref_src' || '/' || array_to_string(list_transform(cross_references, lambda e: coalesce(regexp_replace(e.xref_id, '([\\|/])', '\\\1', 'g'), '') || '|' || coalesce(regexp_replace(e.xref_name, '([\\|/])', '\\\1', 'g'), '') || '|' || coalesce(regexp_replace(e.xref_src, '([\\|/])', '\\\1', 'g'), '')), '/') ELSE '' END) AS cross_references__flat
FROM (SELECT DISTINCT * FROM molecule_raw)
