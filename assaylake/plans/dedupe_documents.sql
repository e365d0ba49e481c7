SELECT document_chembl_id, journal, doi, fetched_at, load_meta_id FROM (
  SELECT *, row_number() OVER (PARTITION BY document_chembl_id ORDER BY document_chembl_id ASC NULLS LAST, doc_type ASC NULLS LAST, journal ASC NULLS LAST, journal_full_title ASC NULLS LAST, doi ASC NULLS LAST, src_id ASC NULLS LAST, title ASC NULLS LAST, abstract ASC NULLS LAST, year ASC NULLS LAST, volume ASC NULLS LAST, issue ASC NULLS LAST, first_page ASC NULLS LAST, last_page ASC NULLS LAST, pubmed_id ASC NULLS LAST, authors ASC NULLS LAST, load_meta_id ASC NULLS LAST, fetched_at ASC NULLS LAST) AS _rn FROM document_raw) WHERE _rn = 1
