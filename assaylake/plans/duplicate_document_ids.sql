SELECT document_chembl_id, count(*) AS n_rows, list_sort(list_filter([CASE WHEN count(DISTINCT document_chembl_id) + max(CASE WHEN document_chembl_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'document_chembl_id' END, CASE WHEN count(DISTINCT doc_type) + max(CASE WHEN doc_type IS NULL THEN 1 ELSE 0 END) > 1 THEN 'doc_type' END, CASE WHEN count(DISTINCT journal) + max(CASE WHEN journal IS NULL THEN 1 ELSE 0 END) > 1 THEN 'journal' END, CASE WHEN count(DISTINCT journal_full_title) + max(CASE WHEN journal_full_title IS NULL THEN 1 ELSE 0 END) > 1 THEN 'journal_full_title' END, CASE WHEN count(DISTINCT doi) + max(CASE WHEN doi IS NULL THEN 1 ELSE 0 END) > 1 THEN 'doi' END, CASE WHEN count(DISTINCT src_id) + max(CASE WHEN src_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'src_id' END, CASE WHEN count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) > 1 THEN 'title' END, CASE WHEN count(DISTINCT abstract) + max(CASE WHEN abstract IS NULL THEN 1 ELSE 0 END) > 1 THEN 'abstract' END, CASE WHEN count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) > 1 THEN 'year' END, CASE WHEN count(DISTINCT volume) + max(CASE WHEN volume IS NULL THEN 1 ELSE 0 END) > 1 THEN 'volume' END, CASE WHEN count(DISTINCT issue) + max(CASE WHEN issue IS NULL THEN 1 ELSE 0 END) > 1 THEN 'issue' END, CASE WHEN count(DISTINCT first_page) + max(CASE WHEN first_page IS NULL THEN 1 ELSE 0 END) > 1 THEN 'first_page' END, CASE WHEN count(DISTINCT last_page) + max(CASE WHEN last_page IS NULL THEN 1 ELSE 0 END) > 1 THEN 'last_page' END, CASE WHEN count(DISTINCT pubmed_id) + max(CASE WHEN pubmed_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'pubmed_id' END, CASE WHEN count(DISTINCT authors) + max(CASE WHEN authors IS NULL THEN 1 ELSE 0 END) > 1 THEN 'authors' END, CASE WHEN count(DISTINCT load_meta_id) + max(CASE WHEN load_meta_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'load_meta_id' END, CASE WHEN count(DISTINCT fetched_at) + max(CASE WHEN fetched_at IS NULL THEN 1 ELSE 0 END) > 1 THEN 'fetched_at' END], lambda x: x IS NOT NULL)) AS differing_columns
FROM document_raw GROUP BY document_chembl_id HAVING count(*) > 1
