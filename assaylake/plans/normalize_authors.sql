WITH x AS (SELECT document_chembl_id, fetched_at, list_filter(list_transform(string_split_regex(coalesce(authors, ''), '[;,]'), lambda x: regexp_replace(regexp_replace(x, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS p FROM document_raw)
SELECT document_chembl_id, fetched_at, array_to_string(p, ', ') AS authors, CAST(len(p) AS INTEGER) AS authors_count FROM x
