SELECT activity_id, load_meta_id, page_no, item_pos, (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(standard_value, '(,|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])+', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) >= 0 THEN TRY_CAST(regexp_extract(regexp_replace(standard_value, '(,|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])+', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END) AS standard_value, (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(standard_upper_value, '(,|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])+', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) >= 0 THEN TRY_CAST(regexp_extract(regexp_replace(standard_upper_value, '(,|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])+', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END) AS standard_upper_value,
  (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(upper_value, '(,|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])+', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) >= 0 THEN TRY_CAST(regexp_extract(regexp_replace(upper_value, '(,|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])+', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END) AS upper_value, (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(lower_value, '(,|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])+', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) >= 0 THEN TRY_CAST(regexp_extract(regexp_replace(lower_value, '(,|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])+', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END) AS lower_value
FROM activity_raw
