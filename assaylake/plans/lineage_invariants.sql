SELECT load_meta_id, page_no, 'time_window' AS "check", 'error' AS severity FROM load_page
  WHERE coalesce(started_at > finished_at, false) OR coalesce(finished_at > ingested_at, false)
UNION ALL SELECT load_meta_id, page_no, 'params_json', 'error' FROM load_page WHERE NOT coalesce(json_valid(request_params_json), false)
UNION ALL SELECT load_meta_id, page_no, 'status_enum', 'error' FROM load_page WHERE status IS NULL OR status NOT IN ('success', 'warning', 'error')
UNION ALL SELECT load_meta_id, page_no, 'error_without_message', 'warning' FROM load_page
  WHERE lower(regexp_replace(status, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'error' AND (coalesce(regexp_replace(error_message, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') = '')
