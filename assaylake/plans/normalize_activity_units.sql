SELECT activity_id, load_meta_id, page_no, item_pos, (CASE lower(regexp_replace(units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'nanomolar' THEN 'nM' WHEN 'nmol' THEN 'nM' WHEN 'nm' THEN 'nM' WHEN 'µm' THEN 'μM' WHEN 'um' THEN 'μM' WHEN 'micromolar' THEN 'μM' WHEN 'microm' THEN 'μM' WHEN 'umol' THEN 'μM' WHEN 'millimolar' THEN 'mM' WHEN 'millim' THEN 'mM' WHEN 'mmol' THEN 'mM' WHEN 'percent' THEN '%' WHEN 'pct' THEN '%' WHEN 'ratios' THEN 'ratio' ELSE regexp_replace(units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END) AS units, (CASE lower(regexp_replace(standard_units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'nanomolar' THEN 'nM' WHEN 'nmol' THEN 'nM' WHEN 'nm' THEN 'nM' WHEN 'µm' THEN 'μM' WHEN 'um' THEN 'μM' WHEN 'micromolar' THEN 'μM' WHEN 'microm' THEN 'μM' WHEN 'umol' THEN 'μM' WHEN 'millimolar' THEN 'mM' WHEN 'millim' THEN 'mM' WHEN 'mmol' THEN 'mM' WHEN 'percent' THEN '%' WHEN 'pct' THEN '%' WHEN 'ratios' THEN 'ratio' ELSE regexp_replace(standard_units, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END) AS standard_units FROM activity_raw
