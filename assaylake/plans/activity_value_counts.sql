SELECT 'standard_type' AS column_name, standard_type AS value, count(*) AS n FROM activity_raw WHERE standard_type IS NOT NULL GROUP BY standard_type
UNION ALL
SELECT 'standard_units', standard_units, count(*) FROM activity_raw WHERE standard_units IS NOT NULL GROUP BY standard_units
