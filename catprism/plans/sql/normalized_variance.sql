-- Sample variance over squared range of each integer column but the key.
SELECT * FROM (
SELECT 'event_year', CASE WHEN count(event_year) = 0 THEN NULL WHEN max(event_year) = min(event_year) THEN 0.0 ELSE var_samp(event_year) / pow(max(event_year) - min(event_year), 2) END FROM homicide_cases
UNION ALL
SELECT 'legal_age', CASE WHEN count(legal_age) = 0 THEN NULL WHEN max(legal_age) = min(legal_age) THEN 0.0 ELSE var_samp(legal_age) / pow(max(legal_age) - min(legal_age), 2) END FROM homicide_cases
UNION ALL
SELECT 'natural_age', CASE WHEN count(natural_age) = 0 THEN NULL WHEN max(natural_age) = min(natural_age) THEN 0.0 ELSE var_samp(natural_age) / pow(max(natural_age) - min(natural_age), 2) END FROM homicide_cases
UNION ALL
SELECT 'municipality_code', CASE WHEN count(municipality_code) = 0 THEN NULL WHEN max(municipality_code) = min(municipality_code) THEN 0.0 ELSE var_samp(municipality_code) / pow(max(municipality_code) - min(municipality_code), 2) END FROM homicide_cases
UNION ALL
SELECT 'department_code', CASE WHEN count(department_code) = 0 THEN NULL WHEN max(department_code) = min(department_code) THEN 0.0 ELSE var_samp(department_code) / pow(max(department_code) - min(department_code), 2) END FROM homicide_cases
) AS t(column_name, var_norm)
