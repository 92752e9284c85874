-- Percent of missing cells per categorical column and event year.
WITH l AS (SELECT event_year, 'event_month' AS column_name, event_month AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'event_weekday' AS column_name, event_weekday AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'hour_range' AS column_name, hour_range AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'sex' AS column_name, sex AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'age_group' AS column_name, age_group AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'adult_group' AS column_name, adult_group AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'life_stage' AS column_name, life_stage AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'birth_country' AS column_name, birth_country AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'marital_status' AS column_name, marital_status AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'group_membership' AS column_name, group_membership AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'education' AS column_name, education AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'ancestry' AS column_name, ancestry AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'municipality' AS column_name, municipality AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'department' AS column_name, department AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'area' AS column_name, area AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'scene' AS column_name, scene AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'activity' AS column_name, activity AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'mechanism' AS column_name, mechanism AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'aggressor' AS column_name, aggressor AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'circumstance' AS column_name, circumstance AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'manner' AS column_name, manner AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'victim_condition' AS column_name, victim_condition AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'transport_mode' AS column_name, transport_mode AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'vehicle_service' AS column_name, vehicle_service AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'accident_class' AS column_name, accident_class AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'collision_object' AS column_name, collision_object AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'collision_object_service' AS column_name, collision_object_service AS value FROM homicide_cases WHERE event_year IS NOT NULL
UNION ALL
SELECT event_year, 'suicide_reason' AS column_name, suicide_reason AS value FROM homicide_cases WHERE event_year IS NOT NULL)
SELECT event_year, column_name, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL OR lower(trim(value, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '' OR lower(trim(value, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('sin información', 'desconocido', 'no aplica', 'no registra')) AS missing,
       round_even(100.0 * count(*) FILTER (WHERE value IS NULL OR lower(trim(value, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = '' OR lower(trim(value, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('sin información', 'desconocido', 'no aplica', 'no registra')) / count(*), 2) AS pct_missing
FROM l GROUP BY 1, 2
