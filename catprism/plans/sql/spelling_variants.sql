-- Labels that differ only in case, edge space or accents, with their most frequent spelling.
WITH l AS (SELECT 'event_month' AS column_name, event_month AS value FROM homicide_cases WHERE event_month IS NOT NULL
UNION ALL
SELECT 'event_weekday' AS column_name, event_weekday AS value FROM homicide_cases WHERE event_weekday IS NOT NULL
UNION ALL
SELECT 'hour_range' AS column_name, hour_range AS value FROM homicide_cases WHERE hour_range IS NOT NULL
UNION ALL
SELECT 'sex' AS column_name, sex AS value FROM homicide_cases WHERE sex IS NOT NULL
UNION ALL
SELECT 'age_group' AS column_name, age_group AS value FROM homicide_cases WHERE age_group IS NOT NULL
UNION ALL
SELECT 'adult_group' AS column_name, adult_group AS value FROM homicide_cases WHERE adult_group IS NOT NULL
UNION ALL
SELECT 'life_stage' AS column_name, life_stage AS value FROM homicide_cases WHERE life_stage IS NOT NULL
UNION ALL
SELECT 'birth_country' AS column_name, birth_country AS value FROM homicide_cases WHERE birth_country IS NOT NULL
UNION ALL
SELECT 'marital_status' AS column_name, marital_status AS value FROM homicide_cases WHERE marital_status IS NOT NULL
UNION ALL
SELECT 'group_membership' AS column_name, group_membership AS value FROM homicide_cases WHERE group_membership IS NOT NULL
UNION ALL
SELECT 'education' AS column_name, education AS value FROM homicide_cases WHERE education IS NOT NULL
UNION ALL
SELECT 'ancestry' AS column_name, ancestry AS value FROM homicide_cases WHERE ancestry IS NOT NULL
UNION ALL
SELECT 'municipality' AS column_name, municipality AS value FROM homicide_cases WHERE municipality IS NOT NULL
UNION ALL
SELECT 'department' AS column_name, department AS value FROM homicide_cases WHERE department IS NOT NULL
UNION ALL
SELECT 'area' AS column_name, area AS value FROM homicide_cases WHERE area IS NOT NULL
UNION ALL
SELECT 'scene' AS column_name, scene AS value FROM homicide_cases WHERE scene IS NOT NULL
UNION ALL
SELECT 'activity' AS column_name, activity AS value FROM homicide_cases WHERE activity IS NOT NULL
UNION ALL
SELECT 'mechanism' AS column_name, mechanism AS value FROM homicide_cases WHERE mechanism IS NOT NULL
UNION ALL
SELECT 'aggressor' AS column_name, aggressor AS value FROM homicide_cases WHERE aggressor IS NOT NULL
UNION ALL
SELECT 'circumstance' AS column_name, circumstance AS value FROM homicide_cases WHERE circumstance IS NOT NULL
UNION ALL
SELECT 'manner' AS column_name, manner AS value FROM homicide_cases WHERE manner IS NOT NULL
UNION ALL
SELECT 'victim_condition' AS column_name, victim_condition AS value FROM homicide_cases WHERE victim_condition IS NOT NULL
UNION ALL
SELECT 'transport_mode' AS column_name, transport_mode AS value FROM homicide_cases WHERE transport_mode IS NOT NULL
UNION ALL
SELECT 'vehicle_service' AS column_name, vehicle_service AS value FROM homicide_cases WHERE vehicle_service IS NOT NULL
UNION ALL
SELECT 'accident_class' AS column_name, accident_class AS value FROM homicide_cases WHERE accident_class IS NOT NULL
UNION ALL
SELECT 'collision_object' AS column_name, collision_object AS value FROM homicide_cases WHERE collision_object IS NOT NULL
UNION ALL
SELECT 'collision_object_service' AS column_name, collision_object_service AS value FROM homicide_cases WHERE collision_object_service IS NOT NULL
UNION ALL
SELECT 'suicide_reason' AS column_name, suicide_reason AS value FROM homicide_cases WHERE suicide_reason IS NOT NULL),
c AS (SELECT column_name, value, count(*) AS n, strip_accents(lower(trim(value, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))) AS k FROM l GROUP BY 1, 2),
s AS (SELECT *, count(*) OVER (PARTITION BY column_name, k) AS size,
             first_value(value) OVER (PARTITION BY column_name, k ORDER BY n DESC, value) AS canonical FROM c)
SELECT column_name, value, n, canonical FROM s WHERE size >= 2
