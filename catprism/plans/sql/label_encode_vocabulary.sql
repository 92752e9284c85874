-- The code of each label of each categorical column (null last).
WITH l AS (SELECT DISTINCT 'event_month' AS column_name, event_month AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'event_weekday' AS column_name, event_weekday AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'hour_range' AS column_name, hour_range AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'sex' AS column_name, sex AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'age_group' AS column_name, age_group AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'adult_group' AS column_name, adult_group AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'life_stage' AS column_name, life_stage AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'birth_country' AS column_name, birth_country AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'marital_status' AS column_name, marital_status AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'group_membership' AS column_name, group_membership AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'education' AS column_name, education AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'ancestry' AS column_name, ancestry AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'municipality' AS column_name, municipality AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'department' AS column_name, department AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'area' AS column_name, area AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'scene' AS column_name, scene AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'activity' AS column_name, activity AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'mechanism' AS column_name, mechanism AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'aggressor' AS column_name, aggressor AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'circumstance' AS column_name, circumstance AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'manner' AS column_name, manner AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'victim_condition' AS column_name, victim_condition AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'transport_mode' AS column_name, transport_mode AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'vehicle_service' AS column_name, vehicle_service AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'accident_class' AS column_name, accident_class AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'collision_object' AS column_name, collision_object AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'collision_object_service' AS column_name, collision_object_service AS value FROM homicide_cases
UNION ALL
SELECT DISTINCT 'suicide_reason' AS column_name, suicide_reason AS value FROM homicide_cases)
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST) - 1 AS code FROM l
