-- Entropy in nats of each categorical column over its non-null labels.
WITH l AS (SELECT 'event_month' AS column_name, CAST(event_month AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'event_weekday' AS column_name, CAST(event_weekday AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'hour_range' AS column_name, CAST(hour_range AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'sex' AS column_name, CAST(sex AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'age_group' AS column_name, CAST(age_group AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'adult_group' AS column_name, CAST(adult_group AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'life_stage' AS column_name, CAST(life_stage AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'birth_country' AS column_name, CAST(birth_country AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'marital_status' AS column_name, CAST(marital_status AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'group_membership' AS column_name, CAST(group_membership AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'education' AS column_name, CAST(education AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'ancestry' AS column_name, CAST(ancestry AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'municipality' AS column_name, CAST(municipality AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'department' AS column_name, CAST(department AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'area' AS column_name, CAST(area AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'scene' AS column_name, CAST(scene AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'activity' AS column_name, CAST(activity AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'mechanism' AS column_name, CAST(mechanism AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'aggressor' AS column_name, CAST(aggressor AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'circumstance' AS column_name, CAST(circumstance AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'manner' AS column_name, CAST(manner AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'victim_condition' AS column_name, CAST(victim_condition AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'transport_mode' AS column_name, CAST(transport_mode AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'vehicle_service' AS column_name, CAST(vehicle_service AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'accident_class' AS column_name, CAST(accident_class AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'collision_object' AS column_name, CAST(collision_object AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'collision_object_service' AS column_name, CAST(collision_object_service AS VARCHAR) AS value FROM homicide_cases
UNION ALL
SELECT 'suicide_reason' AS column_name, CAST(suicide_reason AS VARCHAR) AS value FROM homicide_cases),
c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
names AS (SELECT DISTINCT column_name FROM l),
p AS (SELECT column_name, count(*) AS labels,
             -sum((n / tot) * ln(n / tot)) AS h
      FROM (SELECT *, sum(n) OVER (PARTITION BY column_name) AS tot FROM c) GROUP BY column_name)
SELECT names.column_name, coalesce(p.labels, 0) AS labels,
       CASE WHEN coalesce(p.labels, 0) < 2 THEN 0.0 ELSE greatest(p.h, 0.0) END AS entropy
FROM names LEFT JOIN p USING (column_name)
