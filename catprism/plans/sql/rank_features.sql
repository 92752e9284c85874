-- Entropy or normalized variance of every column, ranked together.
WITH s AS (
SELECT 'event_year' AS feature, CASE WHEN count(event_year) = 0 THEN NULL WHEN max(event_year) = min(event_year) THEN 0.0 ELSE var_samp(event_year) / pow(max(event_year) - min(event_year), 2) END AS score, 'var_norm' AS metric FROM homicide_cases
UNION ALL
SELECT 'event_month', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE event_month IS NOT NULL GROUP BY event_month)), 0.0), 'entropy'
UNION ALL
SELECT 'event_weekday', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE event_weekday IS NOT NULL GROUP BY event_weekday)), 0.0), 'entropy'
UNION ALL
SELECT 'hour_range', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE hour_range IS NOT NULL GROUP BY hour_range)), 0.0), 'entropy'
UNION ALL
SELECT 'sex', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE sex IS NOT NULL GROUP BY sex)), 0.0), 'entropy'
UNION ALL
SELECT 'legal_age' AS feature, CASE WHEN count(legal_age) = 0 THEN NULL WHEN max(legal_age) = min(legal_age) THEN 0.0 ELSE var_samp(legal_age) / pow(max(legal_age) - min(legal_age), 2) END AS score, 'var_norm' AS metric FROM homicide_cases
UNION ALL
SELECT 'natural_age' AS feature, CASE WHEN count(natural_age) = 0 THEN NULL WHEN max(natural_age) = min(natural_age) THEN 0.0 ELSE var_samp(natural_age) / pow(max(natural_age) - min(natural_age), 2) END AS score, 'var_norm' AS metric FROM homicide_cases
UNION ALL
SELECT 'age_group', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE age_group IS NOT NULL GROUP BY age_group)), 0.0), 'entropy'
UNION ALL
SELECT 'adult_group', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE adult_group IS NOT NULL GROUP BY adult_group)), 0.0), 'entropy'
UNION ALL
SELECT 'life_stage', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE life_stage IS NOT NULL GROUP BY life_stage)), 0.0), 'entropy'
UNION ALL
SELECT 'birth_country', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE birth_country IS NOT NULL GROUP BY birth_country)), 0.0), 'entropy'
UNION ALL
SELECT 'marital_status', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE marital_status IS NOT NULL GROUP BY marital_status)), 0.0), 'entropy'
UNION ALL
SELECT 'group_membership', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE group_membership IS NOT NULL GROUP BY group_membership)), 0.0), 'entropy'
UNION ALL
SELECT 'education', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE education IS NOT NULL GROUP BY education)), 0.0), 'entropy'
UNION ALL
SELECT 'ancestry', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE ancestry IS NOT NULL GROUP BY ancestry)), 0.0), 'entropy'
UNION ALL
SELECT 'municipality_code' AS feature, CASE WHEN count(municipality_code) = 0 THEN NULL WHEN max(municipality_code) = min(municipality_code) THEN 0.0 ELSE var_samp(municipality_code) / pow(max(municipality_code) - min(municipality_code), 2) END AS score, 'var_norm' AS metric FROM homicide_cases
UNION ALL
SELECT 'municipality', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE municipality IS NOT NULL GROUP BY municipality)), 0.0), 'entropy'
UNION ALL
SELECT 'department_code' AS feature, CASE WHEN count(department_code) = 0 THEN NULL WHEN max(department_code) = min(department_code) THEN 0.0 ELSE var_samp(department_code) / pow(max(department_code) - min(department_code), 2) END AS score, 'var_norm' AS metric FROM homicide_cases
UNION ALL
SELECT 'department', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE department IS NOT NULL GROUP BY department)), 0.0), 'entropy'
UNION ALL
SELECT 'area', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE area IS NOT NULL GROUP BY area)), 0.0), 'entropy'
UNION ALL
SELECT 'scene', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE scene IS NOT NULL GROUP BY scene)), 0.0), 'entropy'
UNION ALL
SELECT 'activity', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE activity IS NOT NULL GROUP BY activity)), 0.0), 'entropy'
UNION ALL
SELECT 'mechanism', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE mechanism IS NOT NULL GROUP BY mechanism)), 0.0), 'entropy'
UNION ALL
SELECT 'aggressor', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE aggressor IS NOT NULL GROUP BY aggressor)), 0.0), 'entropy'
UNION ALL
SELECT 'circumstance', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE circumstance IS NOT NULL GROUP BY circumstance)), 0.0), 'entropy'
UNION ALL
SELECT 'manner', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE manner IS NOT NULL GROUP BY manner)), 0.0), 'entropy'
UNION ALL
SELECT 'injury_diagnosis', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE injury_diagnosis IS NOT NULL GROUP BY injury_diagnosis)), 0.0), 'entropy'
UNION ALL
SELECT 'victim_condition', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE victim_condition IS NOT NULL GROUP BY victim_condition)), 0.0), 'entropy'
UNION ALL
SELECT 'transport_mode', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE transport_mode IS NOT NULL GROUP BY transport_mode)), 0.0), 'entropy'
UNION ALL
SELECT 'vehicle_service', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE vehicle_service IS NOT NULL GROUP BY vehicle_service)), 0.0), 'entropy'
UNION ALL
SELECT 'accident_class', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE accident_class IS NOT NULL GROUP BY accident_class)), 0.0), 'entropy'
UNION ALL
SELECT 'collision_object', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE collision_object IS NOT NULL GROUP BY collision_object)), 0.0), 'entropy'
UNION ALL
SELECT 'collision_object_service', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE collision_object_service IS NOT NULL GROUP BY collision_object_service)), 0.0), 'entropy'
UNION ALL
SELECT 'suicide_reason', coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE suicide_reason IS NOT NULL GROUP BY suicide_reason)), 0.0), 'entropy'
)
SELECT feature, score, metric, row_number() OVER (ORDER BY round(score, 12) DESC NULLS LAST, feature) AS rank FROM s
