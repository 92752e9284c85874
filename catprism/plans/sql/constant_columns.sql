-- Columns with at most one distinct non-null value.
SELECT column_name, value, has_nulls FROM (
SELECT 'case_id' AS column_name, CAST(min(case_id) AS VARCHAR) AS value, count(case_id) < count(*) AS has_nulls, count(DISTINCT case_id) AS d FROM homicide_cases
UNION ALL
SELECT 'event_year' AS column_name, CAST(min(event_year) AS VARCHAR) AS value, count(event_year) < count(*) AS has_nulls, count(DISTINCT event_year) AS d FROM homicide_cases
UNION ALL
SELECT 'event_month' AS column_name, CAST(min(event_month) AS VARCHAR) AS value, count(event_month) < count(*) AS has_nulls, count(DISTINCT event_month) AS d FROM homicide_cases
UNION ALL
SELECT 'event_weekday' AS column_name, CAST(min(event_weekday) AS VARCHAR) AS value, count(event_weekday) < count(*) AS has_nulls, count(DISTINCT event_weekday) AS d FROM homicide_cases
UNION ALL
SELECT 'hour_range' AS column_name, CAST(min(hour_range) AS VARCHAR) AS value, count(hour_range) < count(*) AS has_nulls, count(DISTINCT hour_range) AS d FROM homicide_cases
UNION ALL
SELECT 'sex' AS column_name, CAST(min(sex) AS VARCHAR) AS value, count(sex) < count(*) AS has_nulls, count(DISTINCT sex) AS d FROM homicide_cases
UNION ALL
SELECT 'legal_age' AS column_name, CAST(min(legal_age) AS VARCHAR) AS value, count(legal_age) < count(*) AS has_nulls, count(DISTINCT legal_age) AS d FROM homicide_cases
UNION ALL
SELECT 'natural_age' AS column_name, CAST(min(natural_age) AS VARCHAR) AS value, count(natural_age) < count(*) AS has_nulls, count(DISTINCT natural_age) AS d FROM homicide_cases
UNION ALL
SELECT 'age_group' AS column_name, CAST(min(age_group) AS VARCHAR) AS value, count(age_group) < count(*) AS has_nulls, count(DISTINCT age_group) AS d FROM homicide_cases
UNION ALL
SELECT 'adult_group' AS column_name, CAST(min(adult_group) AS VARCHAR) AS value, count(adult_group) < count(*) AS has_nulls, count(DISTINCT adult_group) AS d FROM homicide_cases
UNION ALL
SELECT 'life_stage' AS column_name, CAST(min(life_stage) AS VARCHAR) AS value, count(life_stage) < count(*) AS has_nulls, count(DISTINCT life_stage) AS d FROM homicide_cases
UNION ALL
SELECT 'birth_country' AS column_name, CAST(min(birth_country) AS VARCHAR) AS value, count(birth_country) < count(*) AS has_nulls, count(DISTINCT birth_country) AS d FROM homicide_cases
UNION ALL
SELECT 'marital_status' AS column_name, CAST(min(marital_status) AS VARCHAR) AS value, count(marital_status) < count(*) AS has_nulls, count(DISTINCT marital_status) AS d FROM homicide_cases
UNION ALL
SELECT 'group_membership' AS column_name, CAST(min(group_membership) AS VARCHAR) AS value, count(group_membership) < count(*) AS has_nulls, count(DISTINCT group_membership) AS d FROM homicide_cases
UNION ALL
SELECT 'education' AS column_name, CAST(min(education) AS VARCHAR) AS value, count(education) < count(*) AS has_nulls, count(DISTINCT education) AS d FROM homicide_cases
UNION ALL
SELECT 'ancestry' AS column_name, CAST(min(ancestry) AS VARCHAR) AS value, count(ancestry) < count(*) AS has_nulls, count(DISTINCT ancestry) AS d FROM homicide_cases
UNION ALL
SELECT 'municipality_code' AS column_name, CAST(min(municipality_code) AS VARCHAR) AS value, count(municipality_code) < count(*) AS has_nulls, count(DISTINCT municipality_code) AS d FROM homicide_cases
UNION ALL
SELECT 'municipality' AS column_name, CAST(min(municipality) AS VARCHAR) AS value, count(municipality) < count(*) AS has_nulls, count(DISTINCT municipality) AS d FROM homicide_cases
UNION ALL
SELECT 'department_code' AS column_name, CAST(min(department_code) AS VARCHAR) AS value, count(department_code) < count(*) AS has_nulls, count(DISTINCT department_code) AS d FROM homicide_cases
UNION ALL
SELECT 'department' AS column_name, CAST(min(department) AS VARCHAR) AS value, count(department) < count(*) AS has_nulls, count(DISTINCT department) AS d FROM homicide_cases
UNION ALL
SELECT 'area' AS column_name, CAST(min(area) AS VARCHAR) AS value, count(area) < count(*) AS has_nulls, count(DISTINCT area) AS d FROM homicide_cases
UNION ALL
SELECT 'scene' AS column_name, CAST(min(scene) AS VARCHAR) AS value, count(scene) < count(*) AS has_nulls, count(DISTINCT scene) AS d FROM homicide_cases
UNION ALL
SELECT 'activity' AS column_name, CAST(min(activity) AS VARCHAR) AS value, count(activity) < count(*) AS has_nulls, count(DISTINCT activity) AS d FROM homicide_cases
UNION ALL
SELECT 'mechanism' AS column_name, CAST(min(mechanism) AS VARCHAR) AS value, count(mechanism) < count(*) AS has_nulls, count(DISTINCT mechanism) AS d FROM homicide_cases
UNION ALL
SELECT 'aggressor' AS column_name, CAST(min(aggressor) AS VARCHAR) AS value, count(aggressor) < count(*) AS has_nulls, count(DISTINCT aggressor) AS d FROM homicide_cases
UNION ALL
SELECT 'circumstance' AS column_name, CAST(min(circumstance) AS VARCHAR) AS value, count(circumstance) < count(*) AS has_nulls, count(DISTINCT circumstance) AS d FROM homicide_cases
UNION ALL
SELECT 'manner' AS column_name, CAST(min(manner) AS VARCHAR) AS value, count(manner) < count(*) AS has_nulls, count(DISTINCT manner) AS d FROM homicide_cases
UNION ALL
SELECT 'injury_diagnosis' AS column_name, CAST(min(injury_diagnosis) AS VARCHAR) AS value, count(injury_diagnosis) < count(*) AS has_nulls, count(DISTINCT injury_diagnosis) AS d FROM homicide_cases
UNION ALL
SELECT 'victim_condition' AS column_name, CAST(min(victim_condition) AS VARCHAR) AS value, count(victim_condition) < count(*) AS has_nulls, count(DISTINCT victim_condition) AS d FROM homicide_cases
UNION ALL
SELECT 'transport_mode' AS column_name, CAST(min(transport_mode) AS VARCHAR) AS value, count(transport_mode) < count(*) AS has_nulls, count(DISTINCT transport_mode) AS d FROM homicide_cases
UNION ALL
SELECT 'vehicle_service' AS column_name, CAST(min(vehicle_service) AS VARCHAR) AS value, count(vehicle_service) < count(*) AS has_nulls, count(DISTINCT vehicle_service) AS d FROM homicide_cases
UNION ALL
SELECT 'accident_class' AS column_name, CAST(min(accident_class) AS VARCHAR) AS value, count(accident_class) < count(*) AS has_nulls, count(DISTINCT accident_class) AS d FROM homicide_cases
UNION ALL
SELECT 'collision_object' AS column_name, CAST(min(collision_object) AS VARCHAR) AS value, count(collision_object) < count(*) AS has_nulls, count(DISTINCT collision_object) AS d FROM homicide_cases
UNION ALL
SELECT 'collision_object_service' AS column_name, CAST(min(collision_object_service) AS VARCHAR) AS value, count(collision_object_service) < count(*) AS has_nulls, count(DISTINCT collision_object_service) AS d FROM homicide_cases
UNION ALL
SELECT 'suicide_reason' AS column_name, CAST(min(suicide_reason) AS VARCHAR) AS value, count(suicide_reason) < count(*) AS has_nulls, count(DISTINCT suicide_reason) AS d FROM homicide_cases
UNION ALL
SELECT 'published_at' AS column_name, CAST(min(published_at) AS VARCHAR) AS value, count(published_at) < count(*) AS has_nulls, count(DISTINCT published_at) AS d FROM homicide_cases
) WHERE d <= 1
