-- Marital status collapsed by the rules; other labels become null.
WITH r AS (SELECT raw_label, group_label FROM recode_rules WHERE column_name = 'marital_status')
SELECT case_id, event_year, event_month, event_weekday, hour_range, sex, legal_age, natural_age, age_group, adult_group, life_stage, birth_country, r.group_label AS marital_status, group_membership, education, ancestry, municipality_code, municipality, department_code, department, area, scene, activity, mechanism, aggressor, circumstance, manner, injury_diagnosis, victim_condition, transport_mode, vehicle_service, accident_class, collision_object, collision_object_service, suicide_reason, published_at FROM homicide_cases h LEFT JOIN r ON r.raw_label = h.marital_status
