-- Circumstance collapsed into its groups; other labels and nulls become 'Otros'.
WITH r AS (SELECT raw_label, group_label FROM recode_rules WHERE column_name = 'circumstance')
SELECT case_id, event_year, event_month, event_weekday, hour_range, sex, legal_age, natural_age, age_group, adult_group, life_stage, birth_country, marital_status, group_membership, education, ancestry, municipality_code, municipality, department_code, department, area, scene, activity, mechanism, aggressor, coalesce(r.group_label, 'Otros') AS circumstance, manner, injury_diagnosis, victim_condition, transport_mode, vehicle_service, accident_class, collision_object, collision_object_service, suicide_reason, published_at FROM homicide_cases h LEFT JOIN r ON r.raw_label = h.circumstance
