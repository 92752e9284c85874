-- Nulls of the six projection columns become the label 'nan'.
SELECT case_id, event_year, event_month, event_weekday, hour_range, coalesce(sex, 'nan') AS sex, legal_age, natural_age, coalesce(age_group, 'nan') AS age_group, adult_group, life_stage, birth_country, marital_status, group_membership, education, ancestry, municipality_code, municipality, department_code, department, coalesce(area, 'nan') AS area, coalesce(scene, 'nan') AS scene, activity, mechanism, aggressor, coalesce(circumstance, 'nan') AS circumstance, coalesce(manner, 'nan') AS manner, injury_diagnosis, victim_condition, transport_mode, vehicle_service, accident_class, collision_object, collision_object_service, suicide_reason, published_at FROM homicide_cases
