-- The case table without legal age, life stage and both codes.
SELECT case_id, event_year, event_month, event_weekday, hour_range, sex, natural_age, age_group, adult_group, birth_country, marital_status, group_membership, education, ancestry, municipality, department, area, scene, activity, mechanism, aggressor, circumstance, manner, injury_diagnosis, victim_condition, transport_mode, vehicle_service, accident_class, collision_object, collision_object_service, suicide_reason, published_at FROM homicide_cases
