-- Birth countries seen fewer than 50 times become 'Otros'.
WITH c AS (SELECT birth_country AS b, count(*) AS n FROM homicide_cases WHERE birth_country IS NOT NULL GROUP BY 1)
SELECT case_id, event_year, event_month, event_weekday, hour_range, sex, legal_age, natural_age, age_group, adult_group, life_stage, CASE WHEN c.n < 50 THEN 'Otros' ELSE h.birth_country END AS birth_country, marital_status, group_membership, education, ancestry, municipality_code, municipality, department_code, department, area, scene, activity, mechanism, aggressor, circumstance, manner, injury_diagnosis, victim_condition, transport_mode, vehicle_service, accident_class, collision_object, collision_object_service, suicide_reason, published_at FROM homicide_cases h LEFT JOIN c ON c.b = h.birth_country
