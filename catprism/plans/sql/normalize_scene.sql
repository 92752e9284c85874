-- Scene stripped and lower-cased, with its known misspellings merged.
WITH r AS (SELECT raw_label, group_label FROM recode_rules WHERE column_name = 'scene')
SELECT h.case_id, event_year, event_month, event_weekday, hour_range, sex, legal_age, natural_age, age_group, adult_group, life_stage, birth_country, marital_status, group_membership, education, ancestry, municipality_code, municipality, department_code, department, area, coalesce(r.group_label, lower(trim(h.scene, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))) AS scene, activity, mechanism, aggressor, circumstance, manner, injury_diagnosis, victim_condition, transport_mode, vehicle_service, accident_class, collision_object, collision_object_service, suicide_reason, published_at FROM homicide_cases h LEFT JOIN r ON r.raw_label = lower(trim(h.scene, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))
