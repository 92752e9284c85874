-- 'Sin información' group membership replaced by the most frequent other value.
WITH m AS (
  SELECT group_membership AS mode FROM homicide_cases
  WHERE group_membership IS NOT NULL AND lower(trim(group_membership, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) <> 'sin información'
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT case_id, event_year, event_month, event_weekday, hour_range, sex, legal_age, natural_age, age_group, adult_group, life_stage, birth_country, marital_status, CASE WHEN lower(trim(group_membership, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = 'sin información' AND (SELECT mode FROM m) IS NOT NULL THEN (SELECT mode FROM m) ELSE group_membership END AS group_membership, education, ancestry, municipality_code, municipality, department_code, department, area, scene, activity, mechanism, aggressor, circumstance, manner, injury_diagnosis, victim_condition, transport_mode, vehicle_service, accident_class, collision_object, collision_object_service, suicide_reason, published_at FROM homicide_cases
