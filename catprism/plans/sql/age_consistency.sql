-- Cases with impossible ages or ages that contradict their band or adult flag.
WITH b AS (SELECT legal_age AS a, natural_age, adult_group,
  CASE WHEN regexp_matches(age_group, '^\((\d+) a (\d+)\)$') THEN CAST(regexp_extract(age_group, '^\((\d+) a (\d+)\)$', 1) AS BIGINT)
       WHEN regexp_matches(age_group, '^\((\d+) y más\)$') THEN CAST(regexp_extract(age_group, '^\((\d+) y más\)$', 1) AS BIGINT) END AS lo,
  CASE WHEN regexp_matches(age_group, '^\((\d+) a (\d+)\)$') THEN CAST(regexp_extract(age_group, '^\((\d+) a (\d+)\)$', 2) AS BIGINT) END AS hi,
  age_group FROM homicide_cases)
SELECT 'impossible_age' AS issue, count(*) FILTER (WHERE a IS NOT NULL AND (a < 0 OR a > 120)) AS n FROM b
UNION ALL SELECT 'band_mismatch', count(*) FILTER (WHERE a IS NOT NULL AND age_group IS NOT NULL AND a BETWEEN 0 AND 120 AND (a < lo OR (hi IS NOT NULL AND a > hi))) FROM b
UNION ALL SELECT 'adult_mismatch', count(*) FILTER (WHERE (adult_group = 'Menor de edad (<18 años)' AND a >= 18) OR (adult_group = 'Mayor de edad (>18 años)' AND a < 18)) FROM b
UNION ALL SELECT 'age_disagreement', count(*) FILTER (WHERE a IS NOT NULL AND natural_age IS NOT NULL AND a <> natural_age) FROM b
