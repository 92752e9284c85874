WITH names AS (SELECT municipality, department, count(*) AS n, min(municipality_code) AS code FROM municipalities GROUP BY 1, 2),
found AS (
  SELECT c.*, m.municipality_code AS by_code, coalesce(m.municipality_code, n.code) AS code
  FROM homicide_cases c LEFT JOIN municipalities m ON c.municipality_code = m.municipality_code
  LEFT JOIN names n ON n.n = 1 AND n.municipality = c.municipality AND n.department = c.department)
SELECT f.* EXCLUDE (by_code, code, municipality_code, municipality, department_code, department),
  coalesce(p.municipality_code, f.municipality_code) AS municipality_code, CASE WHEN f.code IS NULL THEN f.municipality ELSE p.municipality END AS municipality,
  CASE WHEN f.code IS NULL THEN f.department_code ELSE p.department_code END AS department_code, CASE WHEN f.code IS NULL THEN f.department ELSE p.department END AS department,
  CASE WHEN f.code IS NULL THEN 'unresolved'
    WHEN p.municipality_code IS NOT DISTINCT FROM f.municipality_code AND p.municipality IS NOT DISTINCT FROM f.municipality
      AND p.department_code IS NOT DISTINCT FROM f.department_code AND p.department IS NOT DISTINCT FROM f.department THEN 'none'
    WHEN f.by_code IS NOT NULL THEN 'from_code' ELSE 'from_names' END AS repair
FROM found f LEFT JOIN municipalities p ON p.municipality_code = f.code
