-- Case rows whose codes or names disagree with the municipality table.
SELECT h.case_id, h.municipality_code,
  CASE WHEN h.municipality_code IS NULL THEN 'missing_code'
       WHEN m.municipality_code IS NULL THEN 'unknown_code'
       WHEN h.department_code IS DISTINCT FROM m.department_code THEN 'department_mismatch'
       WHEN h.municipality IS DISTINCT FROM m.municipality OR h.department IS DISTINCT FROM m.department THEN 'name_mismatch' END AS reason
FROM homicide_cases h LEFT JOIN municipalities m ON m.municipality_code = h.municipality_code
WHERE h.municipality_code IS NULL OR m.municipality_code IS NULL OR h.department_code IS DISTINCT FROM m.department_code
   OR h.municipality IS DISTINCT FROM m.municipality OR h.department IS DISTINCT FROM m.department
