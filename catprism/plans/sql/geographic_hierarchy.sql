-- Counts, shares and leaders per department and per municipality within its department.
WITH t AS (SELECT count(*) AS total FROM homicide_cases),
d AS (SELECT department, count(*) AS n FROM homicide_cases GROUP BY department),
m AS (SELECT department, municipality, count(*) AS n FROM homicide_cases GROUP BY department, municipality),
rd AS (SELECT 'department' AS level, department, CAST(NULL AS VARCHAR) AS municipality, n,
              row_number() OVER (ORDER BY n DESC, department ASC NULLS LAST) AS rank FROM d),
rm AS (SELECT 'municipality', department, municipality, n,
              row_number() OVER (PARTITION BY department ORDER BY n DESC, municipality ASC NULLS LAST) FROM m),
u AS (SELECT * FROM rd UNION ALL SELECT * FROM rm)
SELECT level, department, municipality, n, n / t.total AS share, rank, rank <= 3 AS leader FROM u, t
