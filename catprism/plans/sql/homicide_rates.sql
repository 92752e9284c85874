WITH years AS (SELECT DISTINCT event_year FROM homicide_cases WHERE event_year IS NOT NULL),
found AS (
    SELECT municipality_code, event_year, count(DISTINCT case_id) AS n
    FROM homicide_cases GROUP BY ALL
),
rates AS (
    SELECT m.municipality_code, y.event_year, m.municipality, m.department, coalesce(f.n, 0) AS cases, m.population,
           CASE WHEN m.population <> 0 THEN 100000.0 * coalesce(f.n, 0) / m.population END AS rate
    FROM municipalities m CROSS JOIN years y
    LEFT JOIN found f ON f.municipality_code = m.municipality_code AND f.event_year = y.event_year
)
SELECT *, row_number() OVER (PARTITION BY event_year ORDER BY rate DESC NULLS LAST, municipality_code) AS rank
FROM rates
