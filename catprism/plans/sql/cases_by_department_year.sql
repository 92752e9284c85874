-- Cases per department and year, share of the year and change from the previous year.
WITH c AS (SELECT department, event_year, count(*) AS n FROM homicide_cases WHERE department IS NOT NULL AND event_year IS NOT NULL GROUP BY 1, 2)
SELECT a.department, a.event_year, a.n, a.n / sum(a.n) OVER (PARTITION BY a.event_year) AS year_share, a.n - p.n AS change
FROM c a LEFT JOIN c p ON p.department = a.department AND p.event_year = a.event_year - 1
