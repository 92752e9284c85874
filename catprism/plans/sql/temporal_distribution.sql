-- Cases by year (with the change from the previous year), month and weekday.
WITH y AS (SELECT event_year, count(*) AS n FROM homicide_cases WHERE event_year IS NOT NULL GROUP BY 1)
SELECT 'year' AS dimension, CAST(event_year AS VARCHAR) AS value, n, n - lag(n) OVER (ORDER BY event_year) AS change FROM y
UNION ALL
SELECT 'month', event_month, count(*), CAST(NULL AS BIGINT) FROM homicide_cases WHERE event_month IS NOT NULL GROUP BY event_month
UNION ALL
SELECT 'weekday', event_weekday, count(*), CAST(NULL AS BIGINT) FROM homicide_cases WHERE event_weekday IS NOT NULL GROUP BY event_weekday
