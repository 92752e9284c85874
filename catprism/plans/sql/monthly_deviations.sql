WITH names AS (
    SELECT unnest(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
                   'septiembre', 'octubre', 'noviembre', 'diciembre']) AS name,
           unnest(range(1, 13)) AS number
),
dated AS (
    SELECT department, make_date(event_year, number, 1) AS month_start, case_id
    FROM homicide_cases JOIN names ON lower(trim(event_month)) = name
    WHERE department IS NOT NULL AND event_year IS NOT NULL
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM dated
),
monthly AS (
    SELECT d.department, c.month_start, count(DISTINCT x.case_id) AS cases
    FROM (SELECT DISTINCT department FROM dated) d CROSS JOIN calendar c
    LEFT JOIN dated x ON x.department = d.department AND x.month_start = c.month_start
    GROUP BY ALL
),
compared AS (
    SELECT *, count(*) OVER w AS months, avg(cases) OVER w AS mean, stddev_samp(cases) OVER w AS sd,
           min(cases) OVER w AS low, max(cases) OVER w AS high
    FROM monthly WINDOW w AS (PARTITION BY department ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT department, month_start, cases, CASE WHEN months = 12 THEN mean END AS expected,
       CASE WHEN months = 12 AND low <> high THEN (cases - mean) / sd END AS deviation
FROM compared
