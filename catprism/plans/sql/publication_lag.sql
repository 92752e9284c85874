-- How many cases of each event year were published two or more years late.
SELECT event_year, count(*) AS n,
       count(*) FILTER (WHERE published_at >= make_timestamptz(CAST(event_year + 2 AS BIGINT), 1, 1, 0, 0, 0.0, 'UTC')) AS late,
       count(*) FILTER (WHERE published_at >= make_timestamptz(CAST(event_year + 2 AS BIGINT), 1, 1, 0, 0, 0.0, 'UTC')) / count(*) AS late_share,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM homicide_cases WHERE event_year IS NOT NULL GROUP BY event_year
