-- Case ids found in two or more rows, with their number of distinct versions.
WITH r AS (SELECT case_id, count(*) AS rows, min(published_at) AS first_published, max(published_at) AS last_published FROM homicide_cases GROUP BY case_id HAVING count(*) >= 2),
v AS (SELECT case_id, count(*) AS versions FROM (SELECT DISTINCT * FROM homicide_cases) GROUP BY case_id)
SELECT r.case_id, r.rows, v.versions, r.first_published, r.last_published FROM r JOIN v USING (case_id)
