WITH scenes AS (SELECT raw_label, group_label FROM recode_rules WHERE column_name = 'scene'),
groups AS (SELECT raw_label, group_label FROM recode_rules WHERE column_name = 'circumstance'),
c AS (
  SELECT h.sex, h.age_group, h.area, coalesce(s.group_label, h.tidy) AS scene, h.manner, coalesce(g.group_label, 'Otros') AS circumstance_group
  FROM (SELECT *, lower(trim(scene, chr(9) || chr(10) || chr(13) || chr(160) || ' ')) AS tidy FROM homicide_cases) h
  LEFT JOIN scenes s ON s.raw_label = h.tidy LEFT JOIN groups g ON g.raw_label = h.circumstance
  WHERE coalesce(g.group_label, 'Otros') <> 'Sin información'),
subsets AS (SELECT unnest(range(1, 32)) AS s),
conditions AS (
  SELECT s, CASE WHEN s & 1 > 0 THEN sex END AS sex, CASE WHEN s & 2 > 0 THEN age_group END AS age_group, CASE WHEN s & 4 > 0 THEN area END AS area,
    CASE WHEN s & 8 > 0 THEN scene END AS scene, CASE WHEN s & 16 > 0 THEN manner END AS manner, circumstance_group
  FROM c, subsets
  WHERE (s & 1 = 0 OR sex IS NOT NULL) AND (s & 2 = 0 OR age_group IS NOT NULL) AND (s & 4 = 0 OR area IS NOT NULL)
    AND (s & 8 = 0 OR scene IS NOT NULL) AND (s & 16 = 0 OR manner IS NOT NULL)),
counted AS (SELECT s, sex, age_group, area, scene, manner, circumstance_group, count(*) AS n FROM conditions GROUP BY ALL),
summed AS (SELECT *, sum(n) OVER (PARTITION BY s, sex, age_group, area, scene, manner) AS condition_n FROM counted),
totals AS (SELECT circumstance_group, count(*) AS group_n, (SELECT count(*) FROM c) AS total FROM c GROUP BY 1)
SELECT sex, age_group, area, scene, manner, circumstance_group, n, CAST(condition_n AS BIGINT) AS condition_n, n / total AS support,
  n / condition_n AS confidence, (n / condition_n) / (group_n / total) AS lift
FROM summed JOIN totals USING (circumstance_group) WHERE 100 * n >= total
