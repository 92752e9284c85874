-- Box-plot statistics of legal age per sex.
WITH d AS (SELECT sex, CAST(legal_age AS DOUBLE) AS x FROM homicide_cases WHERE sex IS NOT NULL AND legal_age IS NOT NULL),
q AS (SELECT sex, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM d GROUP BY sex),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.sex, f.n, f.q1, f.median, f.q3,
       min(x) FILTER (WHERE x >= lo AND x <= hi) AS whisker_low,
       max(x) FILTER (WHERE x >= lo AND x <= hi) AS whisker_high,
       count(*) FILTER (WHERE x < lo OR x > hi) AS outliers
FROM f JOIN d USING (sex) GROUP BY f.sex, f.n, f.q1, f.median, f.q3
