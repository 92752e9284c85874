-- Natural age in ten equal-width bins shared by all sexes, counted per sex with empty bins kept.
WITH v AS (SELECT sex, natural_age FROM homicide_cases WHERE natural_age IS NOT NULL),
r AS (SELECT min(natural_age) AS lo0, max(natural_age) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
bins AS (SELECT i AS bin, lo + (i - 1) * (hi - lo) / 10 AS lower, CASE WHEN i = 10 THEN hi ELSE lo + i * (hi - lo) / 10 END AS upper FROM b, range(1, 11) AS t(i)),
g AS (SELECT DISTINCT sex FROM v),
c AS (SELECT sex, least(CAST(floor((natural_age - lo) / ((hi - lo) / 10)) AS BIGINT) + 1, 10) AS bin, count(*) AS n FROM v, b GROUP BY 1, 2),
full_cells AS (SELECT g.sex, bins.bin, bins.lower, bins.upper, coalesce(c.n, 0) AS n FROM g, bins LEFT JOIN c ON c.sex IS NOT DISTINCT FROM g.sex AND c.bin = bins.bin)
SELECT sex, bin, lower, upper, n, n / sum(n) OVER (PARTITION BY sex) AS share FROM full_cells
