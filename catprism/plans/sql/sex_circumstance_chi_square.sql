-- Pearson independence test of sex and circumstance (Yates for 2x2).
WITH c AS (SELECT sex, circumstance, count(*) AS o FROM homicide_cases WHERE sex IS NOT NULL AND circumstance IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, sum(o) OVER (PARTITION BY sex) AS rt, sum(o) OVER (PARTITION BY circumstance) AS ct, sum(o) OVER () AS nt FROM c),
a AS (SELECT max(nt) AS n, count(DISTINCT sex) AS r, count(DISTINCT circumstance) AS k, sum(o * o / (rt * ct)) AS s, max(abs(o - rt * ct / nt)) AS d FROM m),
ir AS (SELECT sum(1.0 / rt) AS ir FROM (SELECT DISTINCT sex, rt FROM m)), ic AS (SELECT sum(1.0 / ct) AS ic FROM (SELECT DISTINCT circumstance, ct FROM m)),
st AS (SELECT coalesce(n, 0) AS n, coalesce((r - 1) * (k - 1), 0) AS dof,
              CASE WHEN coalesce((r - 1) * (k - 1), 0) <= 0 THEN 0.0 WHEN (r - 1) * (k - 1) = 1 THEN pow(greatest(d - 0.5, 0.0), 2) * n * ir * ic ELSE greatest(n * s - n, 0.0) END AS chi2
       FROM a, ir, ic)
SELECT n, dof, chi2,
       CASE WHEN dof <= 0 OR chi2 <= 0 THEN 1.0 WHEN chi2 / 2.0 - dof / 2.0 > 40 * sqrt(chi2 / 2.0) THEN 0.0 ELSE greatest(0.0, 1.0 - (SELECT sum(exp((dof / 2.0 + kk) * ln(chi2 / 2.0) - chi2 / 2.0 - lgamma(dof / 2.0 + kk + 1))) FROM range(0, 100000) AS g(kk))) END AS p_value
FROM st
