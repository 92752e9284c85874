-- Independence test of every unordered pair of informative association columns.
WITH lng AS (
  SELECT rid, col, val FROM (
    UNPIVOT (SELECT row_number() OVER () AS rid, CAST(event_month AS VARCHAR) AS event_month, CAST(event_weekday AS VARCHAR) AS event_weekday, CAST(hour_range AS VARCHAR) AS hour_range, CAST(sex AS VARCHAR) AS sex, CAST(age_group AS VARCHAR) AS age_group, CAST(adult_group AS VARCHAR) AS adult_group, CAST(life_stage AS VARCHAR) AS life_stage, CAST(birth_country AS VARCHAR) AS birth_country, CAST(marital_status AS VARCHAR) AS marital_status, CAST(group_membership AS VARCHAR) AS group_membership, CAST(education AS VARCHAR) AS education, CAST(ancestry AS VARCHAR) AS ancestry, CAST(municipality AS VARCHAR) AS municipality, CAST(department AS VARCHAR) AS department, CAST(area AS VARCHAR) AS area, CAST(scene AS VARCHAR) AS scene, CAST(activity AS VARCHAR) AS activity, CAST(mechanism AS VARCHAR) AS mechanism, CAST(aggressor AS VARCHAR) AS aggressor, CAST(circumstance AS VARCHAR) AS circumstance, CAST(manner AS VARCHAR) AS manner FROM homicide_cases)
    ON event_month, event_weekday, hour_range, sex, age_group, adult_group, life_stage, birth_country, marital_status, group_membership, education, ancestry, municipality, department, area, scene, activity, mechanism, aggressor, circumstance, manner INTO NAME col VALUE val)),
inf AS (SELECT col FROM lng GROUP BY col HAVING count(DISTINCT val) >= 2),
cells AS (
  SELECT a.col AS col_a, b.col AS col_b, a.val AS va, b.val AS vb, count(*) AS o
  FROM lng a JOIN lng b ON a.rid = b.rid AND a.col <= b.col AND (a.col < b.col OR a.val = b.val)
  GROUP BY 1, 2, 3, 4),
m AS (
  SELECT *, sum(o) OVER (PARTITION BY col_a, col_b, va) AS rt, sum(o) OVER (PARTITION BY col_a, col_b, vb) AS ct,
         sum(o) OVER (PARTITION BY col_a, col_b) AS nt FROM cells),
rk AS (
  SELECT col_a, col_b, max(nt) AS n, count(DISTINCT va) AS r, count(DISTINCT vb) AS k,
         sum(o * o / (rt * ct)) AS s, max(abs(o - rt * ct / nt)) AS d FROM m GROUP BY 1, 2),
inv AS (
  SELECT col_a, col_b, sum(1.0 / rt) AS ir FROM (SELECT DISTINCT col_a, col_b, va, rt FROM m) GROUP BY 1, 2),
inv2 AS (
  SELECT col_a, col_b, sum(1.0 / ct) AS ic FROM (SELECT DISTINCT col_a, col_b, vb, ct FROM m) GROUP BY 1, 2),
st AS (
  SELECT rk.*, (r - 1) * (k - 1) AS dof,
         CASE WHEN (r - 1) * (k - 1) <= 0 THEN 0.0
              WHEN (r - 1) * (k - 1) = 1 THEN pow(greatest(d - 0.5, 0.0), 2) * n * ir * ic
              ELSE greatest(n * s - n, 0.0) END AS chi2
  FROM rk JOIN inv USING (col_a, col_b) JOIN inv2 USING (col_a, col_b)),
allp AS (SELECT a.col AS col_a, b.col AS col_b FROM inf a JOIN inf b ON a.col < b.col)
SELECT allp.col_a, allp.col_b, coalesce(st.n, 0) AS n, coalesce(st.dof, 0) AS dof, coalesce(st.chi2, 0.0) AS chi2,
       (CASE WHEN coalesce(st.dof, 0) <= 0 OR coalesce(st.chi2, 0.0) <= 0 THEN 1.0
      WHEN coalesce(st.chi2, 0.0) / 2.0 - coalesce(st.dof, 0) / 2.0 > 40 * sqrt(coalesce(st.chi2, 0.0) / 2.0) THEN 0.0
      ELSE greatest(0.0, 1.0 - (SELECT sum(exp((coalesce(st.dof, 0) / 2.0 + kk) * ln(coalesce(st.chi2, 0.0) / 2.0) - coalesce(st.chi2, 0.0) / 2.0 - lgamma(coalesce(st.dof, 0) / 2.0 + kk + 1))) FROM range(0, 100000) AS g(kk))) END) AS p_value
FROM allp LEFT JOIN st USING (col_a, col_b)
