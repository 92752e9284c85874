-- Columns with entropy >= 1.5 and a partner with V >= 0.3.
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
allp AS (SELECT a.col AS col_a, b.col AS col_b FROM inf a JOIN inf b ON a.col <= b.col),
tot AS (SELECT count(*) AS rows FROM homicide_cases),
v AS (
  SELECT allp.col_a, allp.col_b,
         CASE WHEN st.n IS NULL OR least(st.r, st.k) - 1 <= 0 THEN 0.0
              ELSE sqrt(st.chi2 / (tot.rows * (least(st.r, st.k) - 1))) END AS v
  FROM allp LEFT JOIN st USING (col_a, col_b), tot),
vm AS (SELECT col_a, col_b, v FROM v UNION ALL SELECT col_b, col_a, v FROM v WHERE col_a <> col_b),
ent AS (SELECT 'event_month' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE event_month IS NOT NULL GROUP BY event_month)), 0.0) AS entropy
UNION ALL
SELECT 'event_weekday' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE event_weekday IS NOT NULL GROUP BY event_weekday)), 0.0) AS entropy
UNION ALL
SELECT 'hour_range' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE hour_range IS NOT NULL GROUP BY hour_range)), 0.0) AS entropy
UNION ALL
SELECT 'sex' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE sex IS NOT NULL GROUP BY sex)), 0.0) AS entropy
UNION ALL
SELECT 'age_group' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE age_group IS NOT NULL GROUP BY age_group)), 0.0) AS entropy
UNION ALL
SELECT 'adult_group' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE adult_group IS NOT NULL GROUP BY adult_group)), 0.0) AS entropy
UNION ALL
SELECT 'life_stage' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE life_stage IS NOT NULL GROUP BY life_stage)), 0.0) AS entropy
UNION ALL
SELECT 'birth_country' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE birth_country IS NOT NULL GROUP BY birth_country)), 0.0) AS entropy
UNION ALL
SELECT 'marital_status' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE marital_status IS NOT NULL GROUP BY marital_status)), 0.0) AS entropy
UNION ALL
SELECT 'group_membership' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE group_membership IS NOT NULL GROUP BY group_membership)), 0.0) AS entropy
UNION ALL
SELECT 'education' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE education IS NOT NULL GROUP BY education)), 0.0) AS entropy
UNION ALL
SELECT 'ancestry' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE ancestry IS NOT NULL GROUP BY ancestry)), 0.0) AS entropy
UNION ALL
SELECT 'municipality' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE municipality IS NOT NULL GROUP BY municipality)), 0.0) AS entropy
UNION ALL
SELECT 'department' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE department IS NOT NULL GROUP BY department)), 0.0) AS entropy
UNION ALL
SELECT 'area' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE area IS NOT NULL GROUP BY area)), 0.0) AS entropy
UNION ALL
SELECT 'scene' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE scene IS NOT NULL GROUP BY scene)), 0.0) AS entropy
UNION ALL
SELECT 'activity' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE activity IS NOT NULL GROUP BY activity)), 0.0) AS entropy
UNION ALL
SELECT 'mechanism' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE mechanism IS NOT NULL GROUP BY mechanism)), 0.0) AS entropy
UNION ALL
SELECT 'aggressor' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE aggressor IS NOT NULL GROUP BY aggressor)), 0.0) AS entropy
UNION ALL
SELECT 'circumstance' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE circumstance IS NOT NULL GROUP BY circumstance)), 0.0) AS entropy
UNION ALL
SELECT 'manner' AS feature, coalesce((SELECT CASE WHEN count(*) < 2 THEN 0.0 ELSE greatest(-sum((n / tot) * ln(n / tot)), 0.0) END FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS tot FROM homicide_cases WHERE manner IS NOT NULL GROUP BY manner)), 0.0) AS entropy),
best AS (
  SELECT col_a AS feature, col_b AS best_partner, v AS best_v FROM (
    SELECT *, row_number() OVER (PARTITION BY col_a ORDER BY round(v, 12) DESC, col_b) AS rn FROM vm WHERE col_a <> col_b) WHERE rn = 1),
feats AS (SELECT DISTINCT col_a AS feature FROM vm)
SELECT feats.feature, ent.entropy, best.best_partner, best.best_v,
       coalesce(ent.entropy >= 1.5 AND best.best_v >= 0.3, false) AS selected
FROM feats LEFT JOIN ent USING (feature) LEFT JOIN best USING (feature)
