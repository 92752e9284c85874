-- Entropy of municipality within each department, ranked from most spread.
WITH c AS (SELECT department, municipality, count(*) AS n FROM homicide_cases
           WHERE department IS NOT NULL AND municipality IS NOT NULL GROUP BY 1, 2),
a AS (SELECT department, sum(n) AS cases, count(*) AS labels, sum(n * ln(n)) AS nlogn FROM c GROUP BY 1),
e AS (SELECT department, CAST(cases AS BIGINT) AS cases, labels,
             CASE WHEN labels >= 2 THEN greatest(ln(cases) - nlogn / cases, 0.0) ELSE 0.0 END AS entropy FROM a)
SELECT department, cases, labels, entropy,
       CASE WHEN labels >= 2 THEN entropy / ln(labels) ELSE 0.0 END AS entropy_norm,
       row_number() OVER (ORDER BY round(entropy, 12) DESC, department) AS rank
FROM e
