-- Distribution of victims over age bands within each sex.
WITH c AS (SELECT sex, age_group, count(*) AS n FROM homicide_cases WHERE sex IS NOT NULL AND age_group IS NOT NULL GROUP BY 1, 2)
SELECT sex, age_group, n, n / sum(n) OVER (PARTITION BY sex) AS share FROM c
