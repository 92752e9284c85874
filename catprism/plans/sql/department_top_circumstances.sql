-- The three most frequent known circumstance groups of each department.
WITH rc AS (SELECT coalesce(r.group_label, 'Otros') AS circumstance_group, h.department FROM homicide_cases h
  LEFT JOIN (SELECT raw_label, group_label FROM recode_rules WHERE column_name = 'circumstance') r ON r.raw_label = h.circumstance),
c AS (SELECT department, circumstance_group, count(*) AS n FROM rc WHERE circumstance_group <> 'Sin información' AND department IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY n DESC, circumstance_group) AS rank, n / sum(n) OVER (PARTITION BY department) AS share FROM c)
SELECT department, rank, circumstance_group, n, share FROM r WHERE rank <= 3
