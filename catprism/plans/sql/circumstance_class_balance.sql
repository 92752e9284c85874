-- Size, share and rank of each recoded circumstance group.
WITH rc AS (SELECT coalesce(r.group_label, 'Otros') AS circumstance_group, h.department FROM homicide_cases h
  LEFT JOIN (SELECT raw_label, group_label FROM recode_rules WHERE column_name = 'circumstance') r ON r.raw_label = h.circumstance),
c AS (SELECT circumstance_group, count(*) AS n FROM rc GROUP BY 1)
SELECT circumstance_group, n, n / sum(n) OVER () AS share, row_number() OVER (ORDER BY n DESC, circumstance_group) AS rank FROM c
