-- Each distinct case row once.
SELECT DISTINCT * FROM homicide_cases
