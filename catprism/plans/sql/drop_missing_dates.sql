-- Cases whose event year, month and weekday are all present.
SELECT * FROM homicide_cases WHERE event_year IS NOT NULL AND event_month IS NOT NULL AND event_weekday IS NOT NULL
