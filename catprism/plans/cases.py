"""Names and settings of the case tables that the jobs in this package run on.

The operators in ``catprism.operators`` take these as arguments; here they are
fixed once for the forensic case extract, its exports and dictionaries.
"""

from __future__ import annotations

CASES = "homicide_cases"
EXPORT_LINES = "case_export_lines"
MUNICIPALITIES = "municipalities"
RECODE_RULES = "recode_rules"

# The columns of a case export, in file order (the case table adds published_at).
EXPORT_COLUMNS = (
    "case_id", "event_year", "event_month", "event_weekday", "hour_range", "sex",
    "legal_age", "natural_age", "age_group", "adult_group", "life_stage", "birth_country",
    "marital_status", "group_membership", "education", "ancestry", "municipality_code",
    "municipality", "department_code", "department", "area", "scene", "activity",
    "mechanism", "aggressor", "circumstance", "manner", "injury_diagnosis",
    "victim_condition", "transport_mode", "vehicle_service", "accident_class",
    "collision_object", "collision_object_service", "suicide_reason",
)
INTEGER_COLUMNS = ("case_id", "event_year", "legal_age", "natural_age",
                   "municipality_code", "department_code")
KEY = "case_id"
PUBLISHED = "published_at"

MONTHS = ("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
          "septiembre", "octubre", "noviembre", "diciembre")

# Free text, left out of label statistics.
FREE_TEXT = ("injury_diagnosis",)

# Columns whose pairwise association drives feature selection.
ASSOCIATION_COLUMNS = (
    "event_month", "event_weekday", "hour_range", "sex", "age_group", "adult_group",
    "life_stage", "birth_country", "marital_status", "group_membership", "education",
    "ancestry", "municipality", "department", "area", "scene", "activity", "mechanism",
    "aggressor", "circumstance", "manner",
)

# The six columns projected by the correspondence analysis and reported as top labels.
KEY_COLUMNS = ("sex", "age_group", "area", "scene", "circumstance", "manner")

# Redundant columns removed before modelling: legal age and life stage repeat the
# age band, and the codes repeat the place names.
REDUNDANT_COLUMNS = ("legal_age", "life_stage", "municipality_code", "department_code")

DATE_COLUMNS = ("event_year", "event_month", "event_weekday")
SCENE = "scene"
MARITAL_STATUS = "marital_status"
CIRCUMSTANCE = "circumstance"
GROUP_MEMBERSHIP = "group_membership"
BIRTH_COUNTRY = "birth_country"
ADULT_GROUP = "adult_group"
SEX = "sex"

# Labels of the recoded target and of the adult flag, as the source writes them.
UNKNOWN_GROUP = "Sin información"
OTHER_GROUP = "Otros"
MINOR = "Menor de edad (<18 años)"
ADULT = "Mayor de edad (>18 años)"

# Thresholds of the cleaning chain.
RARE_COUNTRY_MIN_ROWS = 50
ONE_HOT_PREFIXES = {ADULT_GROUP: "Grupo_Edad", MARITAL_STATUS: "EstadoCivil"}
