"""Jobs that look for patterns across case attributes: typical profiles, and rules that lead to a circumstance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catprism.operators import cleaning, grouping, rules
from catprism.plans import cases as C
from catprism.plans.cleaning import normalize_scene_of, recode_circumstance_of, recode_rules
from catprism.plans.profiling import case_table

PROFILES = 8


def recoded_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case table with a normalized scene and the circumstance as its group."""
    dictionary = recode_rules(spark, base_dir)
    return recode_circumstance_of(normalize_scene_of(case_table(spark, base_dir), dictionary), dictionary)


def case_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every case with the one of eight typical profiles that it resembles most, to tell kinds of risk apart."""
    labels = cleaning.as_category(recoded_cases(spark, base_dir).select(C.KEY, *C.KEY_COLUMNS), list(C.KEY_COLUMNS), "nan")
    return grouping.typical_profiles(labels, C.KEY_COLUMNS, PROFILES)


def circumstance_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combinations of victim and event attributes that go with a known circumstance group in at least one case of a hundred."""
    columns = [c for c in C.KEY_COLUMNS if c != C.CIRCUMSTANCE]
    known = recoded_cases(spark, base_dir).where(F.col(C.CIRCUMSTANCE) != C.UNKNOWN_GROUP)
    return rules.association_rules(known.withColumnRenamed(C.CIRCUMSTANCE, "circumstance_group"), columns, "circumstance_group")
