"""Cleaning jobs over the case extract: drops, filters, normalization and recodes.

Each returns the case table with the same columns (except where columns are
dropped or encoded) so that the steps compose into the cleaning chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catprism.functions.columns import q
from catprism.functions.text import spelling_key
from catprism.operators import cleaning, counts, encoding, profile
from catprism.operators.audit import Step, audit_steps
from catprism.plans import cases as C
from catprism.plans.profiling import case_table, categorical_columns
from catprism.sources.tables import kept, read_table


def recode_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, C.RECODE_RULES)


def rules_of(rules: DataFrame, column: str) -> DataFrame:
    """(raw label, group) of the rules for one column; a label that is listed twice takes the smaller group."""
    own = rules.where(F.col("column_name") == column)
    return own.groupBy("raw_label").agg(F.min("group_label").alias("group_label"))


def drop_redundant_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case table without legal age, life stage and both geographic codes."""
    return cleaning.drop_columns(case_table(spark, base_dir), C.REDUNDANT_COLUMNS)


def drop_constant_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case table without the columns that hold a single value."""
    return profile.drop_constant_columns(case_table(spark, base_dir))


def recode_rule_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circumstance and marital-status labels that no recode rule lists, so that recoding loses them.

    The suggested group is that of the rules whose label differs only in case, edge space
    or accents, if they agree on one.
    """
    columns = [C.CIRCUMSTANCE, C.MARITAL_STATUS]
    rules = recode_rules(spark, base_dir).where(F.col("column_name").isin(columns)).withColumnRenamed("raw_label", "value")
    labels = counts.label_counts(case_table(spark, base_dir), columns).where(F.col("value").isNotNull())
    labels = kept(labels, "label_counts")
    totals = labels.groupBy("column_name").agg(F.sum("n").alias("_total"))
    near = rules.groupBy("column_name", spelling_key(F.col("value")).alias("_key")).agg(
        F.when(F.min("group_label") == F.max("group_label"), F.min("group_label")).alias("suggested_group"))
    return (labels.join(rules, ["column_name", "value"], "left_anti")
            .join(totals, "column_name").withColumn("_key", spelling_key(F.col("value")))
            .join(near, ["column_name", "_key"], "left")
            .select("column_name", "value", "n", (F.col("n") / F.col("_total")).alias("share"), "suggested_group"))


def dedupe_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct case row once (all columns compared, nulls equal)."""
    return cleaning.drop_duplicate_rows(case_table(spark, base_dir))


def drop_missing_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases with event year, month and weekday all present."""
    return cleaning.drop_null_rows(case_table(spark, base_dir), C.DATE_COLUMNS)


def drop_sentinel_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases whose date parts are not the 'Sin información' marker (nulls kept)."""
    return cleaning.drop_sentinel_rows(case_table(spark, base_dir), C.DATE_COLUMNS)


def normalize_scene_of(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Strip and lower-case the scene, then merge its known misspellings."""
    mapping = rules_of(rules, C.SCENE)
    return cleaning.replace_values(cleaning.normalize_text(df, [C.SCENE]), C.SCENE, mapping)


def normalize_scene(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case table with a normalized scene."""
    return normalize_scene_of(case_table(spark, base_dir), recode_rules(spark, base_dir))


def recode_marital_status_of(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Marital status collapsed by the rules; unlisted labels and nulls become null."""
    return cleaning.recode(df, C.MARITAL_STATUS, rules_of(rules, C.MARITAL_STATUS), None)


def recode_marital_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return recode_marital_status_of(case_table(spark, base_dir), recode_rules(spark, base_dir))


def recode_circumstance_of(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Circumstance collapsed into its groups; unlisted labels and nulls become 'Otros'."""
    return cleaning.recode(df, C.CIRCUMSTANCE, rules_of(rules, C.CIRCUMSTANCE), C.OTHER_GROUP)


def recode_circumstance(spark: SparkSession, base_dir: str) -> DataFrame:
    return recode_circumstance_of(case_table(spark, base_dir), recode_rules(spark, base_dir))


def impute_group_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """'Sin información' group membership replaced by the most frequent other value."""
    return cleaning.impute_mode(case_table(spark, base_dir), C.GROUP_MEMBERSHIP)


def lump_rare_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth countries seen fewer than 50 times become 'Otros'."""
    return cleaning.lump_rare(case_table(spark, base_dir), C.BIRTH_COUNTRY,
                              min_count=C.RARE_COUNTRY_MIN_ROWS, other=C.OTHER_GROUP)


def missing_as_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls of the six projection columns become the label 'nan'."""
    return cleaning.as_category(case_table(spark, base_dir), list(C.KEY_COLUMNS), "nan")


def standardize_missing_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every blank or missing-data marker in the categorical columns becomes null."""
    df = case_table(spark, base_dir)
    return cleaning.standardize_missing(df, categorical_columns(df))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels differing only in case, edge space or accents, with their canonical spelling."""
    df = case_table(spark, base_dir)
    return cleaning.spelling_variants(df, categorical_columns(df))


def unify_case_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case table with every spelling-variant set of its categorical columns
    rewritten to the set's most frequent spelling, so that one label is counted once."""
    df = case_table(spark, base_dir)
    return cleaning.unify_spellings(df, categorical_columns(df))


def spelling_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per categorical column, how many labels and cells unifying the spellings rewrites."""
    df = case_table(spark, base_dir)
    return cleaning.spelling_change_counts(df, categorical_columns(df))


def label_encode_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code each label of each categorical column receives (null last)."""
    df = case_table(spark, base_dir)
    return encoding.label_vocabulary(df, categorical_columns(df))


def label_encode_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """case_id and the label code of every categorical column."""
    df = case_table(spark, base_dir)
    return encoding.label_encode(df, categorical_columns(df), keep=[C.KEY])


def one_hot_low_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical columns with fewer than ten labels spread into boolean indicators."""
    df = case_table(spark, base_dir)
    return encoding.one_hot_low_cardinality(df, 10, categorical_columns(df))


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after each step of the cleaning chain, and the cells that it changed, so that every loss can be explained."""
    rules = recode_rules(spark, base_dir)
    chain = [
        Step("drop_redundant_columns", lambda df: cleaning.drop_columns(df, C.REDUNDANT_COLUMNS), only_rows=True),
        Step("normalize_scene", lambda df: normalize_scene_of(df, rules)),
        Step("dedupe_cases", cleaning.drop_duplicate_rows, only_rows=True, stored=True),
        Step("impute_group_membership", lambda df: cleaning.impute_mode(df, C.GROUP_MEMBERSHIP)),
        Step("drop_missing_dates", lambda df: cleaning.drop_null_rows(df, C.DATE_COLUMNS), only_rows=True),
        Step("drop_sentinel_dates", lambda df: cleaning.drop_sentinel_rows(df, C.DATE_COLUMNS), only_rows=True),
        Step("recode_marital_status", lambda df: recode_marital_status_of(df, rules)),
        Step("lump_rare_countries", lambda df: cleaning.lump_rare(df, C.BIRTH_COUNTRY, min_count=C.RARE_COUNTRY_MIN_ROWS, other=C.OTHER_GROUP)),
        Step("recode_circumstance", lambda df: recode_circumstance_of(df, rules)),
        Step("missing_as_category", lambda df: cleaning.as_category(df, list(C.KEY_COLUMNS), "nan")),
    ]
    return audit_steps(case_table(spark, base_dir), chain)[1]


def repair_geography(cases: DataFrame, places: DataFrame) -> DataFrame:
    """Codes and names of cases as the table of municipalities has them, and what was repaired.

    A known municipality code decides; else the names do, if just one municipality has them.
    ``repair`` is from_code or from_names where that changed a value, none where all was
    right, and unresolved where nothing was found and all four columns stay as they are.
    """
    known = ["municipality_code", "municipality", "department_code", "department"]
    place = F.struct(*known)
    by_code = places.groupBy(F.col("municipality_code").alias("_code")).agg(F.min(place).alias("_by_code"))
    by_name = places.groupBy(F.col("municipality").alias("_name"), F.col("department").alias("_in")).agg(F.min(place).alias("_by_name"), F.count(F.lit(1)).alias("_n"))
    found = cases.join(by_code, F.col("municipality_code") == F.col("_code"), "left").join(
        by_name.where("_n = 1"), (F.col("municipality") == F.col("_name")) & (F.col("department") == F.col("_in")), "left")
    found = found.withColumn("_place", F.coalesce("_by_code", "_by_name"))
    changed = F.lit(False)
    for c in known:
        changed = changed | ~q(c).eqNullSafe(F.col("_place")[c])
    repair = F.when(F.col("_place").isNull(), "unresolved").when(~changed, "none").when(F.col("_by_code").isNotNull(), "from_code").otherwise("from_names")
    right = [F.when(F.col("_place").isNotNull(), F.col("_place")[c]).otherwise(q(c)).alias(c) if c in known else q(c) for c in cases.columns]
    return found.select(*right, repair.alias("repair"))


def repair_case_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case table with corrected and completed codes and names of places."""
    return repair_geography(case_table(spark, base_dir), read_table(spark, base_dir, C.MUNICIPALITIES))
