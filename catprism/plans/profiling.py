"""Profiling and frequency jobs over the case extract.

Each job takes a SparkSession and the folder that holds the tables, and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catprism.functions.columns import integer_columns, string_columns
from catprism.operators import counts, profile
from catprism.operators.quantiles import approx_quantiles
from catprism.plans import cases as C
from catprism.sources.tables import read_table


def case_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, C.CASES)


def categorical_columns(df: DataFrame) -> list[str]:
    """The text columns of the case table other than free text."""
    return string_columns(df, exclude=C.FREE_TEXT)


def column_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind and informativeness of every case column."""
    return profile.column_kinds(case_table(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, counts, distinct values and numeric range/mean/median per case column."""
    return profile.column_profile(case_table(spark, base_dir))


def category_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labels (null last) and non-null cardinality of each categorical column."""
    df = case_table(spark, base_dir)
    return counts.category_domains(df, categorical_columns(df))


def numeric_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the integer case columns."""
    df = case_table(spark, base_dir)
    return profile.numeric_describe(df, integer_columns(df))


def describe_all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text and numeric case columns summarized in one table."""
    df = case_table(spark, base_dir)
    return profile.describe(df, string_columns(df), integer_columns(df))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked counts of every label of every categorical column."""
    df = case_table(spark, base_dir)
    return counts.value_counts(df, categorical_columns(df))


def group_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and shares of all rows by victim sex and by circumstance label."""
    return counts.group_shares(case_table(spark, base_dir), [C.SEX, C.CIRCUMSTANCE])


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent labels of the six key columns with their percentages."""
    return counts.top_categories(case_table(spark, base_dir), list(C.KEY_COLUMNS), k=10)


def top8_circumstances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight most frequent raw circumstance labels."""
    return counts.top_labels(case_table(spark, base_dir), C.CIRCUMSTANCE, 8, name="circumstance")


def rare_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels below one percent of their column's non-null rows."""
    df = case_table(spark, base_dir)
    return counts.rare_labels(df, categorical_columns(df), 0.01)


def missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, blank and marker cells per categorical column."""
    df = case_table(spark, base_dir)
    return profile.missing_report(df, categorical_columns(df)).drop("rows")


def constant_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case columns holding a single value."""
    return profile.constant_columns(case_table(spark, base_dir))


def approx_distinct_labels(spark: SparkSession, base_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct values of every text column, free text included.

    Uses mergeable HLL sketches (``hll_sketch_agg``), which stay exact-count
    coupons while a column holds few values and cost a fixed few kilobytes per
    column however large it grows.
    """
    df = case_table(spark, base_dir)
    cols = string_columns(df)
    # The sketches pass over empty strings, so a column that holds any has one value more.
    row = df.agg(*[(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))
                    + F.coalesce(F.max((F.col(c) == "").cast("bigint")), F.lit(0))).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("bigint").alias("approx_distinct")) for c in cols])
    return row.select(F.inline(pairs))


def approx_top_labels(spark: SparkSession, base_dir: str, k: int = 10,
                      max_items: int = 10_000) -> DataFrame:
    """Estimated ten most frequent labels of each categorical column.

    Each column keeps a frequent-items sketch of ``max_items`` entries, merged
    across tasks; estimates are ranked by count, ties by label.
    """
    df = case_table(spark, base_dir)
    cols = categorical_columns(df)
    sketches = df.agg(*[F.expr(f"approx_top_k(`{c}`, {max_items}, {max_items})").alias(f"t{i}")
                        for i, c in enumerate(cols)])
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"t{i}").alias("items"))
                      for i, c in enumerate(cols)])
    long = (sketches.select(F.inline(parts))
            .select("column_name", F.explode("items").alias("it"))
            .select("column_name", F.col("it.item").alias("value"), F.col("it.count").alias("n"))
            .where(F.col("value").isNotNull()))
    from pyspark.sql import Window
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (long.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k).select("column_name", "rank", "value",
                                              F.col("n").cast("bigint").alias("n")))


def approx_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of legal age per victim sex."""
    df = case_table(spark, base_dir).where(F.col(C.SEX).isNotNull())
    qs = approx_quantiles(df.select(C.SEX, "legal_age"), [C.SEX], "legal_age",
                          [0.1, 0.25, 0.5, 0.75, 0.9], accuracy=10_000)
    return qs.select(C.SEX, "q", F.col("value").cast("bigint").alias("value"))
