"""The counts kernel and the frequency reports built on it.

``label_counts`` reshapes any set of columns into long form and counts each
``(column_name, value)`` pair in one scan.  Partial aggregation runs before the
shuffle, so the exchange carries one row per distinct label per task, however
skewed the labels are.  The null bucket is kept, so every consumer can choose
its own denominator: all rows, non-null rows or complete pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catprism.functions.columns import as_text, q, string_columns
from catprism.functions.stats import dbl, round_half_even


def label_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value, n)`` for every label of every listed column, null included."""
    cols = list(cols) if cols is not None else string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n bigint")
    long = df.select(*as_text(df, cols)).unpivot([], cols, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _labels(df: DataFrame, cols: Sequence[str] | None, labels: DataFrame | None) -> DataFrame:
    """The part of ``labels`` (``label_counts`` of at least these columns) that is about ``cols``; counted if there is none."""
    if labels is None:
        return label_counts(df, cols)
    return labels.where(F.col("column_name").isin(list(cols if cols is not None else string_columns(df))))


def _ranked(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def value_counts(df: DataFrame, cols: Sequence[str] | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Count per non-null label, ranked within its column by count, ties by label.

    Here and below, ``labels`` are label counts of the same table that are at hand already.
    """
    counts = _labels(df, cols, labels).where(F.col("value").isNotNull())
    return _ranked(counts).select("column_name", "value", "n", "rank")


def top_categories(df: DataFrame, cols: Sequence[str], k: int = 10, labels: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent labels per column with their percent of non-null rows."""
    counts = _labels(df, cols, labels).where(F.col("value").isNotNull())
    total = F.sum("n").over(Window.partitionBy("column_name"))
    ranked = _ranked(counts.withColumn("non_null", total))
    return (ranked.where(F.col("rank") <= k)
            .select("column_name", "rank", "value", "n",
                    round_half_even(F.lit(100.0) * dbl("n") / dbl("non_null"), 2).alias("pct")))


def top_labels(df: DataFrame, col: str, k: int, name: str = "value") -> DataFrame:
    """``rank, <name>, n`` for the ``k`` most frequent non-null labels of one column."""
    counts = (df.where(q(col).isNotNull()).groupBy(q(col).alias(name))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.orderBy(F.desc("n"), F.asc(name))
    return (counts.orderBy(F.desc("n"), F.asc(name)).limit(k)
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .select("rank", name, "n"))


def rare_labels(df: DataFrame, cols: Sequence[str] | None = None,
                max_share: float = 0.01, labels: DataFrame | None = None) -> DataFrame:
    """Labels whose share of a column's non-null rows is strictly below ``max_share``."""
    counts = _labels(df, cols, labels).where(F.col("value").isNotNull())
    share = dbl("n") / dbl(F.sum("n").over(Window.partitionBy("column_name")))
    return (counts.withColumn("share", share)
            .where(F.col("share") < F.lit(max_share))
            .select("column_name", "value", "n", "share"))


def category_domains(df: DataFrame, cols: Sequence[str] | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Sorted distinct labels of each column (null last) and the non-null cardinality."""
    counts = _labels(df, cols, labels)
    return (counts.groupBy("column_name")
            .agg(F.max(F.col("value").isNull().cast("int")).alias("_has_null"),
                 F.count("value").alias("cardinality"),
                 F.collect_list("value").alias("_labels"))
            .select("column_name",
                    F.when(F.col("_has_null") == 1,
                           F.concat(F.array_sort("_labels"), F.array(F.lit(None).cast("string"))))
                    .otherwise(F.array_sort("_labels")).alias("labels"),
                    F.col("cardinality").cast("bigint")))


def group_shares(df: DataFrame, cols: Sequence[str], labels: DataFrame | None = None) -> DataFrame:
    """Group sizes and their share of **all** rows; null keys give no row."""
    counts = _labels(df, cols, labels)
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return (counts.withColumn("share", dbl("n") / dbl(total))
            .where(F.col("value").isNotNull())
            .select("column_name", "value", "n", "share"))
