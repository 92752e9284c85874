"""Grouped reports over case-like tables: time, geography, repeats and consistency.

All are aggregations with partial (map-side) combining; windows run only over
the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catprism.functions.columns import q, row_digest
from catprism.functions.stats import dbl
from catprism.operators.profile import missing_totals
from catprism.functions.text import MISSING_MARKERS


def temporal_distribution(df: DataFrame, year: str, month: str, weekday: str) -> DataFrame:
    """``(dimension, value, n, change)`` for each year, month label and weekday label;
    ``change`` is the count minus that of the previous existing year."""
    dims = F.explode(F.array(
        F.struct(F.lit("year").alias("d"), q(year).cast("string").alias("v"),
                 q(year).cast("bigint").alias("y")),
        F.struct(F.lit("month").alias("d"), q(month).cast("string").alias("v"),
                 F.lit(None).cast("bigint").alias("y")),
        F.struct(F.lit("weekday").alias("d"), q(weekday).cast("string").alias("v"),
                 F.lit(None).cast("bigint").alias("y")))).alias("_e")
    counts = (df.select(dims).where(F.col("_e.v").isNotNull())
              .groupBy(F.col("_e.d").alias("dimension"), F.col("_e.v").alias("value"),
                       F.col("_e.y").alias("_year"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("dimension").orderBy("_year")
    change = F.when(F.col("dimension") == "year", F.col("n") - F.lag("n").over(w))
    return counts.withColumn("change", change.cast("bigint")).select("dimension", "value", "n", "change")


def hierarchy_distribution(df: DataFrame, upper: str, lower: str, k: int = 3) -> DataFrame:
    """Counts and shares of all rows per ``upper`` label (level ``upper``) and per
    (upper, lower) pair (level ``lower``); a null name is its own group.  Ranks
    order the upper labels among themselves and the lower labels within their
    parent, by count descending, ties by name, nulls last; ``leader`` marks
    ranks <= k.  Parent totals are summed from the pair counts, so each row is
    read once and never copied."""
    pairs = (df.groupBy(q(upper).alias("_u"), q(lower).alias("_l"))
             .agg(F.count(F.lit(1)).alias("n")).persist())
    total = pairs.agg(F.sum("n").alias("t")).first()["t"] or 0
    parents = pairs.groupBy("_u").agg(F.sum("n").alias("n"))
    w_up = Window.orderBy(F.desc("n"), F.col("_u").asc_nulls_last())
    w_low = Window.partitionBy("_u").orderBy(F.desc("n"), F.col("_l").asc_nulls_last())
    ups = parents.select(F.lit(upper).alias("level"), F.col("_u"),
                         F.lit(None).cast("string").alias("_l"), "n",
                         F.row_number().over(w_up).cast("bigint").alias("rank"))
    lows = pairs.select(F.lit(lower).alias("level"), "_u", "_l", "n",
                        F.row_number().over(w_low).cast("bigint").alias("rank"))
    return ups.unionByName(lows).select(
        "level", F.col("_u").alias(upper), F.col("_l").alias(lower), "n",
        (dbl("n") / F.lit(float(max(total, 1)))).alias("share"), "rank",
        (F.col("rank") <= k).alias("leader"))


def counts_by_group_year(df: DataFrame, group: str, year: str) -> DataFrame:
    """Rows per (group, year): n, the group's share of the year and the change from
    the same group's previous calendar year (null if that year has no row)."""
    counts = (df.where(q(group).isNotNull() & q(year).isNotNull())
              .groupBy(q(group).alias(group), q(year).alias(year))
              .agg(F.count(F.lit(1)).alias("n")))
    year_total = F.sum("n").over(Window.partitionBy(year))
    prev = counts.select(q(group), (q(year) + 1).alias(year), F.col("n").alias("_prev"))
    return (counts.withColumn("year_share", dbl("n") / dbl(year_total))
            .join(prev, [group, year], "left")
            .select(q(group), q(year), "n", "year_share",
                    (F.col("n") - F.col("_prev")).cast("bigint").alias("change")))


def top_groups_within(df: DataFrame, parent: str, child: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent ``child`` labels within each ``parent`` (ties by name),
    with n and the share of the parent's rows."""
    counts = (df.where(q(parent).isNotNull() & q(child).isNotNull())
              .groupBy(q(parent).alias(parent), q(child).alias(child))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(parent).orderBy(F.desc("n"), F.asc(child))
    tot = F.sum("n").over(Window.partitionBy(parent))
    return (counts.withColumn("share", dbl("n") / dbl(tot))
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k)
            .select(q(parent), "rank", q(child), "n", "share"))


def share_within(df: DataFrame, parent: str, child: str) -> DataFrame:
    """Observed (parent, child) pairs with n and n / rows of the parent (nulls left out)."""
    counts = (df.where(q(parent).isNotNull() & q(child).isNotNull())
              .groupBy(q(parent).alias(parent), q(child).alias(child))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn("share", dbl("n") / dbl(F.sum("n").over(Window.partitionBy(parent))))


def missing_rate_by(df: DataFrame, by: str, cols: Sequence[str],
                    markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """The missing report per value of ``by`` (null ``by`` rows left out)."""
    long = (df.where(q(by).isNotNull())
            .select(q(by).alias(by), *[q(c).cast("string").alias(c) for c in cols])
            .unpivot([by], list(cols), "column_name", "value"))
    return missing_totals(long, markers, by=[by]).select(
        by, "column_name", "rows", "missing", "pct_missing")


def publication_lag(df: DataFrame, year: str, published: str, late_years: int = 2) -> DataFrame:
    """Per event year: rows, rows published on or after 1 January of year +
    ``late_years``, their share, and the first and last publication instants."""
    cutoff = F.make_timestamp(q(year) + late_years, F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                              F.lit(0), F.lit("UTC"))
    late = (q(published) >= cutoff).cast("long")
    return (df.where(q(year).isNotNull())
            .groupBy(q(year).alias(year))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(late).alias("late"),
                 F.min(q(published)).alias("first_published"),
                 F.max(q(published)).alias("last_published"))
            .select(year, "n", "late", (dbl("late") / dbl("n")).alias("late_share"),
                    "first_published", "last_published"))


def repeated_keys(df: DataFrame, key: str, stamp: str) -> DataFrame:
    """Keys found in two or more rows: rows, distinct versions over all columns
    (nulls equal), and the least and greatest ``stamp``."""
    per_version = (df.groupBy(q(key).alias(key), row_digest(df, df.columns).alias("_v"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.min(q(stamp)).alias("_lo"),
                        F.max(q(stamp)).alias("_hi")))
    return (per_version.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.min("_lo").alias("first_published"), F.max("_hi").alias("last_published"))
            .where(F.col("rows") >= 2)
            .select(key, "rows", "versions", "first_published", "last_published"))
