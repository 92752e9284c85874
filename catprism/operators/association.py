"""Contingency tables, chi-square tests and Cramér's V from one shared pair kernel.

``pair_cells`` counts every cell of many column pairs in a single scan: each row
hashes its labels once and emits three whole numbers per pair, and partial
aggregation collapses them before the shuffle.  ``pair_counts`` does the same with
the labels themselves, for those who need them.  Every statistic below is then
an aggregate over those cells, never over raw rows:

* ``chi2 = N * sum(O^2 / (R*C)) - N`` over observed cells equals the textbook
  sum over all ``r x k`` cells, so unseen cells need no dense grid;
* for a 2x2 table ``|O - E|`` is the same in every cell, so Yates' correction is
  ``max(|O-E| - 0.5, 0)^2 * N * sum(1/R) * sum(1/C)``;
* ``r = sum(O/R)``, ``sum(1/R) = sum(O/R^2)`` (and likewise for columns) come
  from the same single ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catprism.functions.columns import q
from catprism.functions.stats import chi2_sf, dbl
from catprism.sources.tables import kept

_TOTAL_PAIR = -1

# Scores equal up to this many decimals rank as ties (then by name): equal
# associations computed along different paths differ in the last bits.
TIE_DIGITS = 12

_PAIR_SCHEMA = T.StructType([
    T.StructField("_p", T.IntegerType(), False),
    T.StructField("col_a", T.StringType(), False),
    T.StructField("col_b", T.StringType(), False),
])


def pair_counts(df: DataFrame, pairs: Sequence[tuple[str, str]],
                with_total: bool = False) -> DataFrame:
    """``(_p, value_a, value_b, n)`` over rows where both sides are non-null.

    ``_p`` indexes ``pairs``.  With ``with_total`` an extra ``_p = -1`` cell holds
    the table's row count, taken in the same scan.
    """
    # ``stack`` emits the pair rows from generated code, without building an
    # array of structs per input row; partial aggregation then folds them.
    args = []
    for i, (a, b) in enumerate(pairs):
        args += [F.lit(i), q(a).cast("string"), q(b).cast("string")]
    if with_total:
        args += [F.lit(_TOTAL_PAIR), F.lit(""), F.lit("")]
    cells = (df.select(F.stack(F.lit(len(args) // 3), *args).alias("_p", "value_a", "value_b"))
             .where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
             .groupBy("_p", "value_a", "value_b")
             .agg(F.count(F.lit(1)).alias("n")))
    return cells


def pair_cells(df: DataFrame, pairs: Sequence[tuple[str, str]],
               with_total: bool = False) -> DataFrame:
    """Like ``pair_counts``, with 64-bit hashes in place of labels.

    Statistics need to tell labels apart and nothing more. Two labels of one column
    share a hash with a chance of 1 in 30 million even among a million labels.
    """
    names = list(dict.fromkeys(c for pair in pairs for c in pair))
    hashed = df.select(*[F.when(q(c).isNotNull(), F.xxhash64(q(c).cast("string"))).alias(f"_h{i}") for i, c in enumerate(names)])
    args = []
    for i, (a, b) in enumerate(pairs):
        args += [F.lit(i), F.col(f"_h{names.index(a)}"), F.col(f"_h{names.index(b)}")]
    if with_total:
        args += [F.lit(_TOTAL_PAIR), F.lit(0).cast("bigint"), F.lit(0).cast("bigint")]
    return (hashed.select(F.stack(F.lit(len(args) // 3), *args).alias("_p", "value_a", "value_b"))
            .where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
            .groupBy("_p", "value_a", "value_b").agg(F.count(F.lit(1)).alias("n")))


def pair_table(spark, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], _PAIR_SCHEMA)


def with_margins(cells: DataFrame) -> DataFrame:
    """Attach the row total ``_row``, column total ``_col`` and complete-row count
    ``_tot`` to each cell (names differ from ``n`` in more than case, since
    column names resolve case-insensitively).

    Totals are summed before they meet the cells, so no task has to hold all cells of a pair.
    """
    out = cells
    for keys, name in ((["_p", "value_a"], "_row"), (["_p", "value_b"], "_col"), (["_p"], "_tot")):
        out = out.join(cells.groupBy(*keys).agg(F.sum("n").alias(name)), keys)
    return out


def contingency_stats(cells: DataFrame, pairs_df: DataFrame, correction: bool = True) -> DataFrame:
    """``(col_a, col_b, n, r, k, dof, chi2, p_value)`` per pair from its cells, which should
    be written since they are read four times.

    Pairs without complete rows appear with n 0, dof 0, chi2 0 and p-value 1.
    """
    m = with_margins(cells.where(F.col("_p") != _TOTAL_PAIR))
    O, R, C, N = dbl("n"), dbl("_row"), dbl("_col"), dbl("_tot")
    per = m.groupBy("_p").agg(
        F.first("_tot").alias("_total"),
        F.sum(O * O / (R * C)).alias("_s"),
        F.max(F.abs(O - R * C / N)).alias("_d"),
        F.sum(O / R).alias("_r_f"), F.sum(O / C).alias("_k_f"),
        F.sum(O / (R * R)).alias("_inv_r"), F.sum(O / (C * C)).alias("_inv_c"))
    per = (per.withColumn("r", F.round("_r_f").cast("bigint"))
           .withColumn("k", F.round("_k_f").cast("bigint"))
           .withColumn("dof", (F.col("r") - 1) * (F.col("k") - 1)))
    Nd = dbl("_total")
    yates = (F.pow(F.greatest(F.col("_d") - F.lit(0.5), F.lit(0.0)), 2) * Nd
             * F.col("_inv_r") * F.col("_inv_c"))
    plain = F.greatest(Nd * F.col("_s") - Nd, F.lit(0.0))
    chi2 = (F.when(F.col("dof") <= 0, F.lit(0.0))
            .when((F.col("dof") == 1) & F.lit(correction), yates)
            .otherwise(plain))
    per = per.withColumn("chi2", chi2)
    out = pairs_df.join(per, "_p", "left")
    return out.select(
        "_p", "col_a", "col_b",
        F.coalesce("_total", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("r", F.lit(0)).cast("bigint").alias("r"),
        F.coalesce("k", F.lit(0)).cast("bigint").alias("k"),
        F.coalesce("dof", F.lit(0)).cast("bigint").alias("dof"),
        F.coalesce("chi2", F.lit(0.0)).alias("chi2"),
        chi2_sf(F.coalesce("chi2", F.lit(0.0)), F.coalesce("dof", F.lit(0))).alias("p_value"))


def _total_rows(cells: DataFrame):
    return cells.where(F.col("_p") == _TOTAL_PAIR).select(F.col("n").alias("_rows"))


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Observed ``(a, b)`` cells with n and the cell's share of its row label."""
    cells = (df.where(q(a).isNotNull() & q(b).isNotNull())
             .groupBy(q(a).alias(a), q(b).alias(b)).agg(F.count(F.lit(1)).alias("n")))
    share = dbl("n") / dbl(F.sum("n").over(Window.partitionBy(a)))
    return cells.withColumn("row_share", share)


def chi_square_test(df: DataFrame, a: str, b: str, correction: bool = True) -> DataFrame:
    """Pearson independence test of two columns over complete rows: n, dof, chi2, p."""
    spark = df.sparkSession
    stats = contingency_stats(kept(pair_cells(df, [(a, b)]), "pair_cells"), pair_table(spark, [(a, b)]), correction)
    return stats.select("n", "dof", "chi2", "p_value")


def expected_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Every (observed a label, observed b label) cell: observed and expected counts.

    The table is dense by definition: each label of one margin meets each of the other.
    """
    cells = kept(df.where(q(a).isNotNull() & q(b).isNotNull())
                 .groupBy(q(a).alias(a), q(b).alias(b)).agg(F.count(F.lit(1)).alias("observed")), "cells")
    total = cells.agg(F.sum("observed")).first()[0] or 0
    grid = (cells.groupBy(a).agg(F.sum("observed").alias("_R"))
            .crossJoin(cells.groupBy(b).agg(F.sum("observed").alias("_C"))))
    return (grid.join(cells, [a, b], "left")
            .select(a, b, F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
                    (dbl("_R") * dbl("_C") / F.lit(float(total))).alias("expected")))


def pairwise_chi_square(df: DataFrame, cols: Sequence[str], correction: bool = True) -> DataFrame:
    """The independence test for every unordered pair ``col_a < col_b``."""
    names = sorted(cols)
    pairs = [(a, b) for a, b in combinations_with_replacement(names, 2) if a < b]
    stats = contingency_stats(kept(pair_cells(df, pairs), "pair_cells"), pair_table(df.sparkSession, pairs), correction)
    return stats.select("col_a", "col_b", "n", "dof", "chi2", "p_value")


def _with_v(stats: DataFrame, rows: int) -> DataFrame:
    mind = F.least(F.col("r"), F.col("k")) - 1
    v = F.when((F.col("n") == 0) | (mind <= 0) | F.lit(rows == 0), F.lit(0.0)).otherwise(
        F.sqrt(F.col("chi2") / (F.lit(float(max(rows, 1))) * dbl(mind))))
    return stats.withColumn("v", v)


def cramers_v_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``(col_a, col_b, r, k, n, chi2, v)`` for the listed pairs.

    ``v = sqrt(chi2 / (rows * min(r-1, k-1)))`` with ``rows`` the whole table's
    row count, so nulls shrink V; 0 for an empty or single-label table.
    """
    cells = kept(pair_cells(df, pairs, with_total=True), "pair_cells")
    stats = contingency_stats(cells, pair_table(df.sparkSession, pairs))
    total = _total_rows(cells).first()
    out = _with_v(stats, total["_rows"] if total else 0)
    return kept(out.select("col_a", "col_b", "r", "k", "n", "chi2", "v"), "cramers_v")


def cramers_v_matrix(df: DataFrame, cols: Sequence[str], drop_constant: bool = True) -> DataFrame:
    """Cramér's V for every ordered pair of the columns, diagonal included.

    One scan counts the upper triangle; the lower one is its mirror.  Columns
    with fewer than two distinct non-null labels are left out when
    ``drop_constant`` (their diagonal table has a single row).
    """
    names = list(cols)
    pairs = list(combinations_with_replacement(names, 2))
    tri = cramers_v_pairs(df, pairs)
    if drop_constant:
        keep = tri.where((F.col("col_a") == F.col("col_b")) & (F.col("r") >= 2)).select(
            F.col("col_a").alias("_keep"))
        kept = {r["_keep"] for r in keep.collect()}
        tri = tri.where(F.col("col_a").isin(list(kept)) & F.col("col_b").isin(list(kept)))
    mirror = tri.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "v")
    return tri.select("col_a", "col_b", "v").unionByName(mirror)


def informative_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """The listed columns with at least two distinct non-null values, in order."""
    aggs = [(F.min(q(c)) != F.max(q(c))).alias(f"_{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs).first()
    return [c for i, c in enumerate(cols) if row[f"_{i}"]]


def strong_associations(v_matrix: DataFrame, min_v: float = 0.3,
                        redundant_v: float = 0.9) -> DataFrame:
    """Off-diagonal pairs ``col_a < col_b`` with V >= ``min_v``, ranked, flagged
    ``redundant`` from ``redundant_v``."""
    w = Window.orderBy(F.round("v", TIE_DIGITS).desc(), F.asc("col_a"), F.asc("col_b"))
    return (v_matrix.where((F.col("col_a") < F.col("col_b")) & (F.col("v") >= min_v))
            .withColumn("redundant", F.col("v") >= redundant_v)
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .select("col_a", "col_b", "v", "redundant", "rank"))


def cramers_v_with_target(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """V of each column against ``target``, ranked by V descending, ties by name."""
    pairs = [(c, target) for c in cols if c != target]
    vs = cramers_v_pairs(df, pairs)
    w = Window.orderBy(F.round("v", TIE_DIGITS).desc(), F.asc("column_name"))
    return (vs.select(F.col("col_a").alias("column_name"), "v")
            .withColumn("rank", F.row_number().over(w).cast("bigint")))
