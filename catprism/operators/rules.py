"""Mines rules from labels to an outcome: which combinations of labels go with which group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catprism.functions.columns import q
from catprism.functions.stats import dbl
from catprism.operators.lookup import looked_up
from catprism.sources.tables import kept


def association_rules(df: DataFrame, cols: Sequence[str], group: str, min_percent: int = 1) -> DataFrame:
    """Conditions on ``cols`` and the groups they share at least ``min_percent`` of all rows with.

    A condition sets one or more columns to a label; the others are null in the result. Returns
    the columns, the group, n (rows that meet the condition and have the group), condition_n,
    support (n by all rows), confidence (n by condition_n) and lift (confidence by the group's
    share of all rows). A null cell meets no condition on its column.

    A combination is at most as frequent as each of its labels, so labels that are too rare
    by themselves are taken out first. What is left are at most 100 / ``min_percent`` labels a
    column, and rows that agree in them are counted together before combinations are built.
    """
    cols = list(cols)
    total = df.count()
    same = df.groupBy(*[q(c) for c in cols], q(group).alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    same = kept(same, "label_combinations")
    for c in cols:
        common = same.where(q(c).isNotNull()).groupBy(q(c).alias("label")).agg(F.sum("_n").alias("n"))
        common = common.where(F.col("n") * 100 >= total * min_percent).select("label", F.lit(True).alias("common"))
        found = looked_up(same, c, F.broadcast(common), "_common")
        same = found.select(*[F.when(F.col("_common"), q(x)).alias(x) if x == c else q(x) for x in same.columns])
    same = kept(same.groupBy(*[q(c) for c in cols], "_group").agg(F.sum("_n").alias("_n")), "common_combinations")

    # Every subset of the columns, with the group; the set bits of _free are the columns left out.
    subsets = same.cube(*[q(c) for c in cols], "_group").agg(F.sum("_n").alias("n"), F.grouping_id().alias("_free"))
    subsets = kept(subsets, "condition_counts")
    bit = {c: 1 << (len(cols) - i) for i, c in enumerate(cols)}
    whole = F.lit(True)
    for c in cols:
        whole = whole & (q(c).isNotNull() | (F.col("_free").bitwiseAND(bit[c]) != 0))
    every = sum(bit.values())
    with_group = subsets.where(whole & (F.col("_free").bitwiseAND(1) == 0))
    condition = subsets.where(whole & (F.col("_free").bitwiseAND(1) == 1) & (F.col("n") * 100 >= total * min_percent)).select(
        (F.col("_free") - 1).alias("_subset"), F.struct(*[q(c) for c in cols]).alias("_other"), F.col("n").alias("condition_n"))
    groups = with_group.where(F.col("_free") == every).select(F.col("_group").alias("_own_group"), F.col("n").alias("_group_n"))
    rules = with_group.where((F.col("_free") != every) & (F.col("n") * 100 >= total * min_percent))
    rules = rules.withColumn("_condition", F.struct(*[q(c) for c in cols])).join(
        condition, (F.col("_free") == F.col("_subset")) & F.col("_condition").eqNullSafe(F.col("_other")))
    rules = rules.join(groups, F.col("_group").eqNullSafe(F.col("_own_group")))
    confidence = dbl("n") / dbl("condition_n")
    return rules.select(*[q(c) for c in cols], F.col("_group").alias(group), "n", "condition_n",
                        (dbl("n") / F.lit(float(total or 1))).alias("support"), confidence.alias("confidence"),
                        (confidence / (dbl("_group_n") / F.lit(float(total or 1)))).alias("lift"))
