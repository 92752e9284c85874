"""Groups categorical rows around typical label combinations (k-modes).

Rows with the same labels are counted once, so the search works on distinct label
combinations and their counts, however many rows there are. Only the centres, a few
labels each, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catprism.functions.columns import q
from catprism.sources.tables import kept

Centre = tuple[str | None, ...]


def mismatches(cols: Sequence[str], centre: Centre) -> Column:
    """In how many of the columns a row differs from a centre; two nulls are equal."""
    return reduce(lambda a, b: a + b, [(~q(c).eqNullSafe(F.lit(label))).cast("bigint") for c, label in zip(cols, centre)])


def nearest(cols: Sequence[str], centres: Sequence[Centre]) -> Column:
    """(mismatches, profile) of the nearest centre, the first of several; profiles count from 1."""
    each = [F.struct(mismatches(cols, centre).alias("mismatches"), F.lit(i + 1).cast("bigint").alias("profile")) for i, centre in enumerate(centres)]
    return F.array_min(F.array(*each))


def _costliest(combinations: DataFrame, cols: Sequence[str], centres: Sequence[Centre]) -> Centre | None:
    """The combination that differs most from its nearest centre, weighed by its rows; none if every one is a centre."""
    away = combinations.withColumn("_cost", F.col("_rows") * nearest(cols, centres)["mismatches"]).where("_cost > 0")
    row = away.orderBy(F.desc("_cost"), *[q(c) for c in cols]).first()
    return None if row is None else tuple(row[c] for c in cols)


def typical_centres(df: DataFrame, cols: Sequence[str], count: int) -> list[Centre]:
    """``count`` label combinations around which the rows lie, or fewer if there are fewer distinct rows.

    Starts from the most frequent combination and those that differ most from the ones
    before. Then rows go to their nearest centre and centres to the most frequent labels of
    their rows, until no centre changes. A label only gives way to a more frequent one, so
    each change lowers the mismatches of all rows together and the search ends.
    """
    cols = list(cols)
    combinations = kept(df.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_rows")), "label_combinations")
    first = combinations.orderBy(F.desc("_rows"), *[q(c) for c in cols]).first()
    if first is None:
        return []
    centres = [tuple(first[c] for c in cols)]
    while len(centres) < count and (more := _costliest(combinations, cols, centres)):
        centres.append(more)
    while True:
        placed = combinations.withColumn("_profile", nearest(cols, centres)["profile"])
        cells = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), q(c).alias("label")) for i, c in enumerate(cols)])).alias("cell")
        labels = placed.select("_profile", "_rows", cells).groupBy("_profile", "cell").agg(F.sum("_rows").alias("n"))
        current = F.array(*[F.array(*[F.lit(x) for x in centre]) for centre in centres])
        held = F.get(F.get(current, F.col("_profile").cast("int") - 1), F.col("cell.at")).eqNullSafe(F.col("cell.label"))
        best = labels.groupBy("_profile", "cell.at").agg(F.max_by(F.struct("cell.label"), F.struct("n", held, "cell.label")).alias("best"))
        found = {(r["_profile"], r["at"]): r["best"]["label"] for r in best.collect()}
        moved = [tuple(found[i + 1, k] for k in range(len(cols))) if (i + 1, 0) in found else None for i in range(len(centres))]
        if None in moved:  # a centre that lost its rows to others starts again where the mismatches are
            empty = moved.index(None)
            rest = [centre for i, centre in enumerate(centres) if i != empty]
            again = _costliest(combinations, cols, rest)
            centres = rest + [again] if again else rest
        elif moved == centres:
            return centres
        else:
            centres = moved


def typical_profiles(df: DataFrame, cols: Sequence[str], count: int) -> DataFrame:
    """Adds profile (from 1), centre (its labels in the order of ``cols``) and mismatches to every row."""
    centres = typical_centres(df, cols, count)
    if not centres:
        return df.withColumns({"profile": F.lit(None).cast("bigint"), "centre": F.lit(None).cast("array<string>"), "mismatches": F.lit(None).cast("bigint")})
    labels = F.array(*[F.array(*[F.lit(x).cast("string") for x in centre]) for centre in centres])
    placed = df.withColumn("_near", nearest(cols, centres))
    return placed.select(*[q(c) for c in df.columns], F.col("_near.profile").alias("profile"), F.get(labels, F.col("_near.profile").cast("int") - 1).alias("centre"), F.col("_near.mismatches").alias("mismatches"))
