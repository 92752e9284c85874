"""Accounts for what each step of a cleaning chain removes and changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catprism.functions.columns import q
from catprism.sources.tables import kept

_WAS = "_was_"


@dataclass(frozen=True)
class Step:
    """A step of a chain. ``only_rows`` says that it removes rows and leaves cells alone, and
    ``stored`` that its result is written, so that later steps don't repeat a costly one."""

    name: str
    apply: Callable[[DataFrame], DataFrame]
    only_rows: bool = False
    stored: bool = False


def audit_steps(df: DataFrame, steps: Sequence[Step]) -> tuple[DataFrame, DataFrame]:
    """Applies the steps in turn; returns the final table and position, step, rows_in, rows_out and cells_changed.

    A step that can change cells gets each of them twice, as it stands and under a name that the
    step does not know. So a row carries its old values along and needs no identifier. A cell
    counts as changed if a kept row holds another value in a kept column; null and text differ.
    Each count reads only the columns that its step and the filters before it use.
    """
    counted = [df.agg(F.lit(0).alias("position"), F.lit("").alias("step"), F.count(F.lit(1)).alias("rows_out"), F.lit(0).cast("bigint").alias("cells_changed"))]
    for position, step in enumerate(steps, 1):
        before = df.columns
        after = step.apply(df if step.only_rows else df.select("*", *[q(c).alias(_WAS + c) for c in before]))
        if step.stored:
            after = kept(after, "cleaning_step")
        same = [c for c in before if c in after.columns]
        changed = sum(((~q(c).eqNullSafe(q(_WAS + c))).cast("bigint") for c in same if not step.only_rows), F.lit(0).cast("bigint"))
        counted.append(after.agg(F.lit(position).alias("position"), F.lit(step.name).alias("step"), F.count(F.lit(1)).alias("rows_out"), F.coalesce(F.sum(changed), F.lit(0)).alias("cells_changed")))
        df = after.select(*[q(c) for c in same])
    report = reduce(DataFrame.unionByName, counted)
    # One row a step, so the window is as long as the chain.
    report = report.withColumn("rows_in", F.lag("rows_out").over(Window.orderBy("position"))).where("position > 0")
    return df, report.select(F.col("position").cast("bigint").alias("position"), "step", "rows_in", "rows_out", "cells_changed")
