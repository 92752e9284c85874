"""Attaching values of a side table (dictionary, vocabulary, totals) to rows.

Every lookup is one join. Spark ships a side table to all tasks when it knows that
the table is small, and else shuffles both sides. So a side table that is computed
from many rows should be written first (``catprism.sources.tables.kept``), which
tells Spark its real size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catprism.functions.columns import q


def mapping_table(spark, mapping: Mapping[str, str]) -> DataFrame:
    """``(key, value)`` rows of a dictionary that is written out in code, so it is small."""
    return F.broadcast(spark.createDataFrame(list(mapping.items()), "key string, value string"))


def looked_up(df: DataFrame, col: str, table: DataFrame, name: str) -> DataFrame:
    """``df`` with one more column ``name``: what ``table`` holds for the value of ``col``.

    The first column of ``table`` is the key, each key once, and the second the value.
    A null key matches a null cell; cells without an entry get null.
    """
    key, value = table.columns[:2]
    side = table.select(q(key).alias(f"{name}_key"), q(value).alias(name))
    return df.join(side, q(col).eqNullSafe(F.col(f"{name}_key")), "left").drop(f"{name}_key")


def map_literal(mapping: Mapping) -> Column:
    """A literal map column; Catalyst folds it into one constant."""
    return F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
