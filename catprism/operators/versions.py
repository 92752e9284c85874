"""Picks one whole row of each key from several versions of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catprism.functions.columns import q
from catprism.operators.cleaning import split_repeats


def first_rows(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """The row of each key that comes first by ``order``, ties by all columns in table order.

    All compare ascending with nulls first, text by code point. Rows whose key has no other
    row stay where they are. The others are reduced on every task before they meet, so a key
    with very many versions is no burden.
    """
    single, repeated = split_repeats(df, [key])
    rank = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    least = repeated.groupBy(q(key).alias("_key")).agg(F.min(F.struct(*rank, *[q(c) for c in df.columns])).alias("_row"))
    return single.unionAll(least.select(*[F.col("_row").getField(c).alias(c) for c in df.columns]))


def current_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """The row of each key with the latest ``version`` (a timestamp); rows without one come last."""
    return first_rows(df, key, [q(version).isNull(), -F.unix_micros(q(version))])
