"""Schema dispatch and safe column references.

Case tables have names with spaces, accents or slashes, so every reference goes
through :func:`q`, which backtick-quotes the name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATEGORICAL = "categorical"
NUMERIC = "numeric"
OTHER = "other"


def q(name: str) -> Column:
    """A column reference that survives any character in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return CATEGORICAL
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    return OTHER


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def integer_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.IntegralType) and f.name not in skip]


def type_name(dtype: T.DataType) -> str:
    """Spark SQL name of a type (``string``, ``bigint``, ``timestamp``...)."""
    return dtype.simpleString()


def as_text(df: DataFrame, cols: Iterable[str]) -> list[Column]:
    """The listed columns cast to string, keeping their names (for ``unpivot``)."""
    return [q(c).cast("string").alias(c) for c in cols]


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, nulls written out.  Timestamps count in microseconds,
    which their JSON text would cut to milliseconds."""
    kinds = dict(df.dtypes)
    values = [(F.unix_micros(q(c)) if kinds[c] == "timestamp" else q(c)).alias(c) for c in columns]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)
