"""Numeric column expressions shared by the statistical operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dbl(c) -> Column:
    """Cast to double before arithmetic so ANSI mode never overflows a count."""
    if isinstance(c, str):
        c = F.col(c)
    return c.cast("double")


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round the way numpy does (half to even on the scaled value)."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def chi2_sf(stat: Column, dof: Column) -> Column:
    """Upper-tail chi-square probability, Q(dof/2, stat/2).

    Uses the regularized gamma function of the commons-math jar that ships with
    Spark.  Apply it to aggregated rows only: ``reflect`` is not code-generated.
    A statistic of 0 or no degrees of freedom gives 1.
    """
    raw = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        dbl(dof) / F.lit(2.0),
        dbl(stat) / F.lit(2.0),
    ).cast("double")
    return (F.when(stat.isNull() | dof.isNull(), F.lit(None).cast("double"))
            .when((dof <= 0) | (stat <= 0), F.lit(1.0))
            .otherwise(raw))


def nan_to_null(c: Column) -> Column:
    """NaN counts as a value in ``count`` and poisons ``avg``; make it null."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
