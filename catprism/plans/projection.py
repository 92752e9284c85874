"""Correspondence-analysis jobs over the six key case columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catprism.operators import mca
from catprism.plans import cases as C
from catprism.plans.profiling import case_table


def fit_cases(df: DataFrame) -> mca.MCAModel:
    return mca.fit(df, list(C.KEY_COLUMNS), n_components=2, null_label="nan")


def mca_eigenvalues(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two leading principal inertias, total inertia and their shares."""
    return fit_cases(case_table(spark, base_dir)).eigenvalue_table(spark)


def mca_level_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mass and two-dimensional principal coordinates of every label."""
    return fit_cases(case_table(spark, base_dir)).level_coordinates(spark)


def mca_row_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each case's two-dimensional principal coordinates and its six labels."""
    df = case_table(spark, base_dir)
    return fit_cases(df).transform(df, keep=[C.KEY])
