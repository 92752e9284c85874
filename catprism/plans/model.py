"""Predicting the circumstance group of cases recorded without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catprism.functions.columns import string_columns
from catprism.operators.model import expanding_window_accuracy, fit_naive_bayes
from catprism.plans import cases as C
from catprism.plans.cleaning import recode_circumstance_of, recode_rules
from catprism.plans.profiling import case_table

GROUP = "_group"


def model_features(df: DataFrame) -> list[str]:
    """Categorical attributes known when a case is recorded, plus the event year."""
    cats = string_columns(df, exclude=(C.CIRCUMSTANCE, GROUP, *C.FREE_TEXT))
    return cats + ["event_year"]


def circumstance_group_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn the recoded circumstance group from the other attributes of known
    cases and predict it for unknown and held-out cases.

    Known cases whose id ends in 0 are held out to measure accuracy; the rest
    train the model.  Output: one row per unknown or held-out case with the
    predicted group, its posterior probability and the held-out flag.
    """
    raw = case_table(spark, base_dir)
    df = recode_circumstance_of(raw, recode_rules(spark, base_dir)).withColumnRenamed(
        C.CIRCUMSTANCE, GROUP)
    known = F.col(GROUP) != F.lit(C.UNKNOWN_GROUP)
    held = known & (F.col(C.KEY) % 10 == 0)
    train = df.where(known & ~held)
    model = fit_naive_bayes(train, GROUP, model_features(df))
    scored = df.where(held | ~known).withColumn("held_out", held)
    out = model.predict(scored, keep=[C.KEY, "held_out"])
    return out.select(C.KEY, F.col("predicted").alias("predicted_group"), "confidence", "held_out")


def circumstance_model_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the circumstance-group classifier generalizes forward in time: for
    each publication year, its accuracy on that year's known cases when trained on
    the known cases published in earlier years only."""
    raw = case_table(spark, base_dir)
    df = (recode_circumstance_of(raw, recode_rules(spark, base_dir))
          .withColumnRenamed(C.CIRCUMSTANCE, GROUP)
          .where(F.col(GROUP) != F.lit(C.UNKNOWN_GROUP))
          .withColumn("_published_year", F.year(C.PUBLISHED)))
    out = expanding_window_accuracy(df, GROUP, model_features(raw.withColumnRenamed(
        C.CIRCUMSTANCE, GROUP)), "_published_year")
    return out.withColumnRenamed("period", "publication_year")
