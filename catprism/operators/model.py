"""A categorical naive Bayes classifier learned and applied with Spark aggregations.

Training is one grouped count of ``(class, feature, value)`` over the training
rows (partial aggregation makes a dominant class no more costly than any
other).  Rows are scored by joining their distinct feature vectors to these counts.

Nulls are a value of their own.  Laplace smoothing ``alpha`` gives values unseen
in a class (or unseen in training) a small probability instead of zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catprism.functions.columns import q
from catprism.sources.tables import kept

NULL_VALUE = "\u0000null"


@dataclass
class NaiveBayesModel:
    """Counts of ``(_feature, _value, _y)`` in a table, and what a row without any known value scores.

    ``base`` has one row per class: its log prior plus the sum of
    ``log(alpha / denominator)`` over the features. A value seen n times with a class adds
    ``log(n + alpha) - log(alpha)`` to that class, which gives the smoothed likelihood sum.
    """
    features: list[str]
    cells: DataFrame
    base: DataFrame
    alpha: float

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns, ``predicted`` (the most probable class, ties to the first
        in order) and ``confidence`` (its posterior probability).

        Each distinct feature vector is scored once, and only for classes that share a
        value with it. All other classes score their base, so of these only the best one
        and the sum of their probabilities matter; both are the same for all rows.
        """
        top = self.base.agg(F.max("_base").alias("m")).first()["m"]
        rest = self.base.agg(F.sum(F.exp(F.col("_base") - F.lit(top))).alias("mass"),
                             F.min_by("_y", F.struct(-F.col("_base"), F.col("_y"))).alias("best")).first()
        vec = F.struct(*[F.coalesce(q(f).cast("string"), F.lit(NULL_VALUE)).alias(f) for f in self.features])
        rows = df.select(*[q(c) for c in keep], vec.alias("_k"))
        vectors = rows.select("_k").distinct()
        values = F.explode(F.array(*[F.struct(F.lit(f).alias("_feature"), F.col("_k")[f].alias("_value"))
                                     for f in self.features]))
        gain = F.log(F.col("_n") + F.lit(self.alpha)) - F.lit(math.log(self.alpha))
        seen = (vectors.select("_k", values.alias("_fv")).select("_k", "_fv.*")
                .join(self.cells, ["_feature", "_value"])
                .groupBy("_k", "_y").agg(F.sum(gain).alias("_seen"))
                .join(self.base, "_y").withColumn("_s", F.col("_base") + F.col("_seen")))
        best = seen.groupBy("_k").agg(
            F.min(F.struct((-F.col("_s")).alias("s"), F.col("_y").alias("y"))).alias("_best"),
            F.collect_list(F.struct("_s", "_base")).alias("_all"))  # one entry per class
        unseen = F.struct(F.lit(-top).alias("s"), F.lit(rest["best"]).alias("y"))
        first = F.least(F.coalesce("_best", unseen), unseen)
        # The mass of all classes at their base, with the seen ones moved to their score.
        moved = F.aggregate(F.coalesce("_all", F.array().cast("array<struct<_s:double,_base:double>>")), F.lit(0.0),
                            lambda total, x: total + F.exp(x["_s"] + F.col("_first.s")) - F.exp(x["_base"] + F.col("_first.s")))
        scored = (vectors.join(best, "_k", "left").withColumn("_first", first)
                  .select("_k", F.col("_first.y").alias("predicted"),
                          (F.lit(1.0) / (F.lit(rest["mass"]) * F.exp(F.lit(top) + F.col("_first.s")) + moved)).alias("confidence")))
        return rows.join(scored, "_k").select(*[q(c) for c in keep], "predicted", "confidence")


def fit_naive_bayes(train: DataFrame, label: str, features: Sequence[str], alpha: float = 1.0) -> NaiveBayesModel:
    """Learn class priors and per-feature value counts from the rows of ``train`` that have a label."""
    feats = list(features)
    long = (train.where(q(label).isNotNull())
            .select(q(label).alias("_y"),
                    *[F.coalesce(q(f).cast("string"), F.lit(NULL_VALUE)).alias(f) for f in feats])
            .unpivot(["_y"], feats, "_feature", "_value"))
    cells = kept(long.groupBy("_feature", "_value", "_y").agg(F.count(F.lit(1)).alias("_n")), "value_counts")
    # Every row has one value for each feature, so any one of them gives the class totals.
    classes = cells.where(F.col("_feature") == feats[0]).groupBy("_y").agg(F.sum("_n").alias("_rows"))
    total = classes.agg(F.sum("_rows")).first()[0] or 0
    vocab = cells.select("_feature", "_value").distinct().groupBy("_feature").agg((F.count(F.lit(1)) + 1).alias("_vocab")).collect()
    base = F.log(F.col("_rows") / F.lit(total))
    for r in vocab:  # one row per feature
        base = base + F.log(F.lit(alpha) / (F.col("_rows") + F.lit(alpha * r["_vocab"])))
    return NaiveBayesModel(feats, cells, kept(classes.select("_y", base.alias("_base")), "classes"), alpha)


def expanding_window_accuracy(df: DataFrame, label: str, features: Sequence[str], period: str,
                              alpha: float = 1.0) -> DataFrame:
    """``(period, train_rows, test_rows, correct, accuracy)``: for each period, the
    accuracy on its rows of the naive Bayes model learned from all earlier periods.

    Every period is evaluated in one pass: the ``(period, feature, value, class)``
    counts are added into each later period they train (an expansion bounded by
    the number of periods), so no per-period model is collected or looped over.
    A row scores ``log prior + sum of log(alpha / denominator)`` per class, plus
    ``log(n + alpha) - log(alpha)`` for each of its values seen with that class,
    which equals the smoothed likelihood sum of ``NaiveBayesModel.predict``.
    Rows are numbered, so that only numbers and scores are shuffled, never whole
    rows.  Rows with a null label or period are left out; the first period, with
    nothing earlier, is not reported.
    """
    feats = list(features)
    names = [f"_v{i}" for i in range(len(feats))]
    enc = kept(df.where(q(label).isNotNull() & q(period).isNotNull())
               .select(q(period).cast("bigint").alias("_p"), q(label).cast("string").alias("_actual"),
                       F.monotonically_increasing_id().alias("_id"),
                       *[F.coalesce(q(f).cast("string"), F.lit(NULL_VALUE)).alias(n) for f, n in zip(feats, names)]),
               "numbered_rows")
    last = enc.agg(F.max("_p").alias("m")).first()["m"]
    if last is None:
        return df.sparkSession.createDataFrame(
            [], "period bigint, train_rows bigint, test_rows bigint, correct bigint, accuracy double")
    later = F.explode(F.sequence(F.col("_p") + 1, F.lit(last).cast("bigint"))).alias("_e")

    def forward(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Each period's counts, added into every later period they train.
        return (counts.where(F.col("_p") < F.lit(last)).select(later, *keys, "_n")
                .groupBy("_e", *keys).agg(F.sum("_n").alias("_n")))

    values = [F.struct(F.lit(i).alias("_f"), F.col(n).alias("_v")) for i, n in enumerate(names)]
    long = enc.select("_p", F.col("_actual").alias("_y"), F.inline(F.array(*values)))
    cells = kept(forward(long.groupBy("_p", "_f", "_v", "_y").agg(F.count(F.lit(1)).alias("_n")),
                         ["_f", "_v", "_y"]), "value_counts")
    # Every row has one value for each feature, so any one of them gives the class totals.
    classes = cells.where(F.col("_f") == 0).groupBy("_e", "_y").agg(F.sum("_n").alias("_n"))
    vocab = (cells.select("_e", "_f", "_v").distinct().groupBy("_e", "_f")
             .agg((F.count(F.lit(1)) + 1).alias("_vocab")))
    totals = classes.groupBy("_e").agg(F.sum("_n").alias("_train"))
    unseen = F.sum(F.log(F.lit(alpha) / (F.col("_n") + F.lit(alpha) * F.col("_vocab"))))
    base = (classes.join(totals, "_e").join(vocab, "_e").groupBy("_e", "_y", "_n", "_train").agg(unseen.alias("_unseen"))
            .select("_e", F.lit(-1).alias("_f"), F.lit("").alias("_v"), "_y",
                    (F.log(F.col("_n") / F.col("_train")) + F.col("_unseen")).alias("_gain")))
    gain = F.log(F.col("_n") + F.lit(alpha)) - F.lit(math.log(alpha))
    # What a class scores without any known value is the gain of one more value, which every row has.
    gains = kept(cells.select("_e", "_f", "_v", "_y", gain.alias("_gain")).unionByName(base), "gains")

    every = F.struct(F.lit(-1).alias("_f"), F.lit("").alias("_v"))
    scores = (enc.select("_id", F.col("_p").alias("_e"), "_actual", F.inline(F.array(every, *values)))
              .join(gains, ["_e", "_f", "_v"])
              .groupBy("_id", "_e", "_actual", "_y").agg(F.sum("_gain").alias("_s")))
    own, y = F.col("_actual"), F.col("_y")
    low = F.lit(float("-inf"))
    rows = scores.groupBy("_id", "_e").agg(
        F.max(F.when(y == own, F.col("_s")).otherwise(low)).alias("_own"),
        F.max(F.when(y < own, F.col("_s")).otherwise(low)).alias("_before"),
        F.max(F.when(y > own, F.col("_s")).otherwise(low)).alias("_after"))
    # The most probable class is predicted, ties to the first in order.
    hit = (F.col("_own") > F.col("_before")) & (F.col("_own") >= F.col("_after")) & (F.col("_own") > low)
    found = rows.groupBy("_e").agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(hit).alias("correct"))
    return (found.join(totals, "_e")
            .select(F.col("_e").alias("period"), F.col("_train").alias("train_rows"), "test_rows", "correct",
                    (F.col("correct").cast("double") / F.col("test_rows")).alias("accuracy"))
            .orderBy("period"))
