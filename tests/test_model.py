"""The naive Bayes classifier against a direct computation, and its held-out accuracy."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catprism.operators.model import expanding_window_accuracy, fit_naive_bayes
from catprism.plans import cases as C
from catprism.plans import model
from catprism.plans.cleaning import recode_circumstance_of, recode_rules
from catprism.plans.profiling import case_table


def brute_force(train, features, row, alpha=1.0):
    classes = sorted({r["y"] for r in train if r["y"] is not None})
    known = [r for r in train if r["y"] is not None]
    prior = Counter(r["y"] for r in known)
    scores = []
    for c in classes:
        s = math.log(prior[c] / len(known))
        for f in features:
            vocab = len({r[f] for r in known}) + 1
            hits = sum(1 for r in known if r["y"] == c and r[f] == row[f])
            s += math.log((hits + alpha) / (prior[c] + alpha * vocab))
        scores.append(s)
    best = max(scores)
    total = sum(math.exp(s - best) for s in scores)
    return classes[scores.index(best)], 1.0 / total


def test_predictions_match_direct_computation(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        y = rnd.choice(["ria", "robo", "otro", None])
        a = rnd.choice(["x", "y", None]) if y != "ria" else rnd.choice(["x", "x", "z"])
        b = rnd.choice(["p", "q"]) if y != "robo" else "q"
        rows.append({"id": i, "y": y, "a": a, "b": b})
    train = spark.createDataFrame([tuple(r.values()) for r in rows], "id int, y string, a string, b string")
    fitted = fit_naive_bayes(train, "y", ["a", "b"])
    # Rows to score include a value never seen in training.
    score_rows = [(0, "x", "p"), (1, None, "q"), (2, "w", "q"), (3, "z", "p")]
    scored = spark.createDataFrame(score_rows, "id int, a string, b string")
    got = {r["id"]: (r["predicted"], r["confidence"]) for r in fitted.predict(scored, keep=["id"]).collect()}
    for i, a, b in score_rows:
        want = brute_force(rows, ["a", "b"], {"a": a, "b": b})
        assert got[i][0] == want[0]
        assert got[i][1] == pytest.approx(want[1], rel=1e-9)


def test_held_out_accuracy_beats_the_majority_group(spark, root):
    base = f"{root}/sf0.01"
    out = model.circumstance_group_model(spark, base)
    truth = recode_circumstance_of(case_table(spark, base), recode_rules(spark, base)).select(
        C.KEY, F.col(C.CIRCUMSTANCE).alias("truth"))
    held = out.where("held_out").join(truth, C.KEY)
    acc = held.select(F.avg((F.col("predicted_group") == F.col("truth")).cast("double"))).first()[0]
    train = truth.where((F.col("truth") != C.UNKNOWN_GROUP) & (F.col(C.KEY) % 10 != 0))
    top = train.groupBy("truth").count().orderBy(F.desc("count")).first()["count"]
    assert acc > top / train.count()
    unknown = truth.where(F.col("truth") == C.UNKNOWN_GROUP).count()
    assert out.where(~F.col("held_out")).count() == unknown
    assert out.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_expanding_window_accuracy_matches_one_fit_per_year(spark, root, scale):
    base = f"{root}/{scale}"
    raw = case_table(spark, base)
    df = (recode_circumstance_of(raw, recode_rules(spark, base))
          .withColumnRenamed(C.CIRCUMSTANCE, model.GROUP)
          .where(F.col(model.GROUP) != F.lit(C.UNKNOWN_GROUP))
          .withColumn("_year", F.year(C.PUBLISHED)))
    feats = model.model_features(raw.withColumnRenamed(C.CIRCUMSTANCE, model.GROUP))
    got = {r["publication_year"]: r for r in model.circumstance_model_accuracy(spark, base).collect()}
    years = sorted(r[0] for r in df.select("_year").distinct().collect())
    assert sorted(got) == years[1:]
    for y in years[1:]:
        fitted = fit_naive_bayes(df.where(F.col("_year") < y), model.GROUP, feats)
        test = df.where(F.col("_year") == y)
        pred = fitted.predict(test, keep=[model.GROUP]).collect()
        correct = sum(1 for r in pred if r["predicted"] == r[model.GROUP])
        assert got[y]["test_rows"] == len(pred)
        assert got[y]["train_rows"] == df.where(F.col("_year") < y).count()
        assert got[y]["correct"] == correct
        assert got[y]["accuracy"] == pytest.approx(correct / len(pred))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_predictions_over_cases_match_direct_computation(spark, root, scale):
    base = f"{root}/{scale}"
    df = (recode_circumstance_of(case_table(spark, base), recode_rules(spark, base))
          .withColumnRenamed(C.CIRCUMSTANCE, "y"))
    feats = ["sex", "scene", "mechanism", "municipality"]
    train = df.where(F.col(C.KEY) % 3 != 0).select("y", *feats)
    test = df.where(F.col(C.KEY) % 3 == 0).select(*feats).distinct()
    known = [r.asDict() for r in train.collect()]
    got = fit_naive_bayes(train, "y", feats).predict(test, keep=feats).collect()
    assert len(got) == test.count()
    for r in got[:40]:
        label, confidence = brute_force(known, feats, r)
        assert r["predicted"] == label
        assert r["confidence"] == pytest.approx(confidence, rel=1e-9)


def test_accuracy_over_time_shuffles_no_whole_rows(spark):
    features = [f"f{i}" for i in range(12)]
    rows = [(2000 + i % 3, "ab"[i % 2], *[str(i % (j + 2)) for j in range(12)]) for i in range(60)]
    df = spark.createDataFrame(rows, ["year", "label", *features])
    plan = expanding_window_accuracy(df, "label", features, "year")._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    widths = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)]
    assert widths and max(widths) < len(features)
