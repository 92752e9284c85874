"""Text counts against direct counting, and the search for the core of a group against many random searches."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from catprism.llm import text_outliers

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    text = text or ""
    words = WORD.findall(text)
    passages = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, covered = Counter(passages), set()
    for i, passage in enumerate(passages):
        if seen[passage] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_counts_equal_direct_counting(spark):
    rng = random.Random(6)
    some = ["a", "b", "É", "日本", "😀", "#$", "x|y", " ", " z"]
    text = lambda n: "".join(rng.choice(some) + rng.choice([" ", " ", "  ", "\n", "\t", "\r\n", "\x0b"]) for _ in range(n))
    texts = [text(rng.randrange(60)) for _ in range(150)] + [None, "", " \n ", "a b c d e", "a b c d e a b c d e", "a a a a a a a", text(20_000), "same\nsame\n same\nsame"]
    rows = [(i, t, "en", "s", 1.5) for i, t in enumerate(texts)] + [(3, texts[3], None, None, None), (None, texts[4], "en", None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance double")
    got = sorted(((r.doc_id or -1, *tuple(r)[1:7]) for r in text_outliers.judge_texts(docs).collect()))
    assert got == sorted((i or -1, *direct(t)) for i, t, *_ in rows)
    assert text_outliers.judge_texts(docs.limit(0)).count() == 0


def test_texts_unlike_their_group_are_rejected(spark):
    """Made-up languages: what is normal in one is odd in the other, and a third of one group is junk."""
    rng = random.Random(8)
    short = lambda: " ".join("".join(rng.choices("abcdef", k=rng.randint(3, 6))) for _ in range(120)) + "."
    long_ = lambda: " ".join("".join(rng.choices("abcdef", k=rng.randint(11, 15))) for _ in range(120)) + "."
    rows = [(i, short(), "xx", "one") for i in range(300)] + [(i, long_(), "xx", "one") for i in range(300, 390)]
    rows += [(i, long_(), "yy", "one") for i in range(400, 600)] + [(i, short(), "yy", "one") for i in range(600, 605)] + [(700, long_(), "zz", "one")]
    kept = {r.doc_id for r in text_outliers.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == {*range(300), *range(400, 600), 700}


def test_core_is_as_tight_as_many_random_searches_find(spark):
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(0, 1, (400, 2)) @ [[1, 0.8], [0, 0.5]], rng.normal(6, 0.3, (110, 2))])
    table = spark.createDataFrame([("g", float(x), float(y)) for x, y in points], "group string, x double, y double")
    row = text_outliers.core_estimates(table, ["x", "y"]).first()
    root = np.linalg.inv([[row.k0_0, 0], [row.k1_0, row.k1_1]])
    scale = 0.75 / text_outliers._chi_square(4, text_outliers.chi_square_quantile(2, 0.75))
    best = np.inf
    for _ in range(100):
        part = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(30):
            cov = np.cov(part.T, bias=True) + 1e-6 * np.eye(2)
            away = np.einsum("ij,jk,ik->i", points - part.mean(0), np.linalg.inv(cov), points - part.mean(0))
            part = points[np.argsort(away)[: int(0.75 * len(points))]]
        best = min(best, np.linalg.det(np.cov(part.T, bias=True)))
    assert np.linalg.det(root @ root.T) <= 1.1 * best * scale**2
    assert abs(row.m0) < 0.2 and abs(row.m1) < 0.2


@pytest.mark.parametrize("freedom, chance, value", [(2, 0.95, 5.9915), (5, 0.99, 15.0863), (5, 0.75, 6.6257), (7, 0.5, 6.3458)])
def test_chi_square_quantiles(freedom, chance, value):
    assert abs(text_outliers.chi_square_quantile(freedom, chance) - value) < 1e-3


def test_groups_with_few_texts_are_joined(spark):
    rows = [("a", "big")] * 5 + [("a", "s1")] * 2 + [("a", "s2")] * 3 + [("a", None)] * 1 + [("b", "t")] * 2 + [(None, "big")] * 9
    found = text_outliers.comparison_groups(spark.createDataFrame(rows, "lang string, source string"), F.lit(True), 4)
    groups = {(r.lang, r.source): r.group for r in found.collect()}
    assert found.count() == len(rows)
    assert groups["a", "s1"] == groups["a", "s2"] == groups["a", None] == '{"lang":"a"}' and groups["a", "big"] == '{"lang":"a","source":"big"}'
    assert groups["b", "t"] == groups[None, "big"] == "{}"
