"""Collocations against direct counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from catprism.llm import phrases, similar_sets


def direct(rows, longest, least, top):
    found, total = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    kept = {key: a for key, a in found.items() if len(key) > 2 and a >= least}
    inside = set()
    for key, a in kept.items():
        for k in range(2, len(key) - 1):
            inside.update(sub for i in range(1, len(key) - k + 1) if (sub := (key[0], *key[i : i + k])) in kept and a >= kept[sub])
    out = []
    for lang in total:
        scored = []
        for key in kept:
            if key[0] == lang and key not in inside:
                a, n = kept[key], total[lang]
                cuts = [(1000 * a * n // (found[key[:k]] * found[(lang, *key[k:])]), k) for k in range(2, len(key))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(key[1:]).encode(), found[key[:k]], found[(lang, *key[k:])], n))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r, n) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, pieces, odd white space, nulls, repeated rows and a long text."""
    rng = random.Random(3)
    some = [f"w{i}" for i in range(12)] + ["É", "É", "a b", "\x00", "日本", "Up", "uP"]
    fixed = ["new york city", "to be or not to be", "x x x x x x", "one two three four"]
    text = lambda n: "".join(rng.choice([*some, *fixed]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "! "]) for _ in range(n))
    rows = [(rng.choice(["en", "en", "fr", None, "und"]), text(rng.randrange(40))) for _ in range(300)]
    return [*rows, rows[0], rows[0], ("en", None), ("en", ""), (None, None), ("de", " \n "), ("en", text(5000))]


def test_collocations_equal_direct_counting(spark, rows):
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n long, phrase string")
    for top in (2000, 7):
        got = sorted(map(tuple, phrases.collocations(docs, least=15, top=top).collect()))
        assert got == direct(rows, 5, 15, top) and len(got) > 10
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


@pytest.mark.parametrize("width", [1, 2, 4, 5])
def test_small_tries_burst_spill_and_forget(rows, monkeypatch, width):
    """Whatever the limits, the runs add up to the same counts."""

    def counted():
        counter, sums, early = phrases.PhraseCounter(width, None if width == 1 else everything), Counter(), 0
        for lang, text in rows:
            for batch in counter.read(lang or "und", [(text or "").encode()]):
                early += 1
                add(sums, batch)
        for batch in counter.runs(0):
            add(sums, batch)
        return sums, early

    def add(sums, batch):
        for row in batch.to_pylist():
            sums[row["lang"], row["phrase"]] += row["n"]

    everything = np.full(similar_sets.FILTER_BITS // 8, 255, np.uint8)
    whole, before = counted()
    monkeypatch.setattr(phrases, "BURST", 20)
    monkeypatch.setattr(phrases, "LIMIT", 100)
    monkeypatch.setattr(phrases, "READ", 50)
    small, after = counted()
    assert small == whole and before == 0 and after > 10
