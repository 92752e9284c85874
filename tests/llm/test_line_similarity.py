"""Near-equal lines against direct comparison of their shingles, on made-up lines."""

import random

import numpy as np
import pytest

from catprism.llm import line_dedup, similar_sets

LETTERS = "abcdefghijklmnopqrstuvwxyzé漢😀"


def shingles(line):
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def in_common(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def changed(rng, line, changes):
    line = list(line)
    for _ in range(changes):
        line[rng.randrange(len(line))] = rng.choice(LETTERS)
    return "".join(line)


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(3)
    lines = ["".join(rng.choices(LETTERS, k=rng.choice((1, 4, 5, 6, 30, 90, 300)))) for _ in range(6000)]
    return [(x, changed(rng, x, rng.randrange(len(x) // 25 + 2))) for x in lines]


def test_pairs_are_verified_exactly(pairs):
    found = line_dedup.similar(*([x.encode() for x in side] for side in zip(*pairs)), 80)
    assert found.tolist() == [in_common(a, b) >= 0.8 for a, b in pairs]


def test_similar_lines_share_a_band(pairs):
    first, second = (line_dedup.band_keys([x.encode() for x in side]) for side in zip(*pairs))
    meet = (first == second).any(1)
    near = [m for m, (a, b) in zip(meet, pairs) if 0.8 <= in_common(a, b) < 0.85]
    assert len(near) > 100 and sum(near) >= 0.98 * len(near)
    assert all(m for m, (a, b) in zip(meet, pairs) if in_common(a, b) > 0.95)


def test_groups_equal_direct_comparison(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choices(LETTERS, k=80)) for _ in range(12)]
    for _ in range(60):  # chains of changes, so some lines are linked through others only
        lines.append(changed(rng, rng.choice(lines), rng.randrange(3)))
    docs = spark.createDataFrame([(i, "\n".join(lines[i * 6 : i * 6 + 6])) for i in range(12)] + [(50, None), (51, "\n \n")], "doc_id long, text string")
    root = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if in_common(lines[i], lines[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    found = {r.doc_id * 6 + r.line_no: (r.first_doc_id * 6 + r.first_line_no, r.group_size, r.kept) for r in line_dedup.line_groups(docs).collect()}
    assert found == {i: (x, root.count(x), i == x) for i, x in enumerate(root)}


def test_fingerprints_of_different_width_rule_pairs_out(spark):
    width, sizes = 4, {1: 250, 2: 260, 3: 260}  # sets of 256 elements and more have the long fingerprint
    elements = {1: range(250), 2: range(260), 3: range(1000, 1260)}
    cells = similar_sets.parity_cells(np.concatenate([np.array(x, np.uint64) for x in elements.values()]), np.array([*sizes.values()]), width).to_pylist()
    assert [len(x) for x in cells] == [4, 16, 16]
    sets = spark.createDataFrame([(i, n, c) for (i, n), c in zip(sizes.items(), cells)], "id long, size int, cells array<long>")
    pairs = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (3, 1), (2, 3)], "a long, b long")
    assert {tuple(x) for x in similar_sets.possible_pairs(pairs, sets, 80).collect()} == {(1, 2), (2, 1)}


@pytest.mark.parametrize("most", (3, 1000, 1 << 60))
def test_groups_of_keys_equal_direct_grouping(most):
    rng = random.Random(most)
    rows = [(rng.randrange(-most, most), rng.randrange(-50, 50)) for _ in range(2000)]
    members = {}
    for key, name in rows:
        members.setdefault(key, set()).add(name)
    found = similar_sets.groups(*(np.array(x, np.int64) for x in zip(*rows)))
    assert list(zip(*(x.tolist() for x in found))) == [(key, name, min(members[key]), len(members[key])) for key, name in sorted(set(rows))]
