"""Nearest vectors and hard negatives, against all scores computed one by one."""

import math
import random

import numpy as np
import pytest

from tests.llm.support import collect
from veld.llm import hard_negatives as mining
from veld.llm import threshold_search
from veld.llm.hard_negatives import hard_negatives
from veld.llm.threshold_search import nearest
from veld.llm.vectors import integer_vectors, products

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, score string, rank string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(3)


def random_rows(n=300, width=10, seed=1):
    """Clustered vectors with copies of one of them, whole rows repeated, and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)], rng.randrange(3)) for i in range(n)]
    rows += [(n + i, rows[0][1], i % 3) for i in range(60)]
    odd = [(5000, None, 1), (5050, [1.0, None], 1), (5100, [math.nan] * width, 1), (5150, [math.inf] * width, 1), (None, [1.0] * width, 1),
           (5200, [0.0] * width, 1), (5250, [], 2), (5300, [2.0], 0)]
    return rows + odd + rows[:20]


def plain_vectors(rows):
    usable = {i: (v, label) for i, v, label in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    return {i: ([math.floor(float(np.float32(x)) * 256) for x in v], label) for i, (v, label) in usable.items()}


def score(a, b):
    return sum(x * y for x, y in zip(a, b))


def plain_nearest(vectors, queries, k):
    out = []
    for q in queries:
        best = sorted((-score(vectors[q][0], v), i) for i, (v, _) in vectors.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("parts", [2, 3])
def test_nearest_equal_all_scores(spark, monkeypatch, parts):
    monkeypatch.setattr(threshold_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(threshold_search, "CELLS", 500)
    vectors = integer_vectors(table(spark, random_rows()), "label")
    got = collect(nearest(vectors, vectors.where("vec_id % 5 = 0"), 4, parts))
    plain = plain_vectors(random_rows())
    assert got == plain_nearest(plain, [i for i in plain if i % 5 == 0], 4)


def test_nearest_in_small_tables(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [0.5, -1.0], 1), (3, [-1.0, -1.0], 1)]
    vectors = integer_vectors(table(spark, rows))
    assert collect(nearest(vectors, vectors, 5)) == plain_nearest(plain_vectors(rows), [1, 2, 3], 5)
    assert nearest(vectors, vectors.where("false"), 5).count() == 0
    assert nearest(vectors.where("false"), vectors, 5).count() == 0


def test_products_are_exact_at_any_size():
    rng = np.random.default_rng(1)
    for size in (100, 10**6, 10**9 // 2):
        a, b = (rng.integers(-size, size, (n, 9)) for n in (4, 5))
        assert np.array_equal(products(a, b).astype(np.int64), a @ b.T)


def plain_negatives(vectors, anchors, positives, negatives, percent):
    out = []
    for a in anchors:
        own, label = vectors[a]
        best = sorted((-score(own, v), i, other) for i, (v, other) in vectors.items() if i != a)
        for p, positive, _ in [x for x in best if x[2] == label][:positives]:
            fit = [(i, -s) for s, i, other in best if other != label and percent * -p <= 100 * -s <= 100 * -p][:negatives]
            out += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fit, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 25)
    monkeypatch.setattr(mining, "STEP", 16)
    rows = integer_vectors(table(spark, random_rows()), "label")
    plain = plain_vectors(random_rows())
    for limits in ((5, 5, 80), (2, 7, 95)):
        got = collect(hard_negatives(rows, rows.where("vec_id % 5 = 0"), *limits))
        assert got == plain_negatives(plain, [i for i in plain if i % 5 == 0], *limits)
    assert hard_negatives(rows, rows.where("false")).count() == 0
    one = rows.where("vec_id = 5")
    assert hard_negatives(one, one).count() == 0


def test_walk_ends_before_the_list_does():
    """Two groups of opposite vectors: members of one never score the other group."""
    rng = np.random.default_rng(2)
    near, far = (np.rint(sign * 100 + rng.normal(0, 3, (2000, 8))).astype(np.int64) for sign in (1, -1))
    vectors = np.concatenate([near, far])
    own = near[:10]
    known = {"id": np.arange(10), "label": np.zeros(10, np.int64)}
    centres, _ = mining.cluster(own[:1])
    directions, lengths = mining.unit(own)
    towards, size = mining.unit(vectors)
    reach = mining.angles(directions, centres).max()
    bounds = size * (np.cos(np.maximum(mining.angles(centres, towards)[0] - reach, 0)) + 1e-6)
    result = mining.SameLabel(known, np.arange(10), 5)
    scored = mining.walk(own, lengths, bounds, vectors, np.arange(4000), np.zeros(4000, np.int64), result)
    assert scored <= 10 * 2048
    assert set(result.best.lowest) == {sorted(np.delete(vectors @ own[i], i))[-5] for i in range(10)}
