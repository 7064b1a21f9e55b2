"""Clusters against plain loops, over small vectors made by the test."""

import hashlib
import math
import random

import pytest

from headway.llm import centroids


def plain(rows, k, rounds, width):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    places = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(places))

    for _ in range(rounds):
        own = [[] for _ in places]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        places = [[sum(x) // len(vs) for x in zip(*vs)] if vs else p for vs, p in zip(own, places)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    return sorted((i, c, d, sum(e for _, b, e in found if b == c), sum(e for *_, e in found), places[c])
                  for i, c, d in found)


@pytest.mark.parametrize("seed", range(3))
def test_matches_plain_loops(spark, seed):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([0.0, 0.25, -0.5, rng.gauss(0, 1)]) for _ in range(4)]) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 300)]  # a common vector
    rows += [(300, None), (301, [1.0]), (302, [1.0, None, 1.0, 1.0]), (303, [math.nan] * 4), (304, [math.inf, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, cluster int, n int")
    exact = [(r.vec_id, r.embedding) for r in table.collect()]
    got = centroids.clustered(table.repartition(3), 7, 3, 4)
    assert sorted(tuple(r) for r in got.collect()) == plain(exact, 7, 3, 4)


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(5, [1.0, 1e30])], "vec_id long, embedding array<double>")
    assert [r[:5] for r in centroids.clustered(one, dimensions=2).collect()] == [(5, 0, 0, 0, 0)]
    assert centroids.clustered(one.limit(0), dimensions=2).count() == 0
