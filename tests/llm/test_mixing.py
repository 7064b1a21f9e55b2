"""Mixing: seats by plain Sainte-Laguë, and a mix near its targets."""

import heapq
import random

import numpy as np
import pytest

from headway.llm import mixing


def plain_seats(votes, most, seats):
    got = [0] * len(votes)
    queue = [(-v, i) for i, v in enumerate(votes) if v > 0 and most[i]]
    heapq.heapify(queue)
    for _ in range(seats):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        got[i] += 1
        if got[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * got[i] + 1), i))
    return got


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randrange(1, 9)
        votes = [rng.choice([0, 10, 10, rng.random() * 100]) for _ in range(n)]
        most = [rng.randrange(12) for _ in range(n)]
        seats = rng.randrange(50)
        assert mixing.awarded(np.array(votes, float), np.array(most), seats).tolist() == plain_seats(votes, most, seats)


def test_targets_stop_at_twice_the_size():
    got = mixing.targets(np.array([100, 1000, 10]), np.array([3.0, 1, 2]), 1665)
    assert got.tolist() == [200, 1445, 20]
    assert mixing.targets(np.array([0, 0]), np.array([1.0, 0]), 0).tolist() == [0, 0]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 30, 300, 2000])), rng.choice(["a", "b", "c", "ä", None]), 1, "x")
            for i in range(400)]
    rows += [(None, None, "a", 1, "x"), (401, " \t\n", "empty", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, part string")


def test_mix_is_near_its_targets(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 5000)
    weights = mixing.weights_in_turn(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3, "b": 1, "c": 2, "empty": 3, "ä": 1, None: 2}
    rows = mixing.mixed(docs, weights).collect()
    again = mixing.mixed(docs.repartition(7), weights).collect()
    assert sorted(rows, key=repr) == sorted(again, key=repr)
    assert len(rows) == docs.count()
    sources = {r.doc_id: r.source for r in docs.collect()}
    for source in set(sources.values()):
        own = [r for r in rows if sources[r.doc_id] == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target + mixing.BLOCK_WORDS
    assert sum({sources[r.doc_id]: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for r in rows:
        assert r.taken <= 2 * r["size"]
        assert r.taken == sum((s.end - s.start) * s.times for s in r.spans)
        assert all(0 <= s.start < s.end <= r["size"] and s.times in (1, 2) for s in r.spans)


def test_no_documents(docs):
    assert mixing.mixed(docs.limit(0), mixing.weights_in_turn(docs)).count() == 0
