"""Similar listeners and their communities agree with a comparison of all pairs."""

from __future__ import annotations

import random

from encore.operators import neighbours
from encore.operators.neighbours import communities, similar_listeners


def test_similar_listeners_match_all_pairs(spark):
    rng = random.Random(4)
    artists = [f"a{k}" for k in range(40)]
    taste = {k: {"hit", *rng.choices(artists, weights=[1 / (j + 1) for j in range(40)], k=rng.randrange(0, 9))} for k in range(120)}
    taste |= {200 + k: {"hit"} for k in range(9)} | {300: {"rare"}, 301: {"x", "y"}, 302: {"x", "y"}, 303: set(artists)}
    expected = []
    for i, own in taste.items():
        near = sorted((-len(own & t) / len(own | t), -len(own & t), j) for j, t in taste.items() if j != i and own & t)[:5]
        expected += [(i, rank + 1, j, -n, -s) for rank, (s, n, j) in enumerate(near)]
    fans = spark.createDataFrame([(i, a) for i, t in taste.items() for a in t], "listener_id long, artist_id string")
    assert sorted(map(tuple, similar_listeners(fans).collect())) == sorted(expected)
    assert similar_listeners(fans.limit(0)).collect() == []


def test_listeners_of_different_blocks_are_compared_without_joining_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    rng = random.Random(8)
    taste = {k: frozenset(["hit", *(f"a{rng.randrange(25)}" for _ in range(6))]) for k in range(60)}
    expected = []
    for i, own in taste.items():
        near = sorted((-len(own & t) / len(own | t), -len(own & t), j) for j, t in taste.items() if j != i)[:5]
        expected += [(i, rank + 1, j, -n, -s) for rank, (s, n, j) in enumerate(near)]
    found = similar_listeners(spark.createDataFrame([(i, a) for i, t in taste.items() for a in t], "listener_id long, artist_id string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_communities_are_connected_components(spark):
    chain = [(k, k + 1) for k in range(50, 90)]
    edges = [*chain, (3, 9), (9, 3), (9, 4), (7, 7), (-5, 100)]
    found = {r.listener_id: (r.community, r.size) for r in communities(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: (50, 41) for k in range(50, 91)}, **{k: (3, 3) for k in (3, 4, 9)}, 7: (7, 1), -5: (-5, 2), 100: (-5, 2)}
    assert communities(spark.createDataFrame([], "a long, b long")).collect() == []
