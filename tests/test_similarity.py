"""Artist co-listening against a brute-force count, and taste segments."""

from __future__ import annotations

import itertools
import random

import pytest

from encore.operators import similarity
from tests.helpers import clean_df


def _plays(seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for lid in range(30):
        for i in range(rng.randrange(5, 60)):
            rows.append({"listener_id": lid, "played_at": f"2025-03-{1 + i // 24:02d} {i % 24:02d}:00:00",
                         "artist_id": rng.choice(["a", "a", "b", "c", "d", "e", None])})
    return rows


def _brute_force_pairs(rows: list[dict]) -> set[tuple]:
    counts = {}
    for r in rows:
        if r["artist_id"] is not None:
            key = (r["listener_id"], r["artist_id"])
            counts[key] = counts.get(key, 0) + 1
    fan_sets = {}
    for (lid, artist), n in counts.items():
        if n >= 3:
            fan_sets.setdefault(artist, set()).add(lid)
    expected = set()
    for x, y in itertools.combinations(sorted(fan_sets), 2):
        shared = len(fan_sets[x] & fan_sets[y])
        if shared >= 5:
            union = len(fan_sets[x] | fan_sets[y])
            expected.add((x, y, shared, len(fan_sets[x]), len(fan_sets[y]), round(shared / union, 9)))
    return expected


def _hot_listener_plays(seed: int) -> list[dict]:
    """A few listeners who are fans of every artist, among many with few."""
    rng = random.Random(seed)
    artists = [f"r{i:02d}" for i in range(40)]
    rows = []
    for lid in range(60):
        heard = artists if lid < 6 else rng.sample(artists, rng.randrange(1, 6))
        for n, artist in enumerate(heard):
            for k in range(3 if lid < 6 else rng.randrange(1, 5)):
                rows.append({"listener_id": lid, "played_at": f"2025-03-01 00:{n:02d}:{k:02d}", "artist_id": artist})
    return rows


@pytest.mark.parametrize("part_artists", [1, 3, 64])
@pytest.mark.parametrize("make_rows", [lambda: _plays(3), lambda: _hot_listener_plays(5)], ids=["mixed", "hot"])
def test_co_listening_matches_brute_force(spark, make_rows, part_artists):
    rows = make_rows()
    expected = _brute_force_pairs(rows)
    result = similarity.artist_co_listening(clean_df(spark, rows), part_artists=part_artists)
    got = [(r["artist_a"], r["artist_b"], r["shared_listeners"], r["listeners_a"], r["listeners_b"],
            round(r["jaccard"], 9)) for r in result.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected and expected


def test_every_listener_gets_one_segment(spark):
    plays = clean_df(spark, _plays(4))
    segments = similarity.taste_clusters(plays, k=3).collect()
    listeners = {r["listener_id"] for r in plays.where("artist_id IS NOT NULL").select("listener_id").collect()}
    assert sorted(r["listener_id"] for r in segments) == sorted(listeners)
    sizes = {}
    for r in segments:
        sizes[r["segment"]] = sizes.get(r["segment"], 0) + 1
    assert all(sizes[r["segment"]] == r["segment_listeners"] for r in segments)
    assert {r["segment"] for r in segments} <= {0, 1, 2}
