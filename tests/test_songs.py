"""Tracks that are one song agree with a comparison of all pairs of titles. The titles are made up for the test."""

from __future__ import annotations

import random
import re
import unicodedata

from encore.operators.songs import match_songs

TRACKS = "track_id string, name string, artist_id string, plays long"


def core(name):
    text = unicodedata.normalize("NFD", re.split(r" - | \(", name or "", maxsplit=1)[0].lower())
    return "".join(c for c in text if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def songs(tracks):
    """Every track's song by comparing all pairs."""
    cores = [core(name) for _, name, _, _ in tracks]
    song = {t[0]: t[0] for t in tracks}
    links = [(a[0], b[0]) for i, a in enumerate(tracks) for j, b in enumerate(tracks[:i])
             if a[2] and a[2] == b[2] and cores[i] and cores[j] and re.findall(r"\d", cores[i]) == re.findall(r"\d", cores[j])
             and distance(cores[i], cores[j]) <= max(len(cores[i]), len(cores[j])) // 10]
    while any(song[a] != song[b] for a, b in links):
        for a, b in links:
            song[a] = song[b] = min(song[a], song[b])
    return song


def test_songs_match_a_comparison_of_all_titles(spark):
    rng = random.Random(8)
    tracks = [("z1", "Café Azul", "x", 3), ("a2", "Cafe azul - Live", "x", 4), ("s1", "Suite Part 1", "x", 1), ("s2", "Suite Part 2", "x", 1),
              ("n1", None, "x", 1), ("n2", "(?)", "x", 2), ("n3", "!", "x", 2), ("o1", "Café Azul", None, 1), ("o2", "Café Azul", "y", 1),
              ("k1", "봄날", "x", 1), ("k2", "봄날 (Remaster)", "x", 1)]
    titles = ["".join(rng.choices("abc 1", weights=[5, 5, 5, 2, 0.2], k=rng.randrange(6, 45))) for _ in range(40)]
    for k in range(160):
        title = list(rng.choice(titles))
        for _ in range(rng.randrange(0, 5)):
            title[rng.randrange(len(title))] = rng.choice(["", "a", "b", "cc"])
        tracks.append((f"t{k:03}", "".join(title) + rng.choice(["", " - 2025 Remaster", " (Live)"]), rng.choice("xy"), k))
    song = songs(tracks)
    expected = sorted((t, s, sum(o == s for o in song.values()), sum(n for i, _, _, n in tracks if song[i] == s)) for t, s in song.items())
    assert song["z1"] == "a2" and song["s1"] != song["s2"] and song["k2"] == "k1"
    assert sorted(map(tuple, match_songs(spark.createDataFrame(tracks, TRACKS)).collect())) == expected
    assert match_songs(spark.createDataFrame([], TRACKS)).collect() == []
