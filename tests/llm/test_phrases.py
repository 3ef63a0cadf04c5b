"""Phrases agree with a plain count of all word sequences. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa

from encore.llm import count_automata as automata
from encore.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, gram long, range int"


def counted(rows, least, top):
    """What ``collocations`` promises, by counting everything in memory."""
    seen, total, out = Counter(), Counter(), {}
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                seen.update((lang, *t) for t in zip(*(words[i:] for i in range(k))))
    seen = {k: n for k, n in seen.items() if n >= least}
    inner = {(k[0], *k[i:i + size]) for k, n in seen.items() for size in range(2, len(k) - 1)
             for i in range(1, len(k) - size + 1) if n >= seen[(k[0], *k[i:i + size])]}
    for k, a in seen.items():
        if len(k) > 2 and k not in inner:
            parts = [(seen[k[:j + 1]], seen[(k[0], *k[j + 1:])]) for j in range(1, len(k) - 1)]
            score, _, left, right = min((1000 * a * total[k[0]] // (x * y), j, x, y) for j, (x, y) in enumerate(parts))
            out.setdefault(k[0], []).append((-score, -a, " ".join(k[1:]).encode(), left, right))
    return sorted((lang, i + 1, p.decode(), -a, x, y, total[lang], -s) for lang, found in out.items()
                  for i, (s, a, p, x, y) in enumerate(sorted(found)[:top]))


def test_phrases_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD", 50)  # many transducers for each range
    monkeypatch.setattr(phrases, "QUERIES", 20)
    rng = random.Random(5)
    vocabulary = ["new", "York", "état", "漢字", "of", "the", "a b", "x1", "🎉", "ID"]
    texts = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(rng.randrange(40))),
              rng.choice(["en", "en", "en", None, "und", "", "language a", "language b"])) for _ in range(150)]
    texts += [texts[0], texts[0], (None, "en"), ("", None), (" \t\n", "fr"), ("New YORK new york " * 3000, "en"), ("x" * 50_000, "en")]
    rows = [(k, t, lang, "clash", 1, 2, 3) for k, (t, lang) in enumerate(texts)]
    for top in (2000, 3):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", top != 3)  # phrases and parts meet in many partitions too
        found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=4, top=top)
        assert sorted(map(tuple, found.collect())) == counted(texts, 4, top)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sequences_of_frequent_pairs_with_a_rare_triple_are_not_spelled(spark, monkeypatch):
    spelled = []
    built = automata.built
    monkeypatch.setattr(phrases.automata, "built", lambda entries: built(spelled.extend(entries) or entries))
    batch = pa.RecordBatch.from_pydict({"text": ["a b. " * 9 + "b c. " * 9 + "a b c d", "x y z. " * 9], "lang": ["en", "en"]})
    filters = []
    for known in ((), (0,), (None, 1)):  # words, pairs of them, triples of pairs
        counts = Counter()
        for part in phrases._hash_counts(iter([batch]), *(filters[k] if k is not None else None for k in known)):
            for gram, n in zip(part["gram"].to_pylist(), part["n"].to_pylist()):
                if gram is not None:
                    counts[gram] += n
        rows = [((g >> 32) & 0xFFFFFFFF if not known else g,) for g, n in counts.items() if n >= 5]
        filters.append(phrases._filter(spark.createDataFrame(rows, "h long")))
    list(phrases._shards(iter([batch]), [], *filters))
    assert {k[1:] for k, _ in spelled if len(k) > 3} == {("x", "y", "z")}


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_transducers_hold_unite_and_find_counts():
    rng = random.Random(3)
    shards = [{tuple(rng.choice("abc") for _ in range(rng.randrange(1, 5))): rng.randrange(1, 30) for _ in range(60)} for _ in range(4)]
    held = [automata.built(sorted(s.items())) for s in shards]
    for shard, states in zip(shards, held):
        assert list(automata.entries(states)) == sorted(shard.items())
        assert len(states) <= sum(map(len, shard)) + 1
    total = sum(map(Counter, shards), Counter())
    whole = automata.union(held, least=20)
    assert dict(automata.entries(whole)) == {k: n for k, n in total.items() if n >= 20}
    count = automata.finder(automata.union(held))
    assert all(count(k) == n for k, n in total.items()) and count(("z",)) == count(()) == 0
    columns = automata.to_columns([whole, automata.built([])])
    names = ["ends", "n_arcs", "word", "next", "weight"]
    assert automata.from_columns({n: c[0].as_py() for n, c in zip(names, columns)}) == whole
    assert list(automata.entries(automata.built([]))) == []


def test_equal_endings_share_states():
    entries = [((a, b, "end"), 7) for a in "pq" for b in "xyz"]
    assert len(automata.built(entries)) == 4
