"""Near-duplicate groups equal those of a comparison of all pairs."""

import random
import re

from encore.llm.components import connected_components
from encore.llm import near_duplicates as near_duplicates_module
from encore.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.conftest import words


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k: k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def expected_groups(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {}
    for g, (i, _) in zip(group, rows):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    return sorted(((i, len(s), smallest.get(g, i)) for g, s, (i, _) in zip(group, sets, rows)), key=str)


def test_groups_of_odd_and_similar_texts(make_docs, odd_texts):
    rng = random.Random(5)
    base = words(9, 80)
    rows = list(odd_texts)
    for k in range(150):  # a group of near copies too large for one branch
        copy = list(base)
        copy[rng.randrange(80)] = f"new{k}"
        rows.append((100 + k, " ".join(copy)))
    found = near_duplicates(make_docs(rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected_groups(rows)
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found)


def test_divided_groups_lose_no_link(make_docs, monkeypatch):
    """Texts that each resemble only their neighbours, in groups far larger than a part."""
    monkeypatch.setattr(near_duplicates_module, "SMALL_NODE", 2)
    monkeypatch.setattr(near_duplicates_module, "GROUP_PART", 4)
    rows = []
    for seed in (21, 22):
        long = words(seed, 500)
        rows += [(seed * 100 + k, " ".join(long[8 * k: 8 * k + 70])) for k in range(50)]
    found = near_duplicates(make_docs(rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected_groups(rows)
    assert {r.component_id for r in found} == {2100, 2200}


def test_one_document_of_each_group_stays(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted([1, 4, 5, 6, 7, 9, None, 10, 11, 12, 12], key=str)


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).collect() == []


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 95), (95, 95), (7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{k: 1 for k in range(1, 41)}, 90: 90, 95: 90, 100: 90}
