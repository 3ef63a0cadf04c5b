"""Hard negatives agree with a comparison of every anchor with every row."""

import random

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import hard_negatives as mining

SCHEMA = "id long, label long, v array<long>, cell long, score long, shelf string"


def compared(rows, anchors):
    first = {}
    for i, label, v in rows:
        if None not in (i, label, v) and None not in v:
            first[i] = min(first.get(i, (label, v)), (label, v))
    out = []
    for i in anchors & set(first):
        label, v = first[i]
        others = sorted((-sum(map(int.__mul__, v, w)), j, m) for j, (m, w) in first.items() if j != i and len(w) == len(v) > 0)
        for ps, p, m in [o for o in others if o[2] == label][:5]:
            fit = [(j, -s) for s, j, m in others if m != label and 80 * -ps <= 100 * -s <= 100 * -ps][:5]
            out += [(i, p, rank + 1, j, -ps, s) for rank, (j, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("spread, scale", [(4, 1), (40, 1), (4, 10**7)])
def test_negatives_match_a_full_comparison(spark, monkeypatch, spread, scale):
    monkeypatch.setattr(mining, "CELL", 4)  # many cells, shelves and tasks
    monkeypatch.setattr(mining, "SHELF", 24)
    monkeypatch.setattr(mining, "ANCHORS", 5)
    rng = random.Random(spread)
    centres = [[rng.gauss(0, 40) for _ in range(6)] for _ in range(8)]
    rows = [(k, rng.randrange(3), [round(x + rng.gauss(0, spread)) * scale for x in centres[k % 8]]) for k in range(300)]
    rows += [(1000 + k, k % 3, rows[0][2]) for k in range(60)]  # a cell larger than a shelf, with ties
    rows += [rows[0], (4, 0, [0] * 6), (2000, 1, None), (2001, None, [1] * 6), (2002, 1, [1, None, 1, 1, 1, 1]), (None, 1, [1] * 6),
             (2003, 1, []), (2004, 1, [2, 3]), (2005, 2, [2, 3]), (2006, 1, [2, 3]), (2007, 1, [5]), (2008, 9, [0] * 6)]
    anchors = {0, 1, 2, 3, 4, 17, 40, 150, 1000, 1030, 2000, 2003, 2004, 2007, 2008, 9999}
    table = spark.createDataFrame([(i, label, v, 1, 2, "x") for i, label, v in rows], SCHEMA)
    found = mining.hard_negatives(table, spark.createDataFrame([(a,) for a in anchors] + [(0,), (None,)], "id long"))
    assert sorted(map(tuple, found.collect())) == compared(rows, anchors)


def test_no_rows_have_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, empty).collect() == []


def test_the_search_stops_before_distant_cells():
    rng = np.random.default_rng(1)
    near, far = rng.normal(0, 5, (2000, 8)) + 100, rng.normal(0, 5, (20_000, 8)) - 100
    vectors = np.concatenate([near, far]).astype(np.int64)
    books = tuple(mining.codebook(half, 8) for half in (vectors[:, :4], vectors[:, 4:]))
    rows = pa.table({"id": np.arange(len(vectors)), "label": np.zeros(len(vectors), np.int64), "v": vectors.tolist()})
    shelf = mining._Shelf(pa.Table.from_batches(mining._with_cells(iter(rows.to_batches()), books)), books)
    scored = []
    scores = shelf.scores
    shelf.scores = lambda anchor, a, b: scored.append(b - a) or scores(anchor, a, b)
    best = shelf.best(0, vectors[0].astype(float), 0, True, [(0, 1 << 62)], 5)
    order = np.argsort(-(vectors @ vectors[0]), kind="stable")
    assert [b[2] for b in best] == order[order != 0][:5].tolist()
    assert sum(scored) <= len(near)
