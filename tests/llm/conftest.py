"""Small corpora with odd rows. All texts, numbers and credentials here are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, set_id long, part string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text)``, with extra columns whose names operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 7, "x") for i, t in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Nulls, empty and blank texts, repeated rows, near copies, one very long text."""
    base, other = words(1, 60), words(2, 40)
    near = base[:30] + ["changed"] + base[31:]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper()), (4, None), (5, ""), (6, " \n\t"),
            (7, "a b"), (8, "A  b"), (9, " ".join(other)), (9, " ".join(other)), (None, " ".join(other)), (None, None),
            (10, " ".join(words(3, 20_000))), (11, "x" * 100_000), (12, "é ñ 漢字 🎉 " + " ".join(other[:9])), (12, "same id, other text")]
    return rows
