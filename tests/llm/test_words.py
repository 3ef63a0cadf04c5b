"""Words are cut and hashed as regular expressions would cut them."""

import re

import numpy as np
import pyarrow as pa
import pytest

from encore.llm.words import ALPHANUMERIC, SPACED, runs, slices, word_hashes


@pytest.mark.parametrize("kind, pattern", [(SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_match_the_pattern(kind, pattern, odd_texts):
    texts, hash_of = [t for _, t in odd_texts] + ["Ab", "aB cd", "cd\x0bab"], {}
    for first, end, data, offsets in slices(pa.array(texts, pa.string())):
        hashes, at = word_hashes(data, offsets, kind)
        for k in range(first, end):
            expected = re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), texts[k] or ""))
            found = hashes[at[k - first]: at[k - first + 1]].tolist()
            assert len(found) == len(expected)
            assert all(hash_of.setdefault(w, h) == h for w, h in zip(expected, found))
    assert len(set(hash_of.values())) == len(hash_of)


def test_runs_depend_on_order_and_length():
    a = np.arange(1, 6, dtype=np.uint64)
    assert len({*runs(a, 2).tolist(), *runs(a[::-1], 2).tolist(), *runs(a, 1).tolist()}) == 13
    assert not len(runs(a, 6))
