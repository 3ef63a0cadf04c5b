"""Byte-pair encoding and language-model scores."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from encore.llm import bpe
from encore.llm.language_model import scored
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as f:
        return f.read()


def test_ids_equal_the_library_s(ranks):
    known = bpe.parse_ranks(ranks)
    encoder = bpe.Encoder(known)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=known, special_tokens={})
    rng = random.Random(3)
    alphabets = ["ab", "theaion ", "\n \t", "éñ漢🎉", "0189!?'s", "aaaa"]
    for text in ["", "a" * 3000, "ab" * 2000 + "c"] + ["".join(rng.choice(rng.choice(alphabets)) for _ in range(60)) for _ in range(1500)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_long_pre_tokens_are_encoded_but_not_remembered(ranks):
    encoder = bpe.Encoder(bpe.parse_ranks(ranks))
    texts = ["".join(random.Random(k).choices("abcxyz", k=30_000)) for k in range(5)] + ["short words"]
    assert [encoder.decode(encoder.encode(t)).decode() for t in texts] == texts
    assert set(encoder) == {"short", " words"}


def test_texts_decode_to_themselves(make_docs, odd_texts, ranks):
    found = bpe.encode_texts(make_docs(odd_texts), ranks).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in found) == sorted((str(i), (t or "").encode()) for i, t in odd_texts)
    assert all(len(r["ids"]) == 4 * r.n_tokens for r in found)
    assert bpe.encode_texts(make_docs([]), ranks).collect() == []


def test_scores(spark, odd_texts):
    rng, vocabulary = random.Random(1), words(4, 40)
    rows = [(i, t, i == 7) for i, t in odd_texts]
    for k in range(200):  # each word is mostly followed by the same one
        at, text = rng.randrange(40), []
        for _ in range(30):
            text.append(vocabulary[at])
            at = (at + 1) % 40 if rng.random() < 0.8 else rng.randrange(40)
        rows.append((100 + k, " ".join(text), k % 10 == 0))
    found = scored(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    cut = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for _, t, _ in rows]
    counts = Counter(w for c, (_, _, held) in zip(cut, rows) if not held for w in c)
    total = sum(counts.values())
    mass = total + 0.1 * (len(counts) + 1)
    expected = sorted(((str(i), held, len(c), sum(w in counts for w in c), total, round(sum(math.log10((counts[w] + 0.1) / mass) for w in c), 4))
                       for c, (i, _, held) in zip(cut, rows)))
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    held = [r for r in found if r.held_out and r.doc_id >= 100]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


def test_scores_without_training_texts(spark):
    schema = "doc_id long, text string, held_out boolean"
    assert scored(spark.createDataFrame([], schema)).collect() == []
    only = scored(spark.createDataFrame([(1, "a b", True)], schema)).first()
    assert (only.n_tokens, only.n_known, only.train_tokens) == (3, 0, 0) and math.isclose(only.score, only.base_score)
