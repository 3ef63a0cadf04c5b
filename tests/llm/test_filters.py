"""Benchmark passages, toxic texts and URLs."""

import random
import re

import numpy as np
import pytest

from encore.llm import toxicity
from encore.llm.decontamination import contamination, without_shared_passages
from encore.llm.url_filter import judged, split_label
from tests.llm.conftest import words


def test_shared_passages_match_a_search_for_every_window(spark, make_docs, odd_texts):
    item, passage = words(20, 30), words(21, 14)
    items = [(1, " ".join(item)), (2, "Short one, here"), (3, None), (4, ""), (5, " ".join(item)), (None, " ".join(passage)),
             (7, " ".join(["again"] * 25))]
    docs = [*odd_texts, (20, "x " + " ".join(item[3:13]) + " y"), (21, " ".join(item[3:12])), (22, "so SHORT one here it is"),
            (23, " ".join(item[:15] + ["cut"] + item[10:])), (24, ",".join(passage)), (25, "again " * 12), (26, "again " * 9)]

    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for i, text in items:
        w = cut(text)
        for k in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[k: k + 10]), set()).add(i)
    expected = []
    for i, text in docs:
        w, hit, found = cut(text), set(), set()
        for k in range(len(w)):
            for size in range(1, 11):
                if k + size <= len(w) and (at := windows.get(tuple(w[k: k + size]))):
                    hit |= set(range(k, k + size))
                    found |= at
        expected.append((i, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    items = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(make_docs(docs), items).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == sorted(expected, key=str)
    clean = without_shared_passages(make_docs(docs), items)
    assert clean.count() == sum(not e[2] for e in expected)
    assert contamination(make_docs([]), items).collect() == []
    assert contamination(make_docs(docs), items.limit(0)).where("n_hit > 0").collect() == []


def test_items_of_five_words_and_longer_ones_are_found_at_one_place(spark, make_docs):
    item = words(22, 30)
    items = [(100, " ".join(item)), *((k, " ".join(item[k: k + 5])) for k in range(26))]
    found = contamination(make_docs([(1, " ".join(item)), (2, " ".join(item[3:13]))]),
                          spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"]) for r in found] == [(30, sorted(str(i) for i, _ in items)),
                                                      (10, sorted(map(str, [100, *range(3, 9)])))]


def test_grammar_learns_insults_and_scores_held_out_texts(spark, make_docs):
    rng, common = random.Random(6), words(30, 120)
    texts = [(k, " ".join(rng.choices(common, k=30) + (["you", "blorp"] if k % 3 == 0 else []) + rng.choices(common, k=5)))
             for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(160)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    grammar = toxicity.learn(make_docs(texts + [(None, "x"), (300, None)]), labels)
    scores = grammar.scores(np.array([grammar.weight(t) for _, t in texts[160:]]))
    assert ((scores >= 0.5) == [k % 3 == 0 for k, _ in texts[160:]]).all()
    scored = make_docs([(1, None), (2, "")]).select(toxicity.toxicity("text", grammar).alias("p")).collect()
    assert all(0 <= r.p < 0.5 for r in scored)


def test_clauses_are_weighed_whole():
    """A target makes a clause worse, a negation or a report better; threats need an intention, harm and someone."""
    grammar = toxicity.Grammar({"blorp": 6.0, "harm": 1.0})

    def scores(*texts):
        return grammar.scores(np.array([grammar.weight(t) for t in texts])).tolist()

    none, negated, reported, alone, addressed, threat = scores(
        "They read the path.", "You are not a blorp", "he said you are a blorp", "a blorp", "you are a blorp", "I will kill you")
    assert none < 0.05 < negated < reported < alone < addressed and alone < threat
    assert scores("", None, "I will not hurt you", "I will beat the eggs", "you hurt", "will. hurt you", "blorpy") == [none] * 7
    assert scores("you there. a blorp") == [alone] and scores("he wrote this. a blorp") == [alone]
    assert scores("Ich werde dich töten", "Te voy a matar", "je vais te frapper, toi") == [threat] * 3
    assert toxicity.Grammar({"kill": 5.0}).weight("I will kill you") > grammar.weight("I will kill you")


def test_an_insult_does_not_condemn_words_that_begin_like_it(spark, make_docs):
    """A stem is learned only from many insulting forms."""
    rng, common = random.Random(8), words(31, 120)
    forms = ["zork" + e for e in words(32, 30)]
    texts = [(k, " ".join(rng.choices(common, k=30) + ([*rng.choices(forms, k=2), "patrotic"] if k % 3 == 0 else []))) for k in range(300)]
    grammar = toxicity.learn(make_docs(texts), spark.createDataFrame([(k, int(k % 3 == 0)) for k, _ in texts], "doc_id long, toxic int"))
    assert grammar.weight("patrotic") > 0 and grammar.weight("zorkunseen") > 0
    assert grammar.weight("the patrol patted a zor") == 0


def test_learning_without_labels(spark, make_docs):
    grammar = toxicity.learn(make_docs([]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert grammar.lexicon == {}


def test_urls(spark):
    urls = ["https://A.Example.ORG/es/1?x", "http://example.org/en/1", "http://example.org", "no scheme", None, "", "http://x.com/de/",
            "http://notcom/de/", "x://casino-win.net?q=://", "http://" + "a" * 5000 + ".net/en/", "http://readnews.net/fr/1"]
    pages = spark.createDataFrame([(k, u, "<p>read news win the") for k, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: r for r in judged(pages).collect()}
    assert [(found[k].host[:20], found[k].path, found[k].rule) for k in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/1", "example.org/en/1"), ("example.org", "", None),
        ("", "", None), ("", "", None), ("", "", None), ("x.com", "/de/", "com/de/"), ("notcom", "/de/", None),
        ("casino-win.net", "", None), ("a" * 20, "/en/", None), ("readnews.net", "/fr/1", None)]
    assert found[8].verdict == "block"
    assert judged(pages.limit(0)).collect() == []


def test_pages_outweigh_the_examples_of_unwanted_sites(spark):
    urls = ["http://poker.net/", *(f"http://poker.com/fr/{k}" for k in range(60)), *(f"http://other.com/de/{k}" for k in range(60))]

    def verdict(urls):
        pages = [(k, u, "<a " + "x" * 2000 + ">win</a>") for k, u in enumerate(urls)]
        return judged(spark.createDataFrame(pages, "page_id long, url string, html string")).where("page_id = 0").first().verdict

    assert verdict(urls) == "allow" and verdict(urls[:1]) == "block"


@pytest.mark.parametrize("label, expected", [("readnews", ["read", "news"]), ("xqreadzz", ["xq", "read", "zz"]), ("q", ["q"])])
def test_split_label(label, expected):
    parts = {(label.find(w), label.find(w) + len(w)): 50 for w in ("read", "news", "re", "ad") if w in label}
    assert split_label(label, parts, 1000.0) == expected
