"""Linked vectors and quoted replies. All messages here are made up for the tests."""

import math
import random
import re

from encore.llm import metric_join
from encore.llm.metric_join import linked_vectors
from encore.llm.quoted_replies import passages, reply_ordered


def test_vectors_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "BLOCK", 32)  # many cells and blocks
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(k, [x + rng.gauss(0, 0.25) for x in centres[k % 12]]) for k in range(200)]
    rows += [(500, rows[0][1]), (500, rows[0][1]), (501, None), (502, []), (503, [0.0] * 8), (504, [1.0, None]), (505, [float("nan")] * 8),
             (506, [1.0, 2.0]), (507, [2.0, 4.0]), (None, [x * 3 for x in rows[5][1]]), (508, [float("inf")] * 8)]

    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        norm = math.sqrt(sum(x * x for x in v))
        return [x / norm for x in v]

    units = [unit(v) for _, v in rows]
    near = [[b for b, y in enumerate(units) if a != b and x and y and len(x) == len(y) and sum(map(float.__mul__, x, y)) >= 0.9]
            for a, x in enumerate(units)]
    label = list(range(len(rows)))
    while (new := [min([label[a], *(label[b] for b in near[a])]) for a in range(len(rows))]) != label:
        label = new
    smallest = {}
    for g, (i, _) in zip(label, rows):
        smallest[g] = min((x for x in (i, smallest.get(g)) if x is not None), default=None)
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=str) == sorted(
        ((i, len(n), smallest[g]) for (i, _), n, g in zip(rows, near, label)), key=str)
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_passages():
    assert passages("Hi\n> a\n> b\n>\n> c\n>> d\n> > e\n\nbye\nnow") == [(0, "Hi"), (1, "a\nb"), (1, "c"), (2, "d\ne"), (0, "bye\nnow")]
    assert passages(None) == passages(" \n") == []


def test_replies_follow_what_they_quote(spark):
    messages = [("l", 1, 10, "ann", "Shall we meet?"), ("l", 2, 11, "bob", "> shall WE meet\n\nYes, at noon."),
                ("l", 3, 12, "ann", "> > Shall we meet?\n> Yes, at noon.\nFine."), ("l", 4, 13, "cy", "> Shall we meet?\nNot me."),
                ("l", 5, 14, "cy", "> nobody said this\nHm."), ("m", 6, 15, "dee", "> Fine.\nAnother list."), ("l", 7, 16, "eve", None),
                (None, 8, 17, "eve", "> Fine."), ("l", 9, 18, "bob", "> Fine.\n> \n> Shall we meet?\nok")]
    schema = "scope string, sent long, message_id long, role string, text string"
    found = {r.message_id: r for r in reply_ordered(spark.createDataFrame(messages, schema)).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in found.items()} == {
        10: (10, 0, None), 11: (10, 1, 10), 12: (10, 2, 11), 13: (10, 1, 10), 14: (14, 0, None), 15: (15, 0, None), 16: (16, 0, None),
        17: (17, 0, None), 18: (10, 3, 12)}
    assert found[12].text == "Fine." and found[16].text == ""
    assert reply_ordered(spark.createDataFrame([], schema)).collect() == []


def test_a_long_chain_of_replies(spark):
    messages = [("l", k, k, "ann", f"> word {k - 1}\nword {k}") for k in range(1, 70)]
    found = reply_ordered(spark.createDataFrame(messages, "scope string, sent long, message_id long, role string, text string")).collect()
    assert [(r.message_id, r.conversation_id, r.depth) for r in found] == [(k, 1, k - 1) for k in range(1, 70)]


MESSAGES = "scope string, sent long, message_id long, role string, text string"


def parents(spark, messages):
    return {r.message_id: r.parent_id for r in reply_ordered(spark.createDataFrame(messages, MESSAGES)).collect()}


def test_deeper_quotes_keep_a_message_in_its_conversation(spark):
    assert parents(spark, [("l", 1, 1, "ann", "Shall we meet?"), ("l", 2, 2, "bob", "> Shall we meet?\n"), ("l", 3, 3, "bob", None),
                           ("l", 4, 4, "cy", "> > Shall we meet?\nAt noon."), ("l", 5, 5, "ann", "> > > Shall we meet?\n> At noon.\nFine.")]) == {
        1: None, 2: 1, 3: None, 4: 1, 5: 4}


def test_short_answers_belong_to_the_latest_that_fits(spark):
    rows = [("l", 1, 1, "ann", "Lunch?"), ("l", 2, 2, "bob", "> Lunch?\nYes."), ("l", 3, 3, "cy", "A walk?"), ("l", 4, 4, "dee", "> A walk?\nYes."),
            ("l", 5, 5, "cy", "> Yes.\nGood."), ("l", 6, 6, "ann", "> > Lunch?\n> Yes.\nAt one."), ("l", 7, 7, "eve", "Tea is ready.\n\nThanks."),
            ("l", 8, 8, "cy", "Thanks."), ("l", 9, 9, "bob", "> Tea is ready.\n>\n> Thanks.\nComing.")]
    assert parents(spark, rows) == {1: None, 2: 1, 3: None, 4: 3, 5: 4, 6: 2, 7: None, 8: None, 9: 7}


def test_a_passage_that_very_many_say(spark):
    rows = [("l", k, k, "ann", "> Yes.\nYes." if k % 2 else "Yes.") for k in range(600)]
    assert parents(spark, rows) == {k: k - 1 if k % 2 else None for k in range(600)}


def test_a_repeated_id_and_a_post_to_two_lists(spark):
    again = [("l", 1, 1, "ann", "Shall we?"), ("l", 2, 2, "bob", "> Shall we?\nGladly."), ("l", 3, 1, "ann", "> Gladly.\nGood.")]
    found = reply_ordered(spark.createDataFrame(again, MESSAGES)).collect()
    assert {(r.sent, r.message_id): (r.conversation_id, r.depth, r.parent_id) for r in found} == {
        (1, 1): (1, 0, None), (2, 2): (1, 1, 1), (3, 1): (1, 2, 2)}
    posted = [(s, t, i, "ann", text) for s, first in (("a", 10), ("b", 20), ("c", 30))
              for t, i, text in ((1, first, f"{'Hello' if s != 'c' else 'Bye'} all."), (2, 5, "> Hello all.\nWelcome."))]
    found = reply_ordered(spark.createDataFrame(posted, MESSAGES)).where("message_id = 5").collect()
    assert {r.scope: (r.conversation_id, r.parent_id) for r in found} == {"a": (10, 10), "b": (20, 20), "c": (5, None)}


def test_random_threads_match_a_search_through_all_earlier_messages(spark):
    rng = random.Random(4)
    said = ["Yes.", "No.", "Why?", "At noon.", "By the lake.", "Thanks."]
    rows = []
    for k in range(150):
        scope, quoted = rng.choice("ab"), rng.sample(said + ["Never said."], rng.randint(0, 2))
        text = "".join(f"{'> ' * level}{passage}\n" for level, passage in zip((2, 1), quoted)) + rng.choice([*said, ""])
        rows.append((scope, rng.randrange(60), rng.randrange(100), "ann", text))
    rows = list({row[:3]: row for row in rows}.values()) + [("a", None, 7, "ann", "> Yes."), (None, 3, 8, "ann", "> Yes."), rows[0]]

    def keys(text):
        """What a message says or quotes at each level: every passage, and the level together with the next deeper one."""
        levels = {}
        for level, passage in passages(text):
            levels.setdefault(level, []).append(" ".join(re.findall(r"\w+", passage.lower())))
        found = {(level, passage) for level, own in levels.items() for passage in own}
        return found | {(level, (*own, ">", *levels[level + 1])) for level, own in levels.items() if level + 1 in levels}

    def parent(scope, sent, text):
        if scope is None or sent is None:
            return None
        options = []
        for level, key in keys(text):
            sources = {(t, i) for s, t, i, _, other in rows if level and s == scope and t is not None and t < sent and (0, key) in keys(other)}
            times = sum((0, key) in keys(other) for s, t, _, _, other in rows if s == scope and t is not None and t < sent)
            if sources:
                options.append((-level, -times, max(sources)))
        return max(options)[2] if options else None

    def root(scope, sent, i, text):
        depth = 0
        while above := parent(scope, sent, text):
            (sent, i), depth = above, depth + 1
            text = next(r[4] for r in rows if r[:3] == (scope, sent, i))
        return i, depth

    found = reply_ordered(spark.createDataFrame(rows, MESSAGES)).collect()
    expected = [(s, t, i, *root(s, t, i, text), (parent(s, t, text) or (None, None))[1]) for s, t, i, _, text in rows]
    assert sorted(((r.scope, r.sent, r.message_id, r.conversation_id, r.depth, r.parent_id) for r in found), key=str) == sorted(expected, key=str)
