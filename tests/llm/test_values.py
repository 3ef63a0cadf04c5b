"""Secrets and pseudonyms. All credentials and personal data here are made up for the tests."""

import re
import time

from pyspark.sql import functions as F

from encore.llm.pseudonyms import permuted_number, permuted_text, pseudonymize
from encore.llm.secret_ledger import RULES, Rule, update_ledger

TEXTS = [(1, 'é password = "hunter2hunter2" token:abc secret:token:abcdef1'), (2, "AKIA" + "Z9" * 10 + " AKIAshort " + "ab12" * 7), (3, None), (4, ""),
         (5, "AKIA" + "Z9" * 10 + " AKIAshort " + "ab12" * 7), (None, "API-KEY api_key='Aa0+/_.=-x' " + "0" * 24), (6, "ghp_" + "a1B" * 12)]


def spans(text):
    text = text or ""
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return {("assign", *m.span()) for m in re.finditer(assign, text, re.A) if len(m[2]) >= 6} | {
        ("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20} | {
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24} | {
        ("issued", *m.span()) for m in re.finditer("ghp_[A-Za-z0-9]{36}", text)}


def test_ledger_scans_each_content_once_per_rule_version(spark, scratch):
    texts = spark.createDataFrame(TEXTS, "id long, text string")
    found = update_ledger(spark, texts, f"{scratch}/ledger")
    named = texts.select("id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob"))
    joined = named.join(found, "blob").collect()
    assert sorted((str(r.id), r.rule.split("/")[0], r.start, r.end) for r in joined) == sorted(
        (str(i), *s) for i, t in TEXTS for s in spans(t))
    scanned = spark.read.parquet(f"{scratch}/ledger/scanned")
    assert scanned.count() == 5
    more = spark.createDataFrame([*TEXTS, (9, "new " + "f" * 30)], "id long, text string")
    assert update_ledger(spark, more, f"{scratch}/ledger").count() == found.count() + 1
    assert spark.read.parquet(f"{scratch}/ledger/scanned").count() == 6  # only the new content
    newer = (*RULES[:2], Rule("hex", r"[0-9a-f]{30,}", version=2))
    again = update_ledger(spark, more, f"{scratch}/ledger", newer)
    assert [r.end - r.start for r in again.where("rule = 'hex/2'").collect()] == [30]
    assert spark.read.parquet(f"{scratch}/ledger/scanned").where("array_contains(rules, 'assign/1')").count() == 6


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(7 * 11).select(permuted_number(F.col("id"), 7, 11, "k", "t").alias("n")).collect()
    assert sorted(r.n for r in numbers) == list(range(77))
    texts = spark.range(1000).select(permuted_text(F.format_string("%03d", "id"), "k", "t").alias("n")).collect()
    assert len({r.n for r in texts}) == 1000 and all(re.fullmatch(r"\d{3}", r.n) for r in texts)


def test_pseudonyms_keep_form_and_links(spark, make_docs):
    values = ["4111111111111111", "4111-1111-1111-1111", "123-45-6789", "2024-02-29", "31/12/1999", "12/31/1999", "+1 (212) 555-0123",
              "ann.lee7@mail.example.com", "10.20.30.40"]
    kept = ["4111111111111112", "2023-02-29", "999.1.1.1", "000-12-3456", "v1.2", "12345"]
    docs = make_docs([(1, "; ".join(values + kept)), (2, " ".join(values)), (3, None), (4, ""), (4, "plain"), (5, "9" * 50_000)])
    found = [r.text for r in pseudonymize(docs, "key").orderBy("doc_id", "n_chars").collect()]
    first = found[0].split("; ")
    assert first[len(values):] == kept
    assert found[1:] == [" ".join(first[: len(values)]), None, "", "plain", "9" * 50_000]
    for old, new in zip(values, first):
        assert new != old
        if "." not in old:
            assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
    other = pseudonymize(docs, "other key").where("doc_id = 1").first().text
    assert not set(other.split("; ")[: len(values)]) & set(first)
    assert pseudonymize(docs.limit(0), "key").collect() == []


def test_cards_beside_other_numbers(spark, make_docs):
    cards = ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005", "41 11 11 11 11 11 11 11"]
    alone = [r.text for r in pseudonymize(make_docs(list(enumerate(cards))), "key").orderBy("doc_id").collect()]
    assert not set(alone) & set(cards)
    kept = ["{} 12/27", "{} 123", "{} 7 items", "2024 {}", "{} 12th", "{} 1 2 3 4 5 6 7 8"]
    docs = [(k, form.format(card)) for k, (form, card) in enumerate((f, c) for f in kept for c in cards[:3])]
    found = [r.text for r in pseudonymize(make_docs(docs), "key").orderBy("doc_id").collect()]
    assert found == [form.format(card) for form in kept for card in alone[:3]]
    others = ["190.137.223.204", "31/12/1999", "212-555-0123", "123@example.com", "5500 0000 0000 0004"]
    pairs = [(k, text) for k, text in enumerate([*others, *(f"{cards[1]} {o}" for o in others)])]
    found = [r.text for r in pseudonymize(make_docs(pairs), "key").orderBy("doc_id").collect()]
    assert not set(found) & set(others)
    assert found[len(others):] == [f"{alone[1]} {o}" for o in found[: len(others)]]


def test_phone_numbers_of_any_country(spark, make_docs):
    phones = ["+1 (017) 555-7713", "+1 (132) 555-1352", "+49 30 1234567", "+4915112345678", "+44 (0)20 7946 0958", "+33 1 23 45 67 89",
              "(030) 1234567", "(017) 555-7713", "212-555-0123"]
    after = ["", " 190.137.223.204", " 4111 1111 1111 1111", " 31/12/1999", ", 7 times"]
    kept = ["112-555-0123", "212-155-0123", "+12 345", "(12) items"]
    docs = [(k, text) for k, text in enumerate([*(p + a for a in after for p in phones), *kept])]
    found = [r.text for r in pseudonymize(make_docs(docs), "key").orderBy("doc_id").collect()]
    assert found[-len(kept):] == kept
    new = found[: len(phones)]
    for old, changed in zip(phones, new):
        assert changed != old and re.sub(r"\d", "0", changed) == re.sub(r"\d", "0", old)
        assert changed[:3] == old[:3] or not old.startswith("+")
    for k, text in enumerate(after):
        ends = {t.removeprefix(p) for t, p in zip(found[k * len(phones):], new)}
        assert len(ends) == 1 and (ends == {text}) == (text in ("", ", 7 times"))


def test_every_spelling_of_a_value_links(spark, make_docs):
    """Only separators, capitals and a zero that isn't dialled tell the spellings apart; they stay as they were."""
    spellings = [["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"], ["378282246310005", "3782 822463 10005"],
                 ["+1 212 555 0123", "+12125550123", "+1 (212) 555-0123", "212-555-0123", "(212) 555-0123"],
                 ["+49 30 1234567", "+49301234567", "+49 (0)30 1234567", "+49-30-123-4567"],
                 ["ann.lee@x.com", "Ann.Lee@x.com", "ANN.LEE@x.com"], ["a" * 80 + "@x.com", "A" * 80 + "@x.com"],
                 ["2024-02-29", "29.02.2024", "29/02/2024"]]
    rows = [(100 * k + i, text) for k, same in enumerate(spellings) for i, text in enumerate(same)]
    found = {r.doc_id: r.text for r in pseudonymize(make_docs(rows), "key").collect()}
    bare = set()
    for k, same in enumerate(spellings):
        new = [found[100 * k + i] for i in range(len(same))]
        for old, text in zip(same, new):
            assert text != old and re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text.split("@")[0]))) == re.sub(
                r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", old.split("@")[0])))
        if "2024" in same[0]:
            day = new[0].split("-")
            assert new[1:] == [".".join(day[::-1]), "/".join(day[::-1])]
        else:
            value = {re.sub(r"^\+1(?=\d{10}$)", "", re.sub(r"[ ()-]", "", t.replace("(0)", ""))).lower() for t in new}
            assert len(value) == 1, new
            bare |= value
    assert len(bare) == len(spellings) - 1


def test_long_tables_of_numbers_take_time_in_line_with_their_length(spark, make_docs):
    card = "4111 1111 1111 1111"
    numbers = " ".join(str(1000 + k % 9000) for k in range(40_000))
    alone = pseudonymize(make_docs([(1, card)]), "key").first().text
    start = time.monotonic()
    found = pseudonymize(make_docs([(1, f"{card} x {numbers} x {card}")]), "key").first().text
    assert time.monotonic() - start < 60
    assert found.startswith(f"{alone} x ") and found.endswith(f" x {alone}") and len(found) == len(numbers) + 44
