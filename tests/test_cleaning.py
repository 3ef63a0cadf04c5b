"""Typing, rejection and deduplication of raw plays."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from encore.operators import cleaning
from encore.schemas import CLEAN_PLAY_COLUMNS
from tests.helpers import canonical_rows, play, raw_df, ts


def test_two_spellings_are_one_play(spark):
    raw = raw_df(spark, [
        play(1, "2025-09-01T10:00:00Z", collection_timestamp="2025-09-07T06:00:00"),
        play(1, "2025-09-01T10:00:00.000Z", collection_timestamp="2025-09-14T06:00:00"),
    ])
    out = cleaning.clean_plays(raw).collect()
    assert len(out) == 1
    assert out[0]["collection_timestamp"] == ts("2025-09-07 06:00:00").replace(tzinfo=None)


def test_earliest_collected_copy_wins(spark):
    raw = raw_df(spark, [
        play(1, "2025-09-01T10:00:00.123Z", popularity=70, collection_timestamp="2025-09-14T06:00:00"),
        play(1, "2025-09-01T10:00:00.123Z", popularity=40, collection_timestamp="2025-09-07T06:00:00.5"),
        play(1, "2025-09-01T10:00:00.123Z", popularity=90, collection_timestamp="2025-09-21T06:00:00"),
    ])
    assert [r["popularity"] for r in cleaning.clean_plays(raw).collect()] == [40]


def test_ties_break_on_columns_nulls_first(spark):
    raw = raw_df(spark, [
        play(1, "2025-09-01T10:00:00Z", popularity=70),
        play(1, "2025-09-01T10:00:00Z", popularity=None),
        play(1, "2025-09-01T10:00:00Z", popularity=10),
    ])
    assert [r["popularity"] for r in cleaning.clean_plays(raw).collect()] == [None]


def test_listeners_and_instants_are_separate_plays(spark):
    raw = raw_df(spark, [
        play(1, "2025-09-01T10:00:00Z"), play(2, "2025-09-01T10:00:00Z"), play(1, "2025-09-01T11:00:00Z"),
    ])
    assert cleaning.clean_plays(raw).count() == 3
    assert cleaning.dedup_by_text(raw).count() == 2


def test_rejects_null_and_invalid_played_at(spark):
    raw = raw_df(spark, [
        play(1, None), play(1, None), play(1, ""), play(1, "yesterday"), play(1, "2025-13-45T99:00:00Z"),
        play(1, "1970-01-01T00:00:00Z"),
    ])
    reasons = sorted(r["reason"] for r in cleaning.quarantine_plays(raw).collect())
    assert reasons == ["played_at_invalid"] * 3 + ["played_at_null"] * 2
    assert cleaning.type_plays(raw).count() == 1
    assert cleaning.dedup_plays(raw.select("listener_id", "played_at"), keep="any").count() == 6 - 1
    audit = cleaning.dedup_audit(raw).first().asDict()
    assert audit == {"rows_in": 6, "rows_rejected": 5, "rows_out": 1, "rows_removed": 0}


def test_release_dates_are_padded_or_nulled(spark):
    raw = raw_df(spark, [
        play(1, f"2025-09-01T10:00:0{i}Z", release_date=d)
        for i, d in enumerate(["1999", "1999-06", "0000", "1999-13-01", "1999-06-15", "", "2023-02-30"])
    ])
    got = [r["release_date"] for r in cleaning.type_plays(raw).orderBy("played_at").collect()]
    assert got == [datetime.date(1999, 1, 1), datetime.date(1999, 6, 1), None, None,
                   datetime.date(1999, 6, 15), None, None]


def test_date_and_hour_are_recomputed_in_utc(spark):
    raw = raw_df(spark, [play(1, "2025-08-31T23:59:59.999Z", played_date="junk", played_hour="xx",
                              collection_timestamp="2025-09-07T06:00:00")])
    row = cleaning.type_plays(raw).first()
    assert row["played_date"] == datetime.date(2025, 8, 31) and row["played_hour"] == 23


def test_dedup_is_idempotent_and_ignores_order_and_partitioning(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        minute = rng.randrange(40)
        spelling = "Z" if rng.random() < 0.5 else ".000Z"
        rows.append(play(rng.randrange(4), f"2025-09-01T10:{minute:02d}:00{spelling}",
                         track_id=rng.choice(["a", "b", None]), popularity=rng.choice([None, 1, 2, 3]),
                         collection_timestamp=f"2025-09-{rng.randrange(7, 28):02d}T06:00:00"))
    raw = raw_df(spark, rows)
    once = canonical_rows(cleaning.clean_plays(raw).collect())
    shuffled = raw_df(spark, rng.sample(rows, len(rows))).repartition(7)
    assert canonical_rows(cleaning.clean_plays(shuffled).collect()) == once
    clean = cleaning.clean_plays(raw)
    twice = cleaning.dedup_plays(clean).select(*CLEAN_PLAY_COLUMNS)
    assert canonical_rows(twice.collect()) == once


def test_merge_keeps_stored_rows_and_is_idempotent(spark):
    raw = raw_df(spark, [
        play(1, "2025-09-01T10:00:00Z", popularity=1, collection_timestamp="2025-09-07T06:00:00"),
        play(1, "2025-09-02T10:00:00Z", popularity=2, collection_timestamp="2025-09-07T06:00:00"),
    ])
    history = cleaning.clean_plays(raw_df(spark, [
        play(1, "2025-09-01T10:00:00.000Z", popularity=99, collection_timestamp="2025-09-14T06:00:00"),
    ]))
    merged = cleaning.merge_plays(history, cleaning.clean_plays(raw))
    got = {r["popularity"] for r in merged.collect()}
    assert got == {99, 2}
    again = cleaning.merge_plays(merged, cleaning.clean_plays(raw))
    assert canonical_rows(again.collect()) == canonical_rows(merged.collect())


def test_good_plus_rejected_equals_input(spark):
    raw = raw_df(spark, [play(1, None), play(1, "bad"), play(1, "2025-09-01T10:00:00Z")])
    assert cleaning.type_plays(raw).count() + cleaning.quarantine_plays(raw).count() == raw.count()
    assert raw.where(F.col("played_at").isNull()).count() == 1


def test_dedup_matches_brute_force_on_random_rows(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(600):
        rows.append((
            rng.choice([1, 2, 3, None]),
            rng.choice(["a", "b", "c", "d", None]),
            rng.choice([100, 200, 300, None]),
            rng.choice(["x", "y", "", None]),
            rng.choice([0, 5, 50, None]),
        ))
    rows += rows[:40]
    schema = "listener_id bigint, played_at string, collection_timestamp bigint, name string, popularity int"
    df = spark.createDataFrame(rows, schema).repartition(5)

    def nulls_first(row):
        return tuple((0,) if v is None else (1, v) for v in (row[2], row[3], row[4]))

    expected = {}
    for row in rows:
        key = row[:2]
        if key not in expected or nulls_first(row) < nulls_first(expected[key]):
            expected[key] = row
    got = [tuple(r) for r in cleaning.dedup_plays(df).collect()]
    assert len(got) == len(expected)
    assert {r[:2]: r for r in got} == expected
