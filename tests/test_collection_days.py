"""Cleaning by collection day on small hand-built rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from encore.operators import dimensions, ingest, similarity
from encore.plans import collection_days
from encore.plans.collection_days import clean_new_files, retract_day
from encore.schemas import CLEAN_PLAY_SCHEMA
from tests.helpers import clean_df, play, raw_df, ts

DAY1, DAY2 = "2025-10-05T06:00:00", "2025-10-12T06:00:00"


def _raw(spark, days=(DAY1, DAY2)):
    rows = [
        play(1, "2025-10-04T10:00:00Z", collection_timestamp=DAY1),
        play(1, "2025-10-04T11:00:00Z", collection_timestamp=DAY1),
        play(1, None, collection_timestamp=DAY1),
        play(1, "2025-10-04T11:00:00.000Z", collection_timestamp=DAY2),
        play(1, "2025-10-11T10:00:00Z", collection_timestamp=DAY2),
        play(1, "not a time", collection_timestamp=DAY2),
    ]
    return raw_df(spark, [r for r in rows if r["collection_timestamp"] in days])


def _files(raw, name="a"):
    return raw.withColumn("source_file", F.lit(name))


def _log(log):
    return [tuple(r) for r in log.orderBy("collection_date").collect()]


EXPECTED = [(date(2025, 10, 5), 3, 1, 2, 0, 2), (date(2025, 10, 12), 3, 1, 1, 1, 3)]


def test_days_cleaned_together_or_one_by_one_give_the_same_log(spark, scratch):
    history = spark.createDataFrame([], CLEAN_PLAY_SCHEMA)
    assert _log(clean_new_files(spark, _files(_raw(spark)), history, f"{scratch}/together")) == EXPECTED
    clean_new_files(spark, _files(_raw(spark, [DAY1])), history, f"{scratch}/single")
    for _ in range(2):  # the second run finds nothing new
        assert _log(clean_new_files(spark, _files(_raw(spark)), history, f"{scratch}/single")) == EXPECTED
    for root in ("together", "single"):
        assert spark.read.parquet(f"{scratch}/{root}/clean").count() == 3
        assert spark.read.parquet(f"{scratch}/{root}/quarantine").count() == 2


@pytest.mark.parametrize("stopped_in", ["clean_plays", "quarantine_plays"])
def test_a_stopped_run_counts_once(spark, scratch, monkeypatch, stopped_in):
    history = spark.createDataFrame([], CLEAN_PLAY_SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(collection_days.cleaning, stopped_in, stop)
        with pytest.raises(RuntimeError):
            clean_new_files(spark, _files(_raw(spark)), history, scratch)
    assert _log(clean_new_files(spark, _files(_raw(spark)), history, scratch)) == EXPECTED
    assert spark.read.parquet(f"{scratch}/clean").count() == 3


def test_a_late_file_of_a_cleaned_day_is_cleaned_once(spark, scratch):
    history = spark.createDataFrame([], CLEAN_PLAY_SCHEMA)
    clean_new_files(spark, _files(_raw(spark)), history, scratch)
    late = raw_df(spark, [play(1, "2025-10-04T12:00:00Z", collection_timestamp=DAY1),
                          play(1, "2025-10-04T10:00:00Z", collection_timestamp=DAY1),
                          play(1, None, collection_timestamp=DAY1)])  # the same rejected row as in the first file
    undated = raw_df(spark, [play(2, "2025-10-04T12:00:00Z", collection_timestamp=None)])
    both = _files(_raw(spark)).unionByName(_files(late, "b")).unionByName(_files(undated, None))
    for _ in range(2):
        log = clean_new_files(spark, both, history, scratch).collect()
        assert sorted((tuple(r) for r in log), key=str) == sorted(
            [*EXPECTED, (None, 1, 0, 1, 0, 4), (date(2025, 10, 5), 3, 1, 1, 1, 5)], key=str)
        assert spark.read.parquet(f"{scratch}/clean").count() == 5
        assert spark.read.parquet(f"{scratch}/quarantine").count() == 3


def test_retracted_day_removes_or_replaces_its_plays(spark, scratch):
    history = clean_df(spark, [{"played_at": "2025-09-01 10:00:00"}])
    for _ in range(2):
        changed = retract_day(spark, _raw(spark), history, scratch, date(2025, 10, 5)).orderBy("played_at").collect()
        assert [(r["action"], r["new_collected"]) for r in changed] == [
            ("removed", None), ("replaced", ts("2025-10-12 06:00:00").replace(tzinfo=None))]
    versions = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/clean")
    assert versions.groupBy("played_at").count().where("count = 2").count() == versions.count() / 2 == 3


def test_one_malformed_item_discards_its_poll(spark):
    # made-up responses: the second item of the first poll has no track
    track = ('{"id":"t","name":"n","duration_ms":1,"popularity":"7","explicit":false,"artists":[{"id":"a","name":"x"}],'
             '"album":{"id":"b","name":"y","release_date":"2020","total_tracks":1}}')
    good = '{"played_at":"2025-10-04T10:00:00Z","track":' + track + "}"
    polls = spark.createDataFrame([
        (1, DAY1, f'{{"items":[{good},{{"played_at":"2025-10-04T10:00:00Z","track":null}}]}}'),
        (2, DAY1, f'{{"items":[{good}]}}'), (3, DAY1, "no json"),
    ], "listener_id long, collection_timestamp string, body string")
    parsed = ingest.parse_responses(polls)
    rows = ingest.flatten_items(ingest.whole_polls(parsed)).collect()
    assert [(r["listener_id"], r["popularity"]) for r in rows] == [(2, 7)]
    assert ingest.flatten_items(parsed).count() == 2


def test_polls_without_a_collection_time_get_one_stamp(spark):
    rows = spark.createDataFrame([(1, None), (2, None), (3, DAY1)], "listener_id long, collection_timestamp string")
    stamped = {r[0]: r[1] for r in ingest.stamp_polls(rows, ts("2025-11-01 06:00:00")).collect()}
    assert stamped == {1: "2025-11-01T06:00:00.000000", 2: "2025-11-01T06:00:00.000000", 3: DAY1}


def test_track_version_returns_as_a_new_version(spark):
    rows = clean_df(spark, [{"played_at": "2025-01-01 00:00:00", "collection_timestamp": f"2025-01-0{d} 06:00:00", "name": n}
                            for d, n in enumerate(["old", None, None, "old"], 1)])
    found = dimensions.track_versions(rows).orderBy("version").collect()
    assert [(r["name"], r["valid_from"].day, r["is_current"]) for r in found] == [
        ("old", 1, False), (None, 2, False), ("old", 4, True)]


@pytest.mark.parametrize("part_fans", [2, 4096])
def test_recommended_artists_were_never_played(spark, part_fans):
    rows = [(x, a, 3, a) for x in range(5) for a in ("a", "b")] + [(9, "a", 3, "a"), (8, "a", 3, "a"), (8, "b", 1, "b")]
    counts = spark.createDataFrame(rows, "listener_id long, artist_id string, n long, artist string")
    found = similarity.recommend_artists(counts, part_fans=part_fans).collect()
    assert [(r["listener_id"], r["rank"], r["artist_id"], r["because_artist_id"]) for r in found] == [(9, 1, "b", "a")]
