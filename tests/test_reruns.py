"""Jobs that keep tables: reruns and runs after a stopped one leave what a single run leaves.

The responses and plays below are made up for the tests.
"""

from __future__ import annotations

import json
import os

from encore.plans.cleaning import merge_into_table
from encore.plans.ingest import ingest_responses
from encore.schemas import RESPONSE_SCHEMA
from tests.helpers import clean_df


def _responses(spark):
    def item(minute, **changed):
        track = {"id": "t", "name": "n", "duration_ms": 1000, "popularity": 5, "explicit": False,
                 "artists": [{"id": "a", "name": "b"}], "album": {"id": "c", "name": "d", "release_date": "2020", "total_tracks": 1}}
        return {"track": {**track, **changed}, "played_at": f"2025-12-21T05:{minute:02d}:00Z", "context": None}

    bodies = [{"items": [item(1), item(2), item(3, artists=[])]}, {"items": [item(4, artists=[])]}, {"items": []}]
    return spark.createDataFrame([(k, "2025-12-21T06:00:00", json.dumps(b)) for k, b in enumerate(bodies)], RESPONSE_SCHEMA)


def test_merge_after_a_stopped_creation(spark, scratch):
    history = clean_df(spark, [{"played_at": "2025-07-01 10:00:00"}, {"played_at": "2025-08-01 10:00:00"}])
    fresh = clean_df(spark, [{"played_at": "2025-09-01 10:00:00"}])
    path = f"{scratch}/clean"
    merge_into_table(spark, fresh.limit(0), path, history.limit(1))
    os.rename(f"{path}/_SUCCESS", f"{scratch}/moved")  # as if the creation had stopped midway
    assert merge_into_table(spark, fresh, path, history).count() == 3
    assert merge_into_table(spark, fresh, path, history).count() == 3


def test_merges_with_a_null_listener_add_nothing_twice(spark, scratch):
    """A landed line may lack its listener; such plays are kept once, like all others."""
    plays = clean_df(spark, [{"listener_id": None, "played_at": "2025-12-02 10:00:00"}, {"listener_id": 1, "played_at": "2025-12-02 10:00:00"}])
    assert [merge_into_table(spark, plays, f"{scratch}/clean").count() for _ in range(3)] == [2, 2, 2]


def test_kept_polls_are_written_as_snapshots_too(spark, scratch):
    ingest_responses(spark, _responses(spark), scratch, on_error="drop_response", snapshots=f"{scratch}/snapshots")
    assert not [n for n in os.listdir(f"{scratch}/snapshots") if n.startswith("batch_id")]  # the polls with items have a malformed one each
    ingest_responses(spark, _responses(spark), scratch, snapshots=f"{scratch}/snapshots")
    found = spark.read.text(f"{scratch}/snapshots", wholetext=True).collect()
    assert [(r["listener_id"], len(json.loads(r["value"]))) for r in found] == [(0, 2)]
