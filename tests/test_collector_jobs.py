"""Jobs for the collector's fields, schema crawling, the raw-zone stream and
the weekly run's counts, checked by round trips and brute force.

The plays and responses built here are made up for the tests.
"""

from __future__ import annotations

import json
import os

from encore.plans import catalog, ingest
from encore.schemas import RAW_PLAY_COLUMNS, RESPONSE_SCHEMA
from tests.helpers import play, raw_df


def _odd_plays():
    return [
        play(1, "2025-12-01T10:00:00.000Z", name='Say "hi"\nagain', artist="Sigur Rós ☀"),
        play(1, "2025-12-01T10:00:00.000Z", collection_timestamp="2025-12-14T06:00:00.5"),
        play(2, None, track_id=None),
        play(3, "yesterday", popularity=None, explicit=None, release_date="1999"),
    ]


def _folder_with_raw(spark, scratch, plays):
    folder = os.path.join(scratch, "tables")
    raw_df(spark, plays).write.parquet(os.path.join(folder, "raw_plays.parquet"))
    return folder


def _canonical_json(values: dict) -> str:
    return json.dumps(values, sort_keys=True, ensure_ascii=False)


def test_json_line_round_trips_every_raw_row(spark, scratch):
    folder = _folder_with_raw(spark, scratch, _odd_plays())
    lines = ingest.to_json_line(spark, folder).collect()
    rows = spark.read.parquet(os.path.join(folder, "raw_plays.parquet")).collect()
    assert sorted(_canonical_json(json.loads(r["line"])) for r in lines) == sorted(
        _canonical_json({c: r[c] for c in RAW_PLAY_COLUMNS}) for r in rows
    )
    assert all(list(json.loads(r["line"])) == RAW_PLAY_COLUMNS for r in lines)
    assert any("Sigur Rós ☀" in r["line"] for r in lines)


def test_text_fields_match_slicing_in_python(spark, scratch):
    folder = _folder_with_raw(spark, scratch, _odd_plays())
    dates = {(r["listener_id"], r["played_at"], r["played_date"]) for r in ingest.played_date(spark, folder).collect()}
    hours = {(r["listener_id"], r["played_at"], r["played_hour"]) for r in ingest.played_hour(spark, folder).collect()}
    plays = _odd_plays()
    assert dates == {(p["listener_id"], p["played_at"], p["played_at"] and p["played_at"][:10]) for p in plays}
    assert hours == {(p["listener_id"], p["played_at"], p["played_at"] and p["played_at"][11:13]) for p in plays}


def test_collection_folders_are_zero_padded(spark, scratch):
    folder = _folder_with_raw(spark, scratch, [play(1, "2025-03-01T10:00:00Z", collection_timestamp="2025-03-04T06:00:00")])
    (row,) = ingest.collection_partitions(spark, folder).collect()
    assert (row["year"], row["month"], row["day"]) == ("2025", "03", "04")


def _responses_folder(spark, scratch, bodies):
    folder = os.path.join(scratch, "responses")
    rows = [(7, f"2025-12-14T06:00:0{i}.000001", json.dumps(b)) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, RESPONSE_SCHEMA).write.parquet(os.path.join(folder, "poll_responses.parquet"))
    return folder


def _item(track, artists):
    return {"played_at": "2025-12-13T10:00:00.000Z",
            "track": {"id": track, "name": "n", "duration_ms": 1, "popularity": 1, "explicit": False,
                      "artists": artists,
                      "album": {"id": "al", "name": "a", "release_date": "2020", "total_tracks": 1}}}


def test_primary_artist_is_the_first_listed(spark, scratch):
    both = [{"id": "x1", "name": "First"}, {"id": "x2", "name": "Guest"}]
    folder = _responses_folder(spark, scratch, [
        {"items": [_item("t1", both), _item("t2", [])]},
        {"items": [_item("t3", None), _item("t4", [{"id": "y", "name": None}])]},
    ])
    got = {r["track_id"]: (r["artist"], r["artist_id"]) for r in ingest.primary_artist(spark, folder).collect()}
    assert got == {"t1": ("First", "x1"), "t2": (None, None), "t3": (None, None), "t4": (None, "y")}
    ids = {r["collection_timestamp"]: r["batch_id"] for r in ingest.batch_id(spark, folder).collect()}
    assert ids == {"2025-12-14T06:00:00.000001": "20251214_060000", "2025-12-14T06:00:01.000001": "20251214_060001"}


def test_infer_schema_covers_both_formats(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = catalog.infer_schema(spark, folder).collect()
    parquet = {(r["source"], r["column_name"], r["data_type"]) for r in rows if r["format"] == "parquet"}
    for name in ("raw_plays", "play_history"):
        schema = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema
        assert {(n, c, t) for n, c, t in parquet if n == name} == {
            (name, f.name, f.dataType.simpleString()) for f in schema.fields
        }
    jsonl = {(r["column_name"], r["data_type"]) for r in rows if r["format"] == "json"}
    assert jsonl == {(r["column_name"], r["data_type"]) for r in ingest.infer_raw_schema(spark, folder).collect()}
