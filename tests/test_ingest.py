"""Landed API responses: validation, flattening and poll status.

The response bodies below are made up for the tests.
"""

from __future__ import annotations

import json

from encore.operators import ingest
from encore.schemas import RESPONSE_SCHEMA


def item(played_at="2025-12-20T10:00:00.000Z", track_id="tr1", **changes):
    track = {
        "id": track_id, "name": "Canción de prueba", "duration_ms": 180000, "popularity": 40, "explicit": False,
        "is_local": False,
        "artists": [{"id": "ar1", "name": "Los Ejemplos"}, {"id": "ar2", "name": "Guest"}],
        "album": {"id": "al1", "name": "Año uno", "release_date": "1999-06", "total_tracks": 9},
    }
    out = {"track": track, "played_at": played_at, "context": None}
    for path, value in changes.items():
        target = out
        keys = path.split("__")
        for k in keys[:-1]:
            target = target[k]
        if value is KeyError:
            del target[keys[-1]]
        else:
            target[keys[-1]] = value
    return out


def responses(spark, bodies):
    rows = [(i, "2025-12-21T06:00:00.123456", b if isinstance(b, str) else json.dumps(b, ensure_ascii=False))
            for i, b in enumerate(bodies)]
    return ingest.parse_responses(spark.createDataFrame(rows, RESPONSE_SCHEMA))


def test_item_rules_in_order(spark):
    body = {"items": [
        item(), item(track=None), item(played_at=None), item(track__artists=[]),
        item(track__album=None), item(track__popularity=KeyError), item(track__id=None),
        item(track__album__total_tracks=KeyError), item(track=KeyError),
    ]}
    rows = ingest.validate_items(responses(spark, [body])).orderBy("position").collect()
    assert [r["reason"] for r in rows] == [
        None, "track_null", "played_at_null", "artists_empty", "album_null", "missing_key", None,
        "missing_key", "track_null"]
    assert not rows[0]["response_valid"]


def test_flatten_keeps_first_artist_and_quoted_numbers(spark):
    body = {"items": [item(track__popularity="57"), item(played_at="2025-12-19T09:05:07Z", track_id=None)]}
    rows = ingest.flatten_items(responses(spark, [body])).orderBy("played_at").collect()
    assert [r["popularity"] for r in rows] == [40, 57]
    assert {r["artist"] for r in rows} == {"Los Ejemplos"} and {r["artist_id"] for r in rows} == {"ar1"}
    assert rows[0]["track_id"] is None and rows[0]["played_date"] == "2025-12-19" and rows[0]["played_hour"] == "09"
    assert rows[1]["name"] == "Canción de prueba" and rows[1]["release_date"] == "1999-06"
    assert rows[1]["collection_timestamp"] == "2025-12-21T06:00:00.123456"


def test_quarantine_keeps_the_polls_other_items(spark):
    body = {"items": [item(), item(track__artists=[]), item(played_at="2025-12-20T09:00:00.000Z")]}
    parsed = responses(spark, [body])
    assert ingest.flatten_items(parsed).count() == 2
    assert [r["reason"] for r in ingest.rejected_items(parsed).collect()] == ["artists_empty"]


def test_poll_status_and_counts(spark):
    bodies = [
        {"items": [item()]}, {"items": []}, {"items": None}, {"error": {"status": 429}}, '{"items": [',
        {"items": [item(track=None)]},
    ]
    parsed = responses(spark, bodies)
    got = [(r["n_items"], r["status"]) for r in ingest.poll_summary(parsed).orderBy("listener_id").collect()]
    assert got == [(1, "ok"), (0, "empty"), (0, "empty"), (0, "empty"), (None, "malformed"), (1, "malformed")]
    read = [(r["n_items"], r["valid_json"]) for r in ingest.read_responses(parsed).orderBy("listener_id").collect()]
    assert read == [(1, True), (0, True), (None, True), (None, True), (None, False), (1, True)]


def test_response_landed_twice_counts_once(spark):
    body = json.dumps({"items": [item(), item(played_at="2025-12-20T09:00:00.000Z")]})
    rows = [(7, "2025-12-21T06:00:00", body), (7, "2025-12-21T06:00:00", body)]
    parsed = ingest.parse_responses(spark.createDataFrame(rows, RESPONSE_SCHEMA))
    assert ingest.explode_items(parsed).count() == 2


def test_snapshot_holds_valid_items_in_order(spark):
    body = {"items": [item(played_at="2025-12-20T11:00:00.000Z"), item(track=None),
                      item(played_at="2025-12-20T10:00:00.000Z", track__name='Say "hi"\nagain')]}
    docs = ingest.snapshot_documents(responses(spark, [body, {"items": []}])).collect()
    assert len(docs) == 1 and docs[0]["batch_id"] == "20251221_060000"
    records = json.loads(docs[0]["snapshot"])
    assert [r["played_at"] for r in records] == ["2025-12-20T11:00:00.000Z", "2025-12-20T10:00:00.000Z"]
    assert records[1]["name"] == 'Say "hi"\nagain' and len(records[0]) == 16
