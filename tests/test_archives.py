"""A listener's archive holds exactly their rows, as stored. The rows are made up for the test."""

from __future__ import annotations

from encore.plans.archives import archived_rows, write_archives
from encore.schemas import LANDED_LINE_SCHEMA
from tests.helpers import clean_df, play, raw_df


def test_archives_hold_every_row_of_their_listener_unchanged(spark, scratch):
    lines = ['{"listener_id": 1,  "name": "é\\u00e9"}', '{"listener_id": 1,  "name": "é\\u00e9"}', '{"listener_id": "1"}',
             '{"listener_id": 1.5}', '{"listener_id": null}', '[{"listener_id": 1}]', '{"listener_id": 1', "", None,
             '{"a": {"listener_id": 1}}', '{"listener_id": 3}', '{"listener_id": 99999999999999999999}']
    tables = {
        "play_history": clean_df(spark, [{"listener_id": 1, "played_at": "2025-10-04 10:00:00.123"},
                                         {"listener_id": 2, "played_at": "2025-10-04 10:00:00"}]),
        "raw_plays": raw_df(spark, [play(1, None), play(1, None), play(None, "x"), play(2, " 2025 ")]),
        "landed_lines": spark.createDataFrame([("2025", "01", "01", "f", i, t) for i, t in enumerate(lines)], LANDED_LINE_SCHEMA),
        "poll_responses": spark.createDataFrame([(2, None, "{}\n")], "listener_id long, collection_timestamp string, body string"),
    }
    for _ in range(2):  # a second run replaces the archives
        path = write_archives(tables, scratch)
        assert {tuple(r) for r in archived_rows(spark, path).collect()} == {
            (1, 1, 2, 2, 0), (2, 1, 1, 0, 1), (3, 0, 0, 1, 0), (None, 0, 1, 0, 0)}

    for listener in (1, 2):
        archive = spark.read.parquet(f"{path}/listener_id={listener}")
        for name, table in tables.items():
            stored = archive.where(archive["source"] == name).select(f"{name}.*")
            owned = table.where(table["line_no"].isin([0, 1] if listener == 1 else [])) if name == "landed_lines" else (
                table.where(table["listener_id"] == listener))
            assert sorted(map(repr, stored.collect())) == sorted(map(repr, owned.collect())), (listener, name)


def test_no_rows_give_no_archives(spark, scratch):
    tables = {"play_history": clean_df(spark, []), "raw_plays": raw_df(spark, [])}
    assert archived_rows(spark, write_archives(tables, scratch)).count() == 0
