"""Jobs whose answer is not one fixed table, checked against their laws at
scale factor 0.01: sketch error bounds, the single-listener parity cleaning,
snapshot documents and mart row counts."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from encore.operators import cleaning
from encore.operators import ingest as ingest_ops
from encore.operators.cleaning import merge_copies
from encore.operators.similarity import taste_clusters
from encore.plans import cleaning as cleaning_jobs
from encore.plans import ingest, listening, marts
from encore.plans.inputs import clean_history, raw_rows
from encore.plans.marts import MARTS
from encore.sources.tables import read_table
from tests.helpers import clean_df


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_unique_tracks_estimate_within_bounds(spark, tables):
    est = {r["listener_id"]: r["est_unique_tracks"] for r in listening.approx_unique_tracks(spark, tables).collect()}
    exact = {r["listener_id"]: r["n"] for r in clean_history(spark, tables).groupBy("listener_id")
             .agg(F.count_distinct("track_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for lid, n in exact.items():
        if n < 100:
            assert est[lid] == n
        else:
            assert abs(est[lid] - n) <= 0.05 * n


def test_top_tracks_meet_the_heavy_hitter_guarantees(spark, tables):
    plays = clean_history(spark, tables).where(F.col("track_id").isNotNull())
    n = plays.count()
    truth = {r["track_id"]: r["c"] for r in plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["track_id"]: r["est_plays"] for r in listening.approx_top_tracks(spark, tables).collect()}
    assert len(got) <= 100
    assert {t for t, c in truth.items() if c > n / 100} <= set(got)
    for t, est in got.items():
        assert abs(est - truth[t]) <= n / 1000
        assert truth[t] >= n / 1000


def test_duration_quantiles_are_actual_values_near_their_rank(spark, tables):
    durations = sorted(r[0] for r in clean_history(spark, tables).where("duration_ms IS NOT NULL")
                       .select("duration_ms").collect())
    n = len(durations)
    row = listening.approx_duration_quantiles(spark, tables).first()
    for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        assert value in set(durations)
        lo = next(i for i, d in enumerate(durations) if d == value) + 1
        hi = max(i for i, d in enumerate(durations) if d == value) + 1
        target = q * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_clean_row_estimate_within_two_percent(spark, tables):
    row = cleaning_jobs.approx_clean_row_count(spark, tables).first()
    exact = cleaning.clean_plays(raw_rows(spark, tables)).count()
    assert row["raw_rows"] == cleaning.type_plays(raw_rows(spark, tables)).count()
    assert abs(row["est_plays"] - exact) <= 0.02 * exact


def test_parity_cleaning_keeps_one_input_row_per_text(spark, tables):
    out = cleaning_jobs.clean_raw_history_parity(spark, tables)
    raw = raw_rows(spark, tables)
    assert out.count() == raw.select("played_at").distinct().count()
    assert out.select("played_at").distinct().count() == out.count()
    assert out.subtract(raw).count() == 0


def test_snapshots_round_trip_to_the_ingested_rows(spark, tables):
    docs = ingest.snapshot_polls(spark, tables).collect()
    rows = ingest.explode_items(spark, tables)
    responses = ingest_ops.parse_responses(read_table(spark, tables, "poll_responses"))
    flat = ingest_ops.flatten_items(responses).collect()
    by_poll = {}
    for r in flat:
        by_poll.setdefault((r["listener_id"], r["collection_timestamp"]), []).append(r.asDict())
    assert len(docs) == len(by_poll)
    for d in docs:
        records = json.loads(d["snapshot"])
        expected = by_poll[(d["listener_id"], d["collection_timestamp"])]
        assert records == expected
        assert d["batch_id"] == d["collection_timestamp"][:10].replace("-", "") + "_" + \
            d["collection_timestamp"][11:19].replace(":", "")
    assert rows.count() >= len(flat)


def test_marts_store_every_row(spark, tables):
    counts = {r["mart"]: r["row_count"] for r in marts.refresh_marts(spark, tables).collect()}
    plays = clean_history(spark, tables)
    assert set(counts) == set(MARTS)
    for name in ("plays_by_hour", "weekly_report", "consumption_summary"):
        assert counts[name] == MARTS[name](plays).count()


def test_plays_are_merged_without_a_join(spark):
    rows = clean_df(spark, [{"played_at": "2025-01-01 00:00:00", "name": "b"}, {"played_at": "2025-01-01 00:00:00", "name": "a"},
                            {"played_at": "2025-01-02 00:00:00", "name": "c"}])
    history = clean_df(spark, [{"played_at": "2025-01-02 00:00:00", "name": "kept"}])
    merged = merge_copies(history, rows)
    assert sorted(r["name"] for r in merged.collect()) == ["a", "kept"]
    assert "Join" not in merged._jdf.queryExecution().toString()


def test_taste_profiles_are_stored_before_clustering(spark):
    plays = clean_df(spark, [{"listener_id": k, "artist_id": f"a{k % 3}", "played_at": f"2025-01-01 00:0{k}:00"} for k in range(6)])
    found = taste_clusters(plays, k=3)
    assert found.count() == 6 and "ExistingRDD" in found._jdf.queryExecution().toString()


def test_plays_dealt_by_listener_are_not_shuffled_for_streaks(spark):
    plays = clean_df(spark, [{"listener_id": k % 2, "played_at": f"2025-01-01 00:0{k}:00"} for k in range(6)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with marts.dealt_by_listener(plays.select(*marts.MART_COLUMNS)) as dealt:
            streaks = MARTS["repeat_streaks"](dealt)
            plan = streaks._jdf.queryExecution().executedPlan().toString()
            assert sorted(r["streak_length"] for r in streaks.collect()) == [3, 3]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    dealt_by = {line.split("hashpartitioning(")[1].split("#")[0] for line in plan.splitlines() if "hashpartitioning(" in line}
    assert "SortMergeJoin" in plan and "_run_bucket" not in "".join(x for x in plan.splitlines() if "Exchange" in x) and dealt_by <= {"listener_id"}
