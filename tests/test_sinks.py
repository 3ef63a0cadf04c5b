"""Raw zone round trips, folder pruning, versioned tables and compaction."""

from __future__ import annotations

import os
from encore.sinks.tables import compact, latest_version, publish
from encore.sources.catalog import scan_table
from tests.helpers import play, raw_df


def _awkward_rows(spark):
    return raw_df(spark, [
        play(1, "2025-10-01T10:00:00.000Z", name='Say "hi"\nagain', collection_timestamp="2025-10-05T06:00:00"),
        play(1, "2025-10-01T10:00:00.000Z", name='Say "hi"\nagain', collection_timestamp="2025-10-05T06:00:00"),
        play(2, None, track_id=None, name="Canción 🌙 한국 日本", popularity=None,
             collection_timestamp="2025-09-28T06:00:00"),
        play(3, "2025-11-01T10:00:00Z", artist="x" * 400, collection_timestamp="2025-11-02T06:00:00"),
    ])


def test_publish_replaces_table_atomically(spark, scratch):
    first, n1 = publish(spark, spark.range(3), scratch, "testdb", "numbers")
    second, n2 = publish(spark, spark.range(5), scratch, "testdb", "numbers")
    assert (n1, n2) == (3, 5) and first != second
    assert scan_table(spark, "testdb", "numbers").count() == 5
    assert latest_version(spark, scratch, "numbers") == "file:" + second.removeprefix("file:")
    assert spark.read.parquet(first).count() == 3


def test_missing_table_raises(spark):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException, match="nosuchdb"):
        scan_table(spark, "nosuchdb", "t")


def test_compaction_keeps_every_row(spark, scratch):
    source = os.path.join(scratch, "small")
    data = spark.range(0, 1000).selectExpr("id", "id % 7 AS k")
    for i in range(10):
        data.where(f"id % 10 = {i}").repartition(5).write.mode("append").parquet(source)
    before = spark.read.parquet(source)
    path = compact(spark, before, scratch, "compacted")
    after = spark.read.parquet(path)
    files = [f for f in os.listdir(path.removeprefix("file:")) if f.endswith(".parquet")]
    assert len(files) < 50
    assert sorted(after.collect()) == sorted(before.collect())
