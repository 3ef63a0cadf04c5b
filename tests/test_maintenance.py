"""Erasing a listener reaches every table that readers find by name."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from encore.plans import catalog, cleaning, dimensions, maintenance
from encore.sources.catalog import DEFAULT_DATABASE, scan_table


def test_no_named_table_keeps_an_erased_listener(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    listener = spark.read.parquet(f"{folder}/play_history.parquet").agg(F.min("listener_id")).first()[0]
    catalog.register_tables(spark, folder)
    cleaning.write_clean_parquet(spark, folder)
    dimensions.build_listener_dimension(spark, folder)
    before = {t: scan_table(spark, DEFAULT_DATABASE, t) for t in ("raw", "clean", "clean_raw_plays")}
    others = {t: df.where(F.col("listener_id") != listener).count() for t, df in before.items()}
    assert not before["clean"].where(F.col("listener_id") == listener).isEmpty()

    maintenance.forget_listener(spark, folder)

    for name in (t.name for t in spark.catalog.listTables(DEFAULT_DATABASE)):
        table = scan_table(spark, DEFAULT_DATABASE, name)
        if "listener_id" in table.columns:
            assert table.where(F.col("listener_id") == listener).isEmpty(), name
    assert {t: scan_table(spark, DEFAULT_DATABASE, t).count() for t in others} == others
