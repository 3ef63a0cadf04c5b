"""Catalog and storage jobs: registering zones, scanning by name, ad-hoc SQL,
partitioned writes and folder-range scans."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import landed
from encore.plans.inputs import HISTORY, LANDED, RAW, clean_history, raw_rows
from encore.schemas import CLEAN_PLAY_COLUMNS, PARTITION_COLUMNS, RAW_ZONE_SCHEMA
from encore.session import use_utc, work_dir
from encore.sinks.raw_zone import append_missing, in_collection_range
from encore.sinks.tables import write_version
from encore.sources.catalog import (
    DEFAULT_DATABASE, query_clean, register_table, scan_table, table_partition_columns,
)
from encore.sources.tables import read_table, table_path

# Collection dates read by ``scan_raw_partitions``, both inclusive.
RANGE_START, RANGE_END = "2025-10-01", "2025-10-31"

# First instant the default ad-hoc question looks at.
SINCE = datetime(2025, 1, 1, tzinfo=timezone.utc)

# The ad-hoc question ``query_clean_sql`` asks: monthly plays and hours per
# listener from a given month on.
MONTHLY_PLAYS_SQL = """
SELECT listener_id,
       CAST(date_trunc('month', played_at) AS DATE) AS month,
       count(*) AS plays,
       CAST(coalesce(sum(duration_ms), 0) AS DOUBLE) / 3600000 AS total_hours
FROM clean
WHERE played_at >= :since
GROUP BY listener_id, CAST(date_trunc('month', played_at) AS DATE)
"""


def raw_zone(spark: SparkSession, folder: str) -> str:
    """The job folder's raw zone, brought up to date with the raw rows."""
    zone = f"{work_dir(spark, folder, 'catalog')}/raw"
    append_missing(raw_rows(spark, folder), zone)
    return zone


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the raw zone (JSON Lines by collection date) and the clean
    table (Parquet) in one database; report rows and partition columns read
    through the catalog."""
    use_utc(spark)
    zone = raw_zone(spark, folder)
    register_table(spark, DEFAULT_DATABASE, "raw", zone, fmt="json", schema=RAW_ZONE_SCHEMA,
                   partition_by=PARTITION_COLUMNS)
    register_table(spark, DEFAULT_DATABASE, "clean", table_path(folder, HISTORY))
    rows = []
    for name in ("raw", "clean"):
        count = scan_table(spark, DEFAULT_DATABASE, name).count()
        parts = ",".join(table_partition_columns(spark, DEFAULT_DATABASE, name))
        rows.append((name, count, parts))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, partition_columns string")


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types as the two crawlers derive them.

    JSON Lines: from the fields of every landed line (``format`` json), the
    collection-date folders as text. Parquet: from the file footers of the
    raw and clean tables, merged across files (``format`` parquet). One row
    per (source, column).
    """
    use_utc(spark)
    jsonl = landed.infer_schema(read_table(spark, folder, LANDED)).select(
        F.lit("json").alias("format"), F.lit(LANDED).alias("source"), "column_name", "data_type",
    )
    rows = []
    for name in (RAW, HISTORY):
        schema = spark.read.option("mergeSchema", True).parquet(table_path(folder, name)).schema
        rows += [("parquet", name, f.name, f.dataType.simpleString()) for f in schema.fields]
    footers = spark.createDataFrame(rows, "format string, source string, column_name string, data_type string")
    return jsonl.unionByName(footers)


def scan_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the raw rows as ``listening.raw_plays`` and scan them by name."""
    use_utc(spark)
    register_table(spark, DEFAULT_DATABASE, "raw_plays", table_path(folder, RAW))
    return scan_table(spark, DEFAULT_DATABASE, "raw_plays")


def query_clean_sql(spark: SparkSession, folder: str, sql: str = MONTHLY_PLAYS_SQL,
                    args: dict | None = None) -> DataFrame:
    """Run ad-hoc SQL over the clean plays (view ``clean``)."""
    if args is None and sql == MONTHLY_PLAYS_SQL:
        args = {"since": SINCE}
    return query_clean(spark, clean_history(spark, folder), sql, args)


def scan_raw_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows collected in October 2025 (folder dates, both ends included)."""
    return raw_rows(spark, folder).where(in_collection_range(RANGE_START, RANGE_END))


def write_clean_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean plays as Parquet partitioned by month played (UTC) and
    read the new version back; earlier versions are left in place."""
    plays = clean_history(spark, folder).withColumn("played_month", F.date_format("played_at", "yyyy-MM"))
    root = work_dir(spark, folder, "write_clean_partitioned")
    path = write_version(plays.hint("rebalance", "played_month"), root, "clean", partition_by=["played_month"])
    return spark.read.parquet(path).select(*CLEAN_PLAY_COLUMNS, "played_month")
