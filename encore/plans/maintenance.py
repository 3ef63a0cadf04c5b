"""Table maintenance: compaction and erasing a listener."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.plans.inputs import HISTORY, LANDED, RAW, RESPONSES
from encore.schemas import CLEAN_PLAY_COLUMNS
from encore.session import new_version, use_utc, work_dir
from encore.sinks.tables import compact, latest_version, point_table, write_version
from encore.sources.catalog import DEFAULT_DATABASE, scan_table, table_partition_columns
from encore.sources.tables import read_table, table_path


def compact_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored history into few large files as a new version and
    point the catalog's ``play_history`` table at it in one step."""
    use_utc(spark)
    root = work_dir(spark, folder, "compact_clean_table")
    path = compact(spark, read_table(spark, folder, HISTORY), root, "clean")
    point_table(spark, DEFAULT_DATABASE, HISTORY, path)
    return spark.read.parquet(path).select(*CLEAN_PLAY_COLUMNS)


def _listener_of_line(line: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(line), "$.listener_id", "bigint")


# How to find a listener's rows in each stored table.
FORGET_RULES = {
    HISTORY: lambda lid: F.coalesce(F.col("listener_id") == lid, F.lit(False)),
    RAW: lambda lid: F.coalesce(F.col("listener_id") == lid, F.lit(False)),
    RESPONSES: lambda lid: F.coalesce(F.col("listener_id") == lid, F.lit(False)),
    LANDED: lambda lid: F.coalesce(_listener_of_line(F.col("line")) == lid, F.lit(False)),
}


def forget_listener_in(spark: SparkSession, folder: str, root: str, listener_id: int) -> DataFrame:
    """Rewrite every stored table without one listener's rows.

    Each table's current version (the input folder's table before the first
    erasure) is read once; the rows kept are written as a new version and
    the removed and kept rows are counted during that write. Other rows are
    copied unchanged, so a second run removes nothing. Returns one row per
    table with rows removed and rows left.
    """
    results = []
    for name, rule in FORGET_RULES.items():
        current = latest_version(spark, root, name) or table_path(folder, name)
        table = spark.read.parquet(current)
        hit = rule(F.lit(listener_id))
        obs = Observation(f"forget_{name}_{new_version()}")
        counted = table.observe(obs, F.count_if(hit).alias("removed"), F.count_if(~hit).alias("left"))
        path = write_version(counted.where(~hit), root, name)
        point_table(spark, DEFAULT_DATABASE, name, path)
        results.append((name, int(obs.get["removed"]), int(obs.get["left"])))
    return spark.createDataFrame(results, "table_name string, rows_removed bigint, rows_left bigint")


def forget_in_catalog(spark: SparkSession, root: str, listener_id: int) -> None:
    """Rewrite the catalog's tables that still hold rows of a listener and point their names at the rest.

    Tables without a ``listener_id`` column and tables without such rows stay
    as they are. The files of earlier versions are left for the storage's own
    expiry.
    """
    for entry in spark.catalog.listTables(DEFAULT_DATABASE):
        if entry.isTemporary:
            continue
        table = scan_table(spark, DEFAULT_DATABASE, entry.name)
        if "listener_id" not in table.columns:
            continue
        hit = F.coalesce(F.col("listener_id") == listener_id, F.lit(False))
        if table.where(hit).isEmpty():
            continue
        parts = table_partition_columns(spark, DEFAULT_DATABASE, entry.name)
        left = table.where(~hit).hint("rebalance", *parts)
        path = write_version(left, root, f"catalog-{entry.name}", partition_by=parts)
        point_table(spark, DEFAULT_DATABASE, entry.name, path, schema=table.schema, partition_by=parts)


def forget_listener(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the smallest listener id of the stored history from every input table,
    refresh the marts from the rewritten tables, then erase it from all other
    tables that the catalog names."""
    from encore.plans.marts import refresh_marts_from

    use_utc(spark)
    root = work_dir(spark, folder, "forget_listener")
    listener_id = read_table(spark, folder, HISTORY).agg(F.min("listener_id")).first()[0]
    report = forget_listener_in(spark, folder, root, listener_id)
    refresh_marts_from(spark, root, latest_version(spark, root, HISTORY), latest_version(spark, root, RAW))
    if listener_id is not None:
        forget_in_catalog(spark, root, listener_id)
    return report
