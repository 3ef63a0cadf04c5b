"""Versioned Parquet tables.

A table lives in ``<root>/<name>/<version>/``. Each rewrite goes to a new
version folder and then the catalog entry is pointed at it in one step, so
readers by name see either the old or the new rows, never a mix, and no
earlier output is deleted by the job that replaces it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import new_version


def write_version(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of table ``name`` and return its folder."""
    path = f"{root.rstrip('/')}/{name}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_version_counted(df: DataFrame, root: str, name: str,
                          partition_by: Sequence[str] = ()) -> tuple[str, int]:
    """``write_version`` that also returns the rows written, counted during the write."""
    obs = Observation(f"rows_{name}_{new_version()}")
    path = write_version(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, name, partition_by)
    return path, int(obs.get["rows"])


def quote_name(*parts: str) -> str:
    return ".".join(f"`{p}`" for p in parts)


def point_table(spark: SparkSession, database: str, name: str, path: str, fmt: str = "parquet",
                schema: T.StructType | None = None, partition_by: Sequence[str] = ()) -> None:
    """Create table ``database.name`` over ``path``, or point it at ``path``.

    An unpartitioned table is switched with one ``ALTER TABLE ... SET
    LOCATION``, or defined anew (its files stay) if it had another format,
    other columns or partitions. A partitioned table is defined with its partition columns
    (which needs ``schema``), re-created over the new folder, and its
    partitions are discovered from the folders.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")
    full = quote_name(database, name)
    exists = spark.catalog.tableExists(f"{database}.{name}")
    if not partition_by:
        if exists and not _defined_as(spark, database, name, fmt, schema or spark.read.format(fmt).load(path).schema):
            spark.sql(f"DROP TABLE {full}")
            exists = False
        if exists:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"{database}.{name}")
        else:
            spark.catalog.createTable(f"{database}.{name}", path=path, source=fmt)
        return
    if schema is None:
        raise ValueError("a partitioned table needs its schema")
    if exists:
        spark.sql(f"DROP TABLE {full}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE {full} ({columns}) USING {fmt} PARTITIONED BY ({parts}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(f"{database}.{name}")


def publish(spark: SparkSession, df: DataFrame, root: str, database: str, name: str,
            partition_by: Sequence[str] = ()) -> tuple[str, int]:
    """Write a new version of a table, point the catalog at it, return (path, rows)."""
    path, rows = write_version_counted(df, root, name, partition_by)
    point_table(spark, database, name, path, schema=df.schema, partition_by=partition_by)
    return path, rows


def append_new(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append the rows whose ``key`` the Parquet table at ``path`` lacks; nulls match nulls.

    The table is read with the schema of ``df``, so a folder that a stopped
    write left without data files counts as empty.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        known = spark.read.schema(df.schema).parquet(path).select(*(F.col(c).alias(f"_known_{c}") for c in key)).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in key]
        df = df.join(known, on=same, how="left_anti")
    df.write.mode("append").parquet(path)


def _defined_as(spark: SparkSession, database: str, name: str, fmt: str, schema: T.StructType) -> bool:
    """Whether a table has this format and exactly these columns, none of them a partition."""
    columns = spark.catalog.listColumns(f"{database}.{name}")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(database, name)}").where("col_name = 'Provider'").first()
    return (described is not None and described["data_type"].lower() == fmt and not any(c.isPartition for c in columns)
            and [(c.name, c.dataType) for c in columns] == [(f.name, f.dataType.simpleString()) for f in schema.fields])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    _, hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The plain folder behind ``path`` on a mounted file system, or None on other storage."""
    _, hpath, fs = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().getPath() if fs.getScheme() == "file" else None


def write_mark(spark: SparkSession, path: str) -> None:
    """Mark the output in a folder as complete, as Spark's own writers do."""
    jvm, hpath, fs = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS"), True).close()


def versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """The complete version folders of table ``name``, oldest first."""
    jvm, hpath, fs = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(hpath):
        return []
    done = [
        s.getPath().toString() for s in fs.listStatus(hpath)
        if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    return sorted(done, key=lambda p: p.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest complete version folder of table ``name``, or None."""
    done = versions(spark, root, name)
    return done[-1] if done else None


def compact(spark: SparkSession, df: DataFrame, root: str, name: str,
            partition_by: Sequence[str] = ()) -> str:
    """Rewrite a table's rows into few large files as a new version.

    Adaptive execution sizes the output: the ``rebalance`` hint coalesces
    small inputs and splits large partition values into files of about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``. The rows written
    are counted and checked against the rows read.
    """
    read_obs = Observation(f"compact_in_{new_version()}")
    counted = df.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    balanced = counted.hint("rebalance", *partition_by) if partition_by else counted.hint("rebalance")
    path = write_version(balanced, root, name, partition_by)
    written = spark.read.parquet(path).count()
    if written != read_obs.get["rows"]:
        raise RuntimeError(f"compaction of {name} wrote {written} rows, read {read_obs.get['rows']}")
    return path
