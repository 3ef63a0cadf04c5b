"""The catalog: registering zones as tables, scanning them by name, ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.sinks.tables import point_table

DEFAULT_DATABASE = "listening"


def register_table(spark: SparkSession, database: str, table: str, path: str, fmt: str = "parquet",
                   schema: T.StructType | None = None, partition_by: Sequence[str] = ()) -> None:
    """Create the database if missing and register, or re-point and refresh, a
    table over ``path``; partitioned tables get all their folders discovered."""
    point_table(spark, database, table, path, fmt=fmt, schema=schema, partition_by=partition_by)


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All rows of a registered table; raises naming the table when it is missing."""
    if not spark.catalog.databaseExists(database):
        raise AnalysisException(f"database not found: {database}")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        raise AnalysisException(f"table not found: {database}.{table}")
    return spark.table(f"`{database}`.`{table}`")


def table_partition_columns(spark: SparkSession, database: str, table: str) -> list[str]:
    """Partition columns of a registered table, in folder order."""
    return [c.name for c in spark.catalog.listColumns(f"{database}.{table}") if c.isPartition]


def query_clean(spark: SparkSession, plays: DataFrame, sql: str,
                args: Mapping[str, Any] | None = None, view: str = "clean") -> DataFrame:
    """Run ad-hoc SQL over the clean plays, visible to it as ``view``.

    Values are passed as named parameters (``:name``), never pasted into the text.
    """
    plays.createOrReplaceTempView(view)
    return spark.sql(sql, args=dict(args or {}))
