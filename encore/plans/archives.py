"""An archive for every listener of all data stored about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.plans.inputs import HISTORY, LANDED, RAW, RESPONSES
from encore.session import use_utc, work_dir
from encore.sinks.tables import write_version
from encore.sources.tables import read_table


def integer_listener_of_line(line: Column) -> Column:
    """The ``listener_id`` of a landed line's JSON object; null for other lines and for ids that aren't integers."""
    value = F.try_variant_get(F.try_parse_json(line), "$.listener_id", "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def write_archives(tables: dict[str, DataFrame], root: str) -> str:
    """Write every listener's rows of ``tables`` to a folder of their own; return the folder of all archives.

    A listener's archive is ``listener_id=<id>`` in the returned folder. Each
    of its rows names the table it comes from in ``source`` and holds the
    stored row, unchanged, in the column of that name. Rows of a table without
    a listener share one archive; so that no archive holds lines of unknown
    origin, landed lines without one are left out. All archives are written at
    once as a new version, which replaces that of an earlier run when
    complete. Listeners with many rows are dealt over several files.
    """
    def owned(name: str, table: DataFrame) -> DataFrame:
        owner = integer_listener_of_line(F.col("line")) if name == LANDED else F.col("listener_id")
        rows = table.select(owner.alias("listener_id"), F.lit(name).alias("source"), F.struct(*table.columns).alias(name))
        return rows.where(F.col("listener_id").isNotNull()) if name == LANDED else rows

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (owned(n, t) for n, t in tables.items()))
    return write_version(rows.hint("rebalance", "listener_id"), root, "archives", partition_by=["listener_id"])


def archived_rows(spark: SparkSession, path: str) -> DataFrame:
    """Per listener, the rows that the archives under ``path`` hold from each table."""
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("listener_id", T.LongType())])
    counts = {"history_rows": HISTORY, "raw_rows": RAW, "landed_rows": LANDED, "response_rows": RESPONSES}
    return spark.read.schema(schema).parquet(path).groupBy("listener_id").agg(
        *(F.count_if(F.col("source") == table).alias(name) for name, table in counts.items()))


def export_listener_data(spark: SparkSession, folder: str) -> DataFrame:
    """Give every listener an archive of all their stored rows; the rows in each archive by table."""
    use_utc(spark)
    tables = {name: read_table(spark, folder, name) for name in (HISTORY, RAW, LANDED, RESPONSES)}
    return archived_rows(spark, write_archives(tables, work_dir(spark, folder, "export_listener_data")))
