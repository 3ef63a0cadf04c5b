"""Keeping intermediate results in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.session import checkpoint_root, new_version


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared folder and read back.

    The files stay there; the folder belongs to the cluster's housekeeping.
    """
    path = f"{checkpoint_root(df.sparkSession)}/encore/llm/{name}/{new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
