"""Landed API responses into the raw zone, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans.ingest import ingest_responses
from encore.schemas import RAW_PLAY_COLUMNS, RAW_PLAY_SCHEMA
from encore.sinks.raw_zone import read_raw_zone
from encore.sinks.tables import path_exists


def run_response_stream(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Ingest each micro-batch of responses into ``root/raw`` until no input is left.

    Every batch skips responses the raw zone already holds, so a response
    landed twice, or a batch replayed after a restart, is written once.
    Progress is kept in ``root/checkpoint``. Returns the raw zone's rows.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_responses(spark, batch, root)

    query = (
        responses.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    zone = f"{root}/raw"
    if not path_exists(spark, zone):
        return spark.createDataFrame([], RAW_PLAY_SCHEMA)
    return read_raw_zone(spark, zone).select(*RAW_PLAY_COLUMNS)
