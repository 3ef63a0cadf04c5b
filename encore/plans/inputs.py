"""The inputs most jobs share: raw rows, stored history and the clean plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.cleaning import clean_plays, merge_copies, type_plays
from encore.schemas import CLEAN_PLAY_COLUMNS, RAW_ZONE_COLUMNS
from encore.session import use_utc
from encore.sources.tables import read_table

HISTORY = "play_history"
RAW = "raw_plays"
LANDED = "landed_lines"
RESPONSES = "poll_responses"


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw zone's rows as catalogued, every copy kept."""
    use_utc(spark)
    return read_table(spark, folder, RAW).select(*RAW_ZONE_COLUMNS)


def stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """The clean plays stored by earlier runs."""
    use_utc(spark)
    return read_table(spark, folder, HISTORY).select(*CLEAN_PLAY_COLUMNS)


def cleaned_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw zone typed and deduplicated, before merging with the history."""
    return clean_plays(raw_rows(spark, folder))


def clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history plus every raw play it lacks: the clean plays the
    listening analytics read."""
    return merge_copies(stored_history(spark, folder), type_plays(raw_rows(spark, folder)))
