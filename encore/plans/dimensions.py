"""Dimension tables derived from the plays, stored as replaceable tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import parse_zoneless_utc
from encore.operators.dimensions import TRACK_ATTRIBUTES, listener_dimension, play_facts, track_dimension, track_versions
from encore.operators.songs import match_songs as songs_of_tracks
from encore.plans.inputs import clean_history, raw_rows, stored_history
from encore.session import work_dir
from encore.sinks.tables import publish
from encore.sources.catalog import DEFAULT_DATABASE


def build_track_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per track with its latest attributes; stored as table ``tracks``."""
    root = work_dir(spark, folder, "dimensions")
    path, _ = publish(spark, track_dimension(clean_history(spark, folder)), root, DEFAULT_DATABASE, "tracks")
    return spark.read.parquet(path)


def build_listener_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listener with activity and collection health; stored as
    table ``listeners``."""
    root = work_dir(spark, folder, "dimensions")
    dim = listener_dimension(clean_history(spark, folder), raw_rows(spark, folder))
    path, _ = publish(spark, dim, root, DEFAULT_DATABASE, "listeners")
    return spark.read.parquet(path)


def build_track_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each track's descriptive data over the collection dates
    of the stored history and the raw rows; stored as table ``track_versions``."""
    columns = ["track_id", *TRACK_ATTRIBUTES]
    collected = parse_zoneless_utc("collection_timestamp").alias("collection_timestamp")
    rows = stored_history(spark, folder).select(*columns, F.col("collection_timestamp")).unionByName(
        raw_rows(spark, folder).select(*columns, collected))
    root = work_dir(spark, folder, "dimensions")
    path, _ = publish(spark, track_versions(rows), root, DEFAULT_DATABASE, "track_versions")
    return spark.read.parquet(path)


def build_play_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean play with its track as described when it was played; stored as table ``play_facts``."""
    facts = play_facts(clean_history(spark, folder), build_track_versions(spark, folder))
    path, _ = publish(spark, facts, work_dir(spark, folder, "dimensions"), DEFAULT_DATABASE, "play_facts")
    return spark.read.parquet(path)


def match_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The song behind every track id, with its versions and their plays together."""
    return songs_of_tracks(build_track_dimension(spark, folder))
