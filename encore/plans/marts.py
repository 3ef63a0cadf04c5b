"""Dashboard marts: the listening analytics stored as replaceable tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from encore.operators import profiles, rankings, repeats, time_patterns, trends
from encore.operators.cleaning import merge_copies, type_plays
from encore.plans.inputs import clean_history
from encore.schemas import CLEAN_PLAY_COLUMNS, RAW_ZONE_COLUMNS
from encore.session import use_utc, work_dir
from encore.sinks.tables import publish, quote_name, write_version
from encore.sources.catalog import DEFAULT_DATABASE

# Marts written at the same time: each is a small job over the same input,
# so a few in flight keep the executors busy between jobs.
CONCURRENT_MARTS = 4

# What the marts read of a play.
MART_COLUMNS = [
    "listener_id", "track_id", "name", "artist", "played_at", "duration_ms", "popularity", "explicit",
    "artist_id", "album_id", "release_date",
]

# Off: rows dealt by listener are joined by listener and day where they are, without a shuffle.
JOIN_KEYS_DEAL = "spark.sql.requireAllClusterKeysForCoPartition"

MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "plays_by_hour": time_patterns.plays_by_hour,
    "plays_by_weekday": time_patterns.plays_by_weekday,
    "plays_heatmap": time_patterns.plays_heatmap,
    "plays_by_date": time_patterns.plays_by_date,
    "top_artists": rankings.top_artists,
    "top_tracks": rankings.top_tracks,
    "repeat_tracks": repeats.repeat_tracks,
    "repeat_streaks": repeats.repeat_streaks,
    "artist_share_trend": trends.artist_share_trend,
    "taste_profile_trend": trends.taste_profile_trend,
    "listening_diversity": profiles.listening_diversity,
    "consumption_summary": profiles.consumption_summary,
    "weekly_report": trends.weekly_report,
}


@contextmanager
def dealt_by_listener(plays: DataFrame) -> Iterator[DataFrame]:
    """The plays dealt by listener once and kept while the block runs; steps by listener don't shuffle them again."""
    spark = plays.sparkSession
    before = spark.conf.get(JOIN_KEYS_DEAL)
    dealt = plays.repartition("listener_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spark.conf.set(JOIN_KEYS_DEAL, "false")
        dealt.count()  # dealt once, before several steps ask for it
        yield dealt
    finally:
        spark.conf.set(JOIN_KEYS_DEAL, before)
        dealt.unpersist()


def refresh(spark: SparkSession, plays: DataFrame, root: str, database: str = DEFAULT_DATABASE,
            stored: bool = False) -> DataFrame:
    """Store every mart computed from ``plays`` as a new table version.

    Computed plays are stored once as Parquet, so that each mart reads the
    columns it needs instead of recomputing the merge; plays read straight from a stored table (``stored=True``) are
    used as they are. While the marts are written, the columns they read are kept dealt by
    listener, so that marts by listener shuffle nothing. A few marts are
    written at a time. Returns one row per mart with the rows stored.
    """
    base = plays if stored else spark.read.parquet(write_version(plays, root, "plays"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")

    def store(name: str) -> tuple[str, int]:
        _, rows = publish(spark, MARTS[name](dealt), root, database, name)
        return name, rows

    with dealt_by_listener(base.select(*MART_COLUMNS)) as dealt, ThreadPoolExecutor(max_workers=CONCURRENT_MARTS) as pool:
        counts = list(pool.map(store, MARTS))
    return spark.createDataFrame(counts, "mart string, row_count bigint")


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and store all marts over the clean plays of a table folder."""
    use_utc(spark)
    return refresh(spark, clean_history(spark, folder), work_dir(spark, folder, "marts"))


def refresh_marts_from(spark: SparkSession, root: str, history_path: str, raw_path: str) -> DataFrame:
    """Recompute the marts from a stored history and raw table (Parquet)."""
    history = spark.read.parquet(history_path).select(*CLEAN_PLAY_COLUMNS)
    raw = spark.read.parquet(raw_path).select(*RAW_ZONE_COLUMNS)
    return refresh(spark, merge_copies(history, type_plays(raw)), f"{root}/marts")
