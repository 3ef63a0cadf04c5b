"""Dimensions derived from the plays: one row per track and per listener."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import parse_zoneless_utc


def track_dimension(plays: DataFrame) -> DataFrame:
    """Latest attributes and lifetime counts of every track.

    The latest row is the one collected last, then played last, then of the
    smallest listener id.
    """
    attrs = ["name", "artist_id", "album_id", "duration_ms", "explicit", "popularity"]
    recency = F.struct("collection_timestamp", "played_at", F.bitwise_not("listener_id"))
    agg = plays.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.max_by(F.struct(*attrs), recency).alias("latest"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("listener_id").alias("listeners"),
    )
    return agg.select("track_id", *[F.col(f"latest.{a}").alias(a) for a in attrs],
                      "first_played", "last_played", "plays", "listeners")


def listener_dimension(plays: DataFrame, raw: DataFrame, window_size: int = 50) -> DataFrame:
    """Activity dates and collection health of every listener seen anywhere.

    ``raw_polls`` counts collection dates, ``full_polls`` those whose rows
    hold at least ``window_size`` distinct played_at values (a full window).
    """
    played = plays.groupBy("listener_id").agg(
        F.min("played_at").alias("first_played"), F.max("played_at").alias("last_played"),
        F.count(F.lit(1)).alias("plays"),
    )
    per_poll = raw.groupBy("listener_id", "year", "month", "day").agg(
        F.count_distinct("played_at").alias("_items"),
        F.max(parse_zoneless_utc("collection_timestamp")).alias("_last"),
    )
    polled = per_poll.groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("raw_polls"),
        F.max("_last").alias("last_collected"),
        F.count_if(F.col("_items") >= window_size).alias("full_polls"),
    )
    return played.join(polled, on="listener_id", how="full").select(
        "listener_id", "first_played", "last_played",
        F.coalesce(F.col("plays"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.col("raw_polls"), F.lit(0)).cast("bigint").alias("raw_polls"),
        "last_collected",
        F.coalesce(F.col("full_polls"), F.lit(0)).cast("bigint").alias("full_polls"),
    )


#: What a track's version describes, in the order that settles ties.
TRACK_ATTRIBUTES = ["name", "artist", "artist_id", "album", "album_id", "duration_ms", "explicit"]


def track_versions(rows: DataFrame) -> DataFrame:
    """Every version of a track's attributes with the dates it held.

    ``rows`` are observed plays with ``collection_timestamp`` as an instant. A
    day's attributes are those collected last that day; a version starts when
    they differ from the previous collection date's. Rows without a track or
    collection time say nothing about a version and are left out.
    """
    latest = F.struct((-F.unix_micros("collection_timestamp")).alias("age"), *TRACK_ATTRIBUTES)
    daily = (
        rows.where(F.col("track_id").isNotNull() & F.col("collection_timestamp").isNotNull())
        .groupBy("track_id", F.to_date("collection_timestamp").alias("valid_from")).agg(F.min(latest).alias("latest"))
        .select("track_id", "valid_from", F.struct(*[f"latest.{a}" for a in TRACK_ATTRIBUTES]).alias("attributes"))
    )
    by_date = Window.partitionBy("track_id").orderBy("valid_from")
    before = F.lag("attributes").over(by_date)
    starts = daily.withColumn("same", before.isNotNull() & before.eqNullSafe(F.col("attributes"))).where(~F.col("same"))
    return starts.select(
        "track_id", F.row_number().over(by_date).alias("version"), "attributes.*", "valid_from",
        F.lead("valid_from").over(by_date).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def play_facts(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Each play with its track as it was described on the day of the play.

    ``versions`` are those of ``track_versions``. They are gathered into one
    row per track (at most one version per collection date), so each play
    meets one row and is neither lost nor doubled. A play before the first
    version takes that one; a play whose track has none keeps its own values.
    """
    described = ["name", "artist", "artist_id", "album_id"]
    known = versions.groupBy("track_id").agg(
        F.array_sort(F.collect_list(F.struct("version", "valid_from", *described))).alias("versions"))
    begun = F.size(F.filter("versions", lambda v: v.valid_from <= F.to_date("played_at")))
    held = plays.select("listener_id", "played_at", "track_id", "duration_ms", F.struct(*described).alias("own")).join(
        known, on="track_id", how="left").withColumn("held", F.get("versions", F.greatest(begun, F.lit(1)) - 1))
    return held.select(
        "listener_id", "played_at", "track_id", "held.version",
        *[F.when(F.col("held").isNull(), F.col(f"own.{c}")).otherwise(F.col(f"held.{c}")).alias(c) for c in described],
        "duration_ms", F.get("versions", F.size("versions") - 1)["name"].alias("current_name"))
