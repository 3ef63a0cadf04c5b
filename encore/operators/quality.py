"""Data-quality reports over the raw zone and the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import parse_instant, parse_release_date, parse_zoneless_utc
from encore.schemas import CLEAN_PLAY_COLUMNS, PLAY_KEY, RAW_ZONE_COLUMNS

# Raw columns that may differ between copies of one play without the copies
# disagreeing in content.
COPY_METADATA = {"collection_timestamp", "year", "month", "day", "played_at"}


def collection_date() -> Column:
    """The date of a raw row's collection folder."""
    return F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))


def _kept(raw: DataFrame) -> DataFrame:
    """Raw rows typing keeps, with the instant alongside the raw text."""
    return raw.withColumn("_at", parse_instant("played_at")).where(F.col("_at").isNotNull())


def duplicate_copy_conflicts(raw: DataFrame) -> DataFrame:
    """Plays delivered more than once, and whether their copies disagree in any
    field other than collection time, folders and the spelling of played_at."""
    content = [c for c in raw.columns if c not in COPY_METADATA and c != "listener_id"]
    return (
        _kept(raw)
        .groupBy("listener_id", F.col("_at").alias("played_at"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            # a play has few copies, so sets are small, and no row is multiplied for distinct counts
            F.size(F.collect_set("collection_timestamp")).cast("long").alias("distinct_collections"),
            F.size(F.collect_set("popularity")).cast("long").alias("popularity_values"),
            (F.min(F.struct(*content)) != F.max(F.struct(*content))).alias("conflict"),
        )
        .where(F.col("copies") >= 2)
        .select("listener_id", "played_at", "copies", "distinct_collections", "popularity_values",
                "conflict")
    )


def _invalid_rules() -> dict[str, Column]:
    """For each checked raw column, when a non-null value breaks its rule."""
    date_text = F.col("played_date")
    return {
        "played_at": parse_instant("played_at").isNull(),
        "release_date": parse_release_date("release_date").isNull(),
        "popularity": (F.col("popularity") < 0) | (F.col("popularity") > 100),
        "played_hour": ~F.col("played_hour").rlike(r"^([01][0-9]|2[0-3])$"),
        "played_date": ~date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        | F.try_to_date(date_text, "yyyy-MM-dd").isNull(),
        "duration_ms": F.col("duration_ms") <= 0,
    }


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows where it is null and non-null values that break its
    rule. All counts come from one aggregation pass."""
    rules = _invalid_rules()
    columns = [c for c in RAW_ZONE_COLUMNS if c in raw.columns]
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        rule = rules.get(c)
        bad = F.count_if(F.col(c).isNotNull() & rule) if rule is not None else F.lit(0).cast("bigint")
        aggs.append(bad.alias(f"i_{c}"))
    counts = raw.agg(*aggs)
    rows = ", ".join(f"'{c}', n_{c}, i_{c}" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {rows}) AS (column_name, null_rows, invalid_rows)")


def track_metadata_conflicts(raw: DataFrame) -> DataFrame:
    """Tracks whose name, artist, album, length or explicit flag take more than
    one value across raw rows (a null counts as a value)."""
    def values(c: str) -> Column:
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")

    return (
        raw.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(values("name").alias("names"), values("artist_id").alias("artist_ids"),
             values("album_id").alias("album_ids"), values("duration_ms").alias("durations"),
             values("explicit").alias("explicit_values"))
        .where(F.greatest("names", "artist_ids", "album_ids", "durations", "explicit_values") > 1)
    )


def track_popularity_history(raw: DataFrame) -> DataFrame:
    """Per track and collection date: observations, popularity range and the
    change of the day's maximum from the track's previous observed date."""
    agg = (
        raw.where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull())
        .groupBy("track_id", collection_date().alias("collection_date"))
        .agg(F.count(F.lit(1)).alias("observations"),
             F.min("popularity").alias("min_popularity"),
             F.max("popularity").alias("max_popularity"))
    )
    w = Window.partitionBy("track_id").orderBy("collection_date")
    return agg.withColumn("change", (F.col("max_popularity") - F.lag("max_popularity").over(w)).cast("int"))


def poll_coverage_gaps(raw: DataFrame, window_size: int = 50) -> DataFrame:
    """Per listener and poll date: distinct plays delivered, how many were new,
    and whether plays may have been lost between this poll and the previous
    one (a full window that does not reach back to the previous poll)."""
    kept = _kept(raw).select("listener_id", F.col("_at").alias("played_at"),
                             collection_date().alias("poll_date"))
    polls = kept.groupBy("listener_id", "poll_date").agg(
        F.count_distinct("played_at").alias("items"),
        F.min("played_at").alias("oldest_play"),
        F.max("played_at").alias("newest_play"),
    )
    firsts = (
        kept.groupBy("listener_id", "played_at").agg(F.min("poll_date").alias("poll_date"))
        .groupBy("listener_id", "poll_date").agg(F.count(F.lit(1)).alias("new_plays"))
    )
    w = Window.partitionBy("listener_id").orderBy("poll_date")
    prev_newest = F.lag("newest_play").over(w)
    gap = F.coalesce((F.col("items") >= window_size) & (F.col("oldest_play") > prev_newest), F.lit(False))
    return polls.join(firsts, on=["listener_id", "poll_date"], how="left").select(
        "listener_id", "poll_date", "items",
        F.coalesce(F.col("new_plays"), F.lit(0)).cast("bigint").alias("new_plays"),
        "oldest_play", F.lag("poll_date").over(w).alias("previous_poll"), gap.alias("gap"),
    )


def lost_plays(raw: DataFrame, window_size: int = 50) -> DataFrame:
    """Per listener, an estimate of the plays that no poll returned.

    A poll with a gap (see ``poll_coverage_gaps``) shows the time from its
    oldest play to the poll; missing is the time from the previous poll to
    that play. The listener's pace in the time seen, over all such polls, is
    taken to hold in the time missing. Without gaps nothing is lost; where no
    time is seen, the estimate is null.
    """
    times = _kept(raw).groupBy("listener_id", collection_date().alias("poll_date")).agg(
        F.min(parse_zoneless_utc("collection_timestamp")).alias("polled"))
    by_date = Window.partitionBy("listener_id").orderBy("poll_date")
    polls = poll_coverage_gaps(raw, window_size).join(times, on=["listener_id", "poll_date"]).withColumn(
        "previous", F.lag("polled").over(by_date))
    oldest = F.unix_micros("oldest_play")
    seen, missing = F.unix_micros("polled") - oldest, F.greatest(oldest - F.unix_micros("previous"), F.lit(0))

    def over_gaps(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("gap"), value)), F.lit(0))

    sums = polls.groupBy("listener_id").agg(
        F.count_if("gap").alias("gaps"), (over_gaps(seen) / 3.6e9).alias("seen_hours"),
        (over_gaps(missing) / 3.6e9).alias("missing_hours"), over_gaps(F.col("items") - 1).alias("steps"))
    pace = F.when(F.col("seen_hours") > 0, F.col("steps") / F.col("seen_hours"))
    return sums.select("listener_id", "gaps", "seen_hours", "missing_hours",
                       F.when(F.col("gaps") == 0, 0.0).otherwise(pace * F.col("missing_hours")).alias("lost_plays"))


def arrival_lateness(raw: DataFrame) -> DataFrame:
    """Per date of first collection: plays first collected then, the largest
    delay in whole days, plays later than a week and plays crossing a month."""
    first = _kept(raw).groupBy("listener_id", F.col("_at").alias("played_at")).agg(
        F.min(parse_zoneless_utc("collection_timestamp")).alias("first_collected")
    )
    lag_us = F.unix_micros("first_collected") - F.unix_micros("played_at")
    return (
        first.where(F.col("first_collected").isNotNull())
        .groupBy(F.to_date("first_collected").alias("collection_date"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.max(F.floor(lag_us / F.lit(86_400_000_000))).cast("int").alias("lag_days_max"),
            F.count_if(lag_us > 7 * 86_400_000_000).alias("over_7_days"),
            F.count_if(F.trunc(F.to_date("played_at"), "month") != F.trunc(F.to_date("first_collected"), "month"))
            .alias("crosses_month"),
        )
    )


def reconcile_history(history: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Re-delivered plays that the stored history lacks ('only_raw') or holds
    with different content ('differs'), popularity and collection time aside.

    Only plays no later than the history's latest play are examined.
    """
    compared = [c for c in CLEAN_PLAY_COLUMNS if c not in set(PLAY_KEY) | {"popularity", "collection_timestamp"}]
    latest = history.select(F.max("played_at")).scalar()
    h = history.select(*PLAY_KEY, F.lit(True).alias("_in_h"), *[F.col(c).alias(f"_h_{c}") for c in compared])
    joined = cleaned.where(F.col("played_at") <= latest).join(h, on=PLAY_KEY, how="left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_h_{c}"))
    status = F.when(F.col("_in_h").isNull(), F.lit("only_raw")).when(~same, F.lit("differs"))
    return joined.select(*PLAY_KEY, status.alias("status"), "track_id").where(F.col("status").isNotNull())

