"""The year in review: each listener's favourites and habits in local time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000


def listening_recap(plays: DataFrame, year: int, tz: str) -> DataFrame:
    """One row per listener with plays in a calendar year of time zone ``tz``.

    Each play counts towards its day, hour, artist, track, track on that day
    and artist in that month. Every count's winner is found by aggregation;
    ties go to the smallest id, the earliest date or the earliest hour.
    """
    local = F.from_utc_timestamp("played_at", tz)
    day = F.to_date(local)
    counts = plays.withColumn("day", day).where(F.year("day") == year).groupBy(
        "listener_id", "day", F.hour(local).alias("hour"), "artist_id", "track_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("ms"))

    def counted(kind: str, value: Column, within: Column | None = None) -> Column:
        within = F.lit(None) if within is None else within
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), within.cast("date").alias("within"))

    kinds = F.array(
        counted("day", F.col("day").cast("string")),
        counted("hour", F.lpad(F.col("hour").cast("string"), 2, "0")),
        counted("artist", F.col("artist_id")),
        counted("track", F.col("track_id")),
        counted("track in day", F.col("track_id"), F.col("day")),
        counted("artist in month", F.col("artist_id"), F.trunc("day", "month")),
    )
    # per kind (and day or month) the value with most plays
    winners = (
        counts.select("listener_id", "n", "ms", F.explode(kinds).alias("k")).select("listener_id", "n", "ms", "k.*")
        .groupBy("listener_id", "kind", "within", "value").agg(F.sum("n").alias("n"), F.sum("ms").alias("ms"))
        .groupBy("listener_id", "kind", "within").agg(
            F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("less"), "value"))).alias("best"),
            F.count("value").alias("values"), F.sum("n").alias("n"), F.sum("ms").alias("ms"),
        )
    )

    def of(kind: str, column: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(column))

    def best(kind: str) -> Column:
        return F.min(of(kind, "best"))

    return winners.groupBy("listener_id").agg(
        F.sum(of("day", "n")).alias("plays"),
        (F.coalesce(F.sum(of("day", "ms")), F.lit(0)) / F.lit(MS_PER_HOUR)).cast("double").alias("total_hours"),
        F.sum(of("artist", "values")).alias("unique_artists"),
        best("artist")["value"].alias("top_artist_id"),
        best("track")["value"].alias("top_track_id"),
        best("day")["value"].cast("date").alias("busiest_day"),
        best("hour")["value"].cast("int").alias("peak_hour"),
        best("track in day")["value"].alias("repeat_track_id"),
        (-best("track in day")["less"]).alias("repeat_plays"),
        F.count_distinct(of("artist in month", "best")["value"]).alias("leading_artists"),
    )
