"""What listeners usually do: the track that follows another, and how much they play on a weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.repeats import with_sessions
from encore.session import checkpoint_root


def next_tracks(plays: DataFrame, k: int = 10, gap_minutes: int = 30) -> DataFrame:
    """For each track, the ``k`` tracks played right after it most beyond chance.

    A step leads from a play to the listener's next one in the same session,
    where both have a track and the tracks differ. ``surplus`` is the number of
    steps less those expected if what follows did not depend on the track, so a
    hit that follows everything leads no list. Steps are counted per pair of
    tracks before anything else, so later work grows with the catalog.
    """
    checkpoint_root(plays.sparkSession)  # names the shared folder for checkpoints where none is named yet
    session = Window.partitionBy("listener_id", "session_start").orderBy("played_at")
    following = with_sessions(plays, ["listener_id"], gap_minutes, ["track_id"]).select(
        "track_id", F.lead("track_id").over(session).alias("next_track_id"))
    steps = (following.where(F.col("track_id") != F.col("next_track_id"))
             .groupBy("track_id", "next_track_id").agg(F.count(F.lit(1)).alias("steps")).checkpoint())
    every = steps.agg(F.sum("steps")).first()[0] or 1
    leaving = steps.groupBy("track_id").agg(F.sum("steps").alias("leaving"))
    arriving = steps.groupBy("next_track_id").agg(F.sum("steps").alias("arriving"))
    chance = F.col("leaving").cast("double") * F.col("arriving") / every
    scored = (steps.join(leaving, on="track_id").join(arriving, on="next_track_id")
              .withColumn("surplus", F.round(F.col("steps") - chance, 6)).where(F.col("surplus") > 0))
    best = Window.partitionBy("track_id").orderBy(F.desc("surplus"), "next_track_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "track_id", "rank", "next_track_id", "steps", "surplus")


def unusual_listening_days(plays: DataFrame, times: float = 5.0) -> DataFrame:
    """Days on which a listener played far more than usual for that weekday.

    Usual is the median over the listener's days with plays on that weekday.
    The excess over it must be at least ``times`` the median distance from the
    usual, and that counts as one play at least. Medians barely move with one
    extreme day, so a party doesn't hide itself.
    """
    days = plays.groupBy("listener_id", F.to_date("played_at").alias("played_date")).agg(F.count(F.lit(1)).alias("plays"))
    days = days.withColumn("weekday", F.weekday("played_date"))
    weekday = Window.partitionBy("listener_id", "weekday")
    listener = Window.partitionBy("listener_id")
    excess = F.col("plays") - F.col("usual_plays")
    return (days.withColumn("usual_plays", F.median("plays").over(weekday))
            .withColumn("spread", F.greatest(F.median(F.abs(excess)).over(listener), F.lit(1.0)))
            .where(excess >= times * F.col("spread")).select("listener_id", "played_date", "plays", "usual_plays", "spread"))
