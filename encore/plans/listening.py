"""Listening analytics over the clean plays of a table folder.

Each job merges the raw zone into the stored history (see
``encore.plans.inputs.clean_history``) and applies one operator.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import approx, habits, neighbours, profiles, rankings, recap, repeats, similarity, time_patterns, trends
from encore.plans.inputs import clean_history
from encore.session import work_dir
from encore.sinks.tables import write_version

# The local time zone of the hour-by-weekday report.
LOCAL_TZ = "America/Bogota"

# Listeners whose artists are at least this similar (Jaccard index) belong to one community.
LEAST_ALIKE = 0.2

# recent_plays lists plays strictly before the poll of this instant.
RECENT_BEFORE = datetime(2025, 11, 30, 6, 0, 0, tzinfo=timezone.utc)

# The year and time zone of the listeners' year in review.
RECAP_YEAR, RECAP_TZ = 2025, "Europe/Madrid"


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, time and share per UTC hour of day for each listener."""
    return time_patterns.plays_by_hour(clean_history(spark, folder))


def plays_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, time and share per ISO weekday for each listener."""
    return time_patterns.plays_by_weekday(clean_history(spark, folder))


def plays_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday-by-hour cells per listener with the busiest marked."""
    return time_patterns.plays_heatmap(clean_history(spark, folder))


def plays_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Daily listening series per listener."""
    return time_patterns.plays_by_date(clean_history(spark, folder))


def plays_by_hour_local(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday-by-hour plays and shares in the listener's own time zone."""
    return time_patterns.plays_by_hour_local(clean_history(spark, folder), LOCAL_TZ)


def population_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Service-wide weekday-by-hour plays and listeners."""
    return time_patterns.population_heatmap(clean_history(spark, folder))


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's ten most played artists."""
    return rankings.top_artists(clean_history(spark, folder), k=10)


def top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's ten most played tracks."""
    return rankings.top_tracks(clean_history(spark, folder), k=10)


def top_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's ten most played albums."""
    return rankings.top_albums(clean_history(spark, folder), k=10)


def top_artists_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played artists across all listeners."""
    return rankings.top_artists_overall(clean_history(spark, folder), k=10)


def monthly_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's top five artists per calendar month."""
    return rankings.monthly_top_artists(clean_history(spark, folder), k=5)


def track_reach(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred tracks heard by the most listeners."""
    return rankings.track_reach(clean_history(spark, folder), k=100)


def recent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's latest 50 plays before the last poll of the raw zone."""
    return rankings.recent_plays(clean_history(spark, folder), n=50, before=RECENT_BEFORE)


def repeat_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks each listener played at least three times."""
    return repeats.repeat_tracks(clean_history(spark, folder), min_plays=3)


def repeat_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Back-to-back runs of one track, two plays or longer."""
    return repeats.repeat_streaks(clean_history(spark, folder), min_length=2)


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions separated by more than 30 minutes of silence."""
    return repeats.listening_sessions(clean_history(spark, folder), gap_minutes=30)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: number, size and length of sessions."""
    return repeats.session_summary(repeats.listening_sessions(
        clean_history(spark, folder), gap_minutes=30, count_tracks=False))


def active_day_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive days with plays, longest marked."""
    return repeats.active_day_streaks(clean_history(spark, folder))


def artist_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly artist shares and their change from the week before."""
    return trends.artist_share_trend(clean_history(spark, folder), grain="week")


def taste_profile_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly popularity, explicitness, release era and new artists."""
    return trends.taste_profile_trend(clean_history(spark, folder), grain="week")


def discovery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of plays that are first listens of a track."""
    return trends.discovery_rate(clean_history(spark, folder), grain="week")


def monthly_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly listening per listener and its change in hours."""
    return trends.monthly_consumption(clean_history(spark, folder))


def weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly report's content per listener and report week."""
    return trends.weekly_report(clean_history(spark, folder))


def correct_weekly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly reports that late plays proved wrong, with the figures as sent and corrected."""
    return trends.corrected_weekly_reports(clean_history(spark, folder))


def artist_discovery_log(spark: SparkSession, folder: str) -> DataFrame:
    """First play of each artist per listener and the month that followed."""
    return trends.artist_discovery_log(clean_history(spark, folder), days=30)


def listening_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Variety, entropy and concentration of each listener's listening."""
    return profiles.listening_diversity(clean_history(spark, folder))


def population_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Variety of all listening together, per month and in total."""
    return profiles.population_diversity(clean_history(spark, folder))


def heard_time_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Hours each listener really heard, plays cut short by the next one counted in part."""
    return profiles.heard_time_estimate(clean_history(spark, folder))


def listening_recap(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's year in review in local time."""
    return recap.listening_recap(clean_history(spark, folder), RECAP_YEAR, RECAP_TZ)


def consumption_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Consumption per listener plus a total row."""
    return profiles.consumption_summary(clean_history(spark, folder))


def release_decade_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Plays by decade of release per listener."""
    return profiles.release_decade_profile(clean_history(spark, folder))


def nostalgia_index(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the music at play time per listener."""
    return profiles.nostalgia_index(clean_history(spark, folder))


def album_completion(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each album each listener has heard."""
    return profiles.album_completion(clean_history(spark, folder))


def approx_unique_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct tracks per listener."""
    return approx.approx_unique_tracks(clean_history(spark, folder))


def approx_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched service-wide most played tracks."""
    return approx.approx_top_tracks(clean_history(spark, folder), k=100)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail track length of what is played."""
    return approx.approx_duration_quantiles(clean_history(spark, folder))


def artist_co_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Artist pairs with at least five common fans (three plays each)."""
    return similarity.artist_co_listening(clean_history(spark, folder), min_plays=3, min_shared=5)


def recommend_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten unheard artists for each listener, by what fans of their artists play.

    The plays are counted per listener and artist once, and these counts stored.
    """
    counts = similarity.artist_plays(clean_history(spark, folder))
    path = write_version(counts, work_dir(spark, folder, "recommend_artists"), "artist_plays")
    return similarity.recommend_artists(spark.read.parquet(path), min_plays=3, min_shared=5, k=10)


def similar_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """For each listener, the five whose artists (played at least three times) are most alike.

    The comparison reads the fans several times, so they are stored first.
    """
    fans = similarity.fans(clean_history(spark, folder))
    path = write_version(fans, work_dir(spark, folder, "similar_listeners"), "fans")
    return neighbours.similar_listeners(spark.read.parquet(path))


def taste_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners connected by similar taste (a Jaccard index of at least 0.2), with the size of their community."""
    close = similar_listeners(spark, folder).where(F.col("jaccard") >= LEAST_ALIKE)
    return neighbours.communities(close.select(F.col("listener_id").alias("a"), F.col("other_listener_id").alias("b")))


def next_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """For each track, up to ten tracks that most distinctly follow it within sessions."""
    return habits.next_tracks(clean_history(spark, folder))


def unusual_listening_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days with far more plays than the listener's usual for that weekday."""
    return habits.unusual_listening_days(clean_history(spark, folder))


def taste_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """How much each listener's artists changed around every Monday, and the weeks in which taste turned."""
    return trends.taste_turning_points(clean_history(spark, folder))


def taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight taste segments of listeners from their artist shares."""
    return similarity.taste_clusters(clean_history(spark, folder), k=8)
