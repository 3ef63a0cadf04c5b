"""One song behind several track ids: single, album, remaster, live."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.neighbours import communities
from encore.session import checkpoint_root

#: Characters in a row that two titles are compared by before their distance is measured.
GRAM = 3


def title_core(name: Column) -> Column:
    """A title without what follows its first `` - `` or `` (``: lower case, accents, punctuation and white space left out."""
    @F.pandas_udf("string")
    def decomposed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")

    start = F.lower(F.split(name, r" - | \(", 2)[0])
    return F.regexp_replace(decomposed(start), r"[^\p{L}\p{Nd}]", "")


def _near_titles(cores: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ``cores(id, artist_id, core)`` of one artist with the same digits and few edits between them.

    One edit per ten characters changes at most ``GRAM`` runs each, so of a
    title's runs, sorted rarest first, so many and one more suffice to meet
    every match. Only titles of an artist that share such a run are compared.
    """
    size = F.length("core")
    long = cores.where(size >= 9).select("id", "artist_id", "core", F.regexp_replace("core", r"\P{Nd}", "").alias("digits"))
    starts = F.sequence(F.lit(1), size - GRAM + 1)
    grams = long.select("id", "artist_id", "digits", size.alias("size"),
                        F.explode(F.transform(starts, lambda k: F.substring(F.col("core"), k, F.lit(GRAM)))).alias("gram"))
    # a run that occurs again in a title counts as another one
    grams = grams.groupBy("id", "artist_id", "digits", "size", "gram").agg(F.count(F.lit(1)).cast("int").alias("n"))
    grams = grams.select("id", "artist_id", "digits", "size", "gram", F.explode(F.sequence(F.lit(1), "n")).alias("nth"))
    common = grams.groupBy("gram", "nth").agg(F.count(F.lit(1)).alias("titles"))
    rarest = (grams.join(common, on=["gram", "nth"]).groupBy("id", "artist_id", "digits", "size")
              .agg(F.array_sort(F.collect_list(F.struct("titles", "gram", "nth"))).alias("grams")))
    edits = F.floor(F.col("size") / 9).cast("int")  # a longer partner may allow one per nine characters of this title
    probes = rarest.select("id", "artist_id", "digits", "size", F.explode(F.slice("grams", F.lit(1), edits * GRAM + 1)).alias("run"))
    a, b = probes.alias("a"), probes.alias("b")
    longer = F.greatest("a.size", "b.size")
    met = a.join(b, (F.col("a.artist_id") == F.col("b.artist_id")) & (F.col("a.digits") == F.col("b.digits"))
                 & (F.col("a.run") == F.col("b.run")) & (F.col("a.id") < F.col("b.id"))
                 & (F.abs(F.col("a.size") - F.col("b.size")) * 10 <= longer))
    pairs = met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    texts = long.select("id", "core")
    both = (pairs.join(texts.toDF("a", "core_a"), on="a").join(texts.toDF("b", "core_b"), on="b"))
    return both.where(F.levenshtein("core_a", "core_b") * 10 <= F.greatest(F.length("core_a"), F.length("core_b"))).select("a", "b")


def match_songs(tracks: DataFrame) -> DataFrame:
    """The song of every track of ``tracks(track_id, name, artist_id, plays)``, one row per track.

    Tracks of one artist match if their titles' cores (see ``title_core``)
    hold the same digits in the same order and differ by at most one edit per
    ten full characters of the longer one. Matches are followed through other
    tracks. ``song_id`` is the song's smallest track id, ``versions`` its
    tracks and ``song_plays`` their plays. A track without an artist or with
    an empty core is a song of its own.
    """
    checkpoint_root(tracks.sparkSession)  # names the shared folder for checkpoints where none is named yet
    titles = tracks.select("track_id", "artist_id", "plays", title_core(F.col("name")).alias("core")).checkpoint()
    cores = (titles.where(F.col("artist_id").isNotNull() & (F.col("core") != "")).groupBy("artist_id", "core")
             .agg(F.min("track_id").alias("first"), F.count(F.lit(1)).alias("versions"), F.sum("plays").alias("plays"))
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    groups = communities(_near_titles(cores)).select(F.col("listener_id").alias("id"), "community")
    linked = cores.join(groups, on="id", how="left").withColumn("song", F.coalesce("community", "id"))
    songs = linked.groupBy("song").agg(F.min("first").alias("song_id"), F.sum("versions").alias("versions"), F.sum("plays").alias("song_plays"))
    known = linked.select("artist_id", "core", "song").join(songs, on="song").drop("song")
    return titles.join(known, on=["artist_id", "core"], how="left").select(
        "track_id", F.coalesce("song_id", "track_id").alias("song_id"), F.coalesce("versions", F.lit(1)).cast("bigint").alias("versions"),
        F.coalesce("song_plays", "plays").alias("song_plays"))
