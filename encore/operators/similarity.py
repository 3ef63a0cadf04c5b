"""Taste similarity: artists that share fans, and listener taste segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root


def artist_plays(plays: DataFrame) -> DataFrame:
    """Plays per listener and artist, with the smallest name the artist has there."""
    return plays.where(F.col("artist_id").isNotNull()).groupBy("listener_id", "artist_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("artist").alias("artist"))


def fans(plays: DataFrame, min_plays: int = 3) -> DataFrame:
    """(listener_id, artist_id) pairs where the listener played the artist at least ``min_plays`` times."""
    return artist_plays(plays).where(F.col("n") >= min_plays).select("listener_id", "artist_id")


# Artists of one listener that a task pairs with all the others.
PART_ARTISTS = 64


def artist_co_listening(plays: DataFrame, min_plays: int = 3, min_shared: int = 5,
                        part_artists: int = PART_ARTISTS) -> DataFrame:
    """Pairs of artists with at least ``min_shared`` common fans, and their Jaccard index.

    Artists with fewer fans than ``min_shared`` cannot be in such a pair and
    are dropped first. Every listener adds the pairs of their own artists to a
    partial count. The pairs of a listener are dealt out: one side of the join
    is split into parts of about ``part_artists`` artists, the other is copied
    to each part, so a listener with very many artists is spread over tasks.
    """
    return paired_artists(fans(plays, min_plays), min_shared, part_artists)


def paired_artists(fan: DataFrame, min_shared: int = 5, part_artists: int = PART_ARTISTS) -> DataFrame:
    """``artist_co_listening`` from the fans of each artist."""
    reach = fan.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    eligible = fan.join(reach.where(F.col("listeners") >= min_shared), on="artist_id", how="left_semi")
    parts = eligible.groupBy("listener_id").agg(F.ceil(F.count(F.lit(1)) / part_artists).alias("parts"))
    dealt = eligible.join(parts, on="listener_id")
    a = dealt.select("listener_id", F.pmod(F.xxhash64("artist_id"), "parts").alias("part"), F.col("artist_id").alias("artist_a"))
    b = dealt.select("listener_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                     F.col("artist_id").alias("artist_b"))
    shared = (
        a.join(b, on=["listener_id", "part"]).where(F.col("artist_a") < F.col("artist_b"))
        .groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("shared_listeners"))
        .where(F.col("shared_listeners") >= min_shared)
    )

    ra = reach.select(F.col("artist_id").alias("artist_a"), F.col("listeners").alias("listeners_a"))
    rb = reach.select(F.col("artist_id").alias("artist_b"), F.col("listeners").alias("listeners_b"))
    union = F.col("listeners_a") + F.col("listeners_b") - F.col("shared_listeners")
    return shared.join(ra, on="artist_a").join(rb, on="artist_b").select(
        "artist_a", "artist_b", "shared_listeners", "listeners_a", "listeners_b",
        (F.col("shared_listeners") / union).cast("double").alias("jaccard"),
    )


# Fans of one artist that a task joins with the artist's pairs.
PART_FANS = 4096


def recommend_artists(counts: DataFrame, min_plays: int = 3, min_shared: int = 5, k: int = 10,
                      part_fans: int = PART_FANS) -> DataFrame:
    """Up to ``k`` artists each listener never played, by the artist they are a fan of.

    ``counts`` is what ``artist_plays`` returns. An unheard artist's score is
    the highest Jaccard index of a pair it makes with one of the listener's
    artists. Each of these offers its ``k`` best unheard partners only, since
    no other can be among the listener's ``k`` best. A widely loved artist's
    fans are dealt into parts, and the artist's partners are copied to each.
    """
    checkpoint_root(counts.sparkSession)
    # numbered in the order of their ids, so that ties may be decided by number
    names = counts.groupBy("artist_id").agg(F.min("artist").alias("artist")).orderBy("artist_id").withColumn(
        "number", F.monotonically_increasing_id()).checkpoint()
    played = counts.join(names.select("artist_id", "number"), on="artist_id").select("listener_id", "number", "n")
    fan = played.where(F.col("n") >= min_plays).select("listener_id", F.col("number").alias("artist_id"))
    partners = paired_artists(fan, min_shared).select("jaccard", F.explode(F.array(
        F.struct(F.col("artist_a").alias("liked"), F.col("artist_b").alias("other"), F.col("listeners_a").alias("listeners")),
        F.struct(F.col("artist_b").alias("liked"), F.col("artist_a").alias("other"), F.col("listeners_b").alias("listeners")),
    )).alias("p")).groupBy("p.liked").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("jaccard")).alias("less"), "p.other"))).alias("best"),
        F.ceil(F.max("p.listeners") / part_fans).cast("long").alias("parts")).checkpoint()
    likes = F.when(F.col("n") >= min_plays, F.when(F.col("parts").isNotNull(), F.struct("number", "parts")))
    asked = (
        played.join(partners.select(F.col("liked").alias("number"), "parts"), on="number", how="left")
        .groupBy("listener_id").agg(F.collect_list("number").alias("heard"), F.collect_list(likes).alias("likes"))
        .select("listener_id", "heard", F.explode("likes").alias("like"))
        .select("listener_id", "heard", F.col("like.number").alias("liked"), F.pmod(F.xxhash64("listener_id"), "like.parts").alias("part"))
    )
    copied = partners.select("liked", F.col("best.other").alias("others"), F.col("best.less").alias("less"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    near = F.slice("others", F.lit(1), F.size("heard") + k)  # at most all heard ones come before the k
    offered = asked.join(copied, on=["liked", "part"]).select(
        "listener_id", "liked", "others", "less", F.explode(F.slice(F.array_except(near, "heard"), 1, k)).alias("number"))
    best = (
        offered.select("listener_id", "liked", "number", F.expr("element_at(less, cast(array_position(others, number) AS int))").alias("less"))
        .groupBy("listener_id", "number").agg(F.min(F.struct("less", "liked")).alias("best"))
    )
    order = Window.partitionBy("listener_id").orderBy("best.less", "number")
    because = names.select(F.col("number").alias("liked"), F.col("artist_id").alias("because_artist_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("listener_id", "rank", "number", (-F.col("best.less")).alias("score"), F.col("best.liked").alias("liked"))
            .join(names, on="number").join(because, on="liked")
            .select("listener_id", "rank", "artist_id", "artist", "score", "because_artist_id"))


def taste_features(plays: DataFrame, dimensions: int = 64) -> DataFrame:
    """Each listener's artist shares folded into a fixed-size vector.

    Artist ids are hashed into ``dimensions`` buckets and the shares of the
    artists in a bucket are added, so every listener's profile has the same
    bounded size whatever the catalogue's size.
    """
    bucket = F.pmod(F.xxhash64("artist_id"), F.lit(dimensions)).cast("int")
    per_bucket = (
        plays.where(F.col("artist_id").isNotNull())
        .groupBy("listener_id", bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    )
    profile = per_bucket.groupBy("listener_id").agg(
        F.map_from_entries(F.collect_list(F.struct("b", "n"))).alias("m"), F.sum("n").alias("total")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(dimensions - 1)),
        lambda i: (F.coalesce(F.element_at("m", i), F.lit(0)) / F.col("total")).cast("double"),
    )
    return profile.select("listener_id", dense.alias("shares"), array_to_vector(dense).alias("features"))


def taste_clusters(plays: DataFrame, k: int = 8, dimensions: int = 64, seed: int = 7) -> DataFrame:
    """Taste segments: k-means over the listeners' hashed artist-share profiles.

    Returns each listener's segment, the segment's size and the listener's
    most played artist (ties to the smaller id). With fewer distinct
    profiles than ``k``, the model has fewer segments. k-means reads the
    profiles many times, so they are stored first.
    """
    checkpoint_root(plays.sparkSession)
    features = taste_features(plays, dimensions).checkpoint()
    if features.isEmpty():
        segments = features.select("listener_id", F.lit(0).alias("segment"))
    else:
        # the block solver fails where there are fewer centres than k
        model = KMeans(k=k, seed=seed, solver="row", featuresCol="features", predictionCol="segment").fit(features)
        segments = model.transform(features).select("listener_id", F.col("segment").cast("int").alias("segment"))
    favourite = (
        plays.where(F.col("artist_id").isNotNull())
        .groupBy("listener_id").agg(F.mode("artist_id", deterministic=True).alias("top_artist_id"))
    )
    size = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_listeners"))
    return segments.join(size, on="segment").join(favourite, on="listener_id", how="left").select(
        "listener_id", "segment", "segment_listeners", "top_artist_id"
    )
