"""Typing, rejection and deduplication of raw plays.

The collector re-delivers the same play in every poll whose 50-play window
still reaches it, so the raw zone holds many copies of one play. A play is
identified by ``(listener_id, played_at)``; the copy collected first is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import parse_instant, parse_release_date, parse_zoneless_utc
from encore.schemas import CLEAN_PLAY_COLUMNS, PLAY_KEY

REASON_NULL = "played_at_null"
REASON_INVALID = "played_at_invalid"


def reject_reason(played_at: Column | str = "played_at") -> Column:
    """Why a raw row cannot be typed, or null when it can."""
    c = F.col(played_at) if isinstance(played_at, str) else played_at
    return (
        F.when(c.isNull(), F.lit(REASON_NULL))
        .when(parse_instant(c).isNull(), F.lit(REASON_INVALID))
    )


def typed_columns(instant: str = "_played_at") -> list[Column]:
    """The raw columns cast to the clean schema, given the parsed instant column."""
    ts = F.col(instant)
    return [
        F.col("listener_id").cast("bigint").alias("listener_id"),
        F.col("track_id"),
        F.col("name"),
        F.col("artist"),
        ts.alias("played_at"),
        F.col("album"),
        F.col("duration_ms").cast("bigint").alias("duration_ms"),
        F.col("popularity").cast("int").alias("popularity"),
        F.col("explicit").cast("boolean").alias("explicit"),
        F.col("artist_id"),
        F.col("album_id"),
        parse_release_date("release_date").alias("release_date"),
        F.col("total_tracks").cast("int").alias("total_tracks"),
        F.to_date(ts).alias("played_date"),
        F.hour(ts).cast("int").alias("played_hour"),
        parse_zoneless_utc("collection_timestamp").alias("collection_timestamp"),
    ]


def with_instant(raw: DataFrame, instant: str = "_played_at") -> DataFrame:
    """Raw rows with played_at parsed once into column ``instant``."""
    return raw.withColumn(instant, parse_instant("played_at"))


def type_plays(raw: DataFrame) -> DataFrame:
    """Raw rows that can be typed, cast to the clean schema.

    played_at becomes an instant (rows without one are left out, see
    ``quarantine_plays``); date and hour are recomputed from it in UTC; the
    release date is padded or nulled; the collection-date folders are dropped.
    The instant is parsed once per row.
    """
    return with_instant(raw).where(F.col("_played_at").isNotNull()).select(*typed_columns())


def quarantine_plays(raw: DataFrame) -> DataFrame:
    """Raw rows that typing rejects, with the reason, every copy kept."""
    return (
        raw.withColumn("reason", reject_reason("played_at"))
        .where(F.col("reason").isNotNull())
        .select("listener_id", "track_id", "played_at", "collection_timestamp",
                "year", "month", "day", "reason")
    )


def dedup_plays(
    plays: DataFrame,
    keys: Sequence[str] = PLAY_KEY,
    keep: str = "earliest",
) -> DataFrame:
    """One whole row per key.

    ``keep="earliest"`` keeps the copy with the earliest collection time and
    breaks ties on the remaining columns in table order, nulls first, so the
    result does not depend on row order or partitioning. It is an
    aggregation, so copies in the same input split collapse before the
    shuffle and a key with very many copies never lands whole in one task.
    ``keep="any"`` keeps an arbitrary copy, like ``dropDuplicates``.
    """
    keys = list(keys)
    if keep == "any":
        return plays.dropDuplicates(keys)
    if keep != "earliest":
        raise ValueError(f"keep must be 'earliest' or 'any', not {keep!r}")
    columns = plays.columns
    rest = [c for c in columns if c not in keys and c != "collection_timestamp"]
    order = ["collection_timestamp"] + rest if "collection_timestamp" in columns else rest
    best = F.min(F.struct(*order)).alias("_best")
    return plays.groupBy(*keys).agg(best).select(
        *[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns]
    )


def clean_plays(raw: DataFrame) -> DataFrame:
    """Type the raw rows and keep the earliest copy of each play."""
    return dedup_plays(type_plays(raw)).select(*CLEAN_PLAY_COLUMNS)


def join_by_key(rows: DataFrame, known: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Keep the rows whose key ``known`` holds (``left_semi``) or lacks (``left_anti``); a null matches a null."""
    held = known.select(*(F.col(k).alias(f"_known_{k}") for k in keys))
    return rows.join(held, on=[F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in keys], how=how)


def new_plays(candidates: DataFrame, history: DataFrame, keys: Sequence[str] = PLAY_KEY) -> DataFrame:
    """Candidate plays whose key the history does not hold; a null listener is one listener."""
    return join_by_key(candidates, history, keys, "left_anti")


def missing_plays(copies: DataFrame, history: DataFrame, keys: Sequence[str] = PLAY_KEY) -> DataFrame:
    """The earliest copy (see ``dedup_plays``) of every play that the history does not hold.

    The history's keys are grouped together with the copies, so the copies are
    shuffled once, and only where they stay whole plays after folding.
    """
    keys = list(keys)
    rest = [c for c in copies.columns if c not in keys and c != "collection_timestamp"]
    rows = copies.select(*keys, F.struct("collection_timestamp", *rest).alias("_copy"), F.lit(False).alias("_held")).unionByName(
        history.select(*keys, F.lit(None).alias("_copy"), F.lit(True).alias("_held")))
    best = rows.groupBy(*keys).agg(F.min("_copy").alias("_best"), F.max("_held").alias("_held")).where(~F.col("_held"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in copies.columns])


def merge_copies(history: DataFrame, copies: DataFrame) -> DataFrame:
    """The history with the earliest copy of every play it lacks appended; stored rows are never changed."""
    return history.unionByName(missing_plays(copies.select(*history.columns), history))


def merge_plays(history: DataFrame, candidates: DataFrame, keys: Sequence[str] = PLAY_KEY) -> DataFrame:
    """The history with every candidate play it lacks appended.

    Stored rows are never changed, even where a candidate holds another copy
    of the same play, so merging the same candidates again changes nothing.
    """
    cols = history.columns
    added = new_plays(candidates.select(*cols), history, keys)
    return history.select(*cols).unionByName(added)


def dedup_by_text(raw: DataFrame, column: str = "played_at") -> DataFrame:
    """One arbitrary row per distinct text value of one column, untyped.

    This is the original single-listener cleaning: copies spelled
    differently stay apart, plays of different listeners at the same text
    collide, and all null values form one group.
    """
    return raw.dropDuplicates([column])


def dedup_audit(raw: DataFrame, keys: Sequence[str] = PLAY_KEY) -> DataFrame:
    """Rows in, rejected, out and folded away by cleaning, in one pass."""
    ts = parse_instant("played_at")
    key = F.when(ts.isNotNull(), F.struct(*[ts if k == "played_at" else F.col(k) for k in keys]))
    return raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(ts.isNull()).alias("rows_rejected"),
        F.count_distinct(key).alias("rows_out"),
    ).select(
        "rows_in", "rows_rejected", "rows_out",
        (F.col("rows_in") - F.col("rows_rejected") - F.col("rows_out")).alias("rows_removed"),
    )
