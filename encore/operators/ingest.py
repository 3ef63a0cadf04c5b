"""From landed API responses to flat raw plays.

A response body is parsed once into Spark's variant type. Variant access
tells a missing key (SQL null) from a JSON null (a variant null), which the
collector's rules need: a missing key makes an item malformed, a null leaf
does not. Items are checked and flattened with higher-order functions on
the items array, so one response never needs a shuffle or a group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import (
    batch_id, parse_zoneless_utc, played_date_text, played_hour_text, primary_artist, stamp_collection,
)
from encore.schemas import RAW_PLAY_COLUMNS, RESPONSE_KEY

# Keys an item must carry (a null value is fine) for the flat fields to be read.
REQUIRED_KEYS = [
    "$.track.id", "$.track.name", "$.track.duration_ms", "$.track.popularity", "$.track.explicit",
    "$.track.artists[0].id", "$.track.artists[0].name",
    "$.track.album.id", "$.track.album.name", "$.track.album.release_date", "$.track.album.total_tracks",
]

# Flat raw fields taken from an item: (column, path, type).
ITEM_FIELDS = [
    ("track_id", "$.track.id", "string"),
    ("name", "$.track.name", "string"),
    ("artist", "$.track.artists[0].name", "string"),
    ("played_at", "$.played_at", "string"),
    ("album", "$.track.album.name", "string"),
    ("duration_ms", "$.track.duration_ms", "bigint"),
    ("popularity", "$.track.popularity", "int"),
    ("explicit", "$.track.explicit", "boolean"),
    ("artist_id", "$.track.artists[0].id", "string"),
    ("album_id", "$.track.album.id", "string"),
    ("release_date", "$.track.album.release_date", "string"),
    ("total_tracks", "$.track.album.total_tracks", "int"),
]

STATUS_OK, STATUS_EMPTY, STATUS_MALFORMED = "ok", "empty", "malformed"


def _get(v: Column, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(v, path, kind)


def _absent_or_null(v: Column, path: str) -> Column:
    value = _get(v, path)
    return value.isNull() | F.is_variant_null(value)


def item_reason(item: Column) -> Column:
    """The first rule an item breaks, or null when it is valid."""
    artists = _get(item, "$.track.artists", "array<variant>")
    missing = F.lit(False)
    for path in REQUIRED_KEYS:
        missing = missing | _get(item, path).isNull()
    return (
        F.when(_absent_or_null(item, "$.track"), F.lit("track_null"))
        .when(_absent_or_null(item, "$.played_at"), F.lit("played_at_null"))
        .when(artists.isNull() | (F.size(artists) == 0), F.lit("artists_empty"))
        .when(_absent_or_null(item, "$.track.album"), F.lit("album_null"))
        .when(missing, F.lit("missing_key"))
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response with its parsed body and checked items.

    Adds ``valid_json``, ``items`` (array of variants, null when absent, null
    or not an array) and ``checked`` (array of ``{item, reason}``).
    """
    v = F.try_parse_json("body")
    return (
        responses.dropDuplicates(RESPONSE_KEY)
        .withColumn("_v", v)
        .withColumn("valid_json", F.col("_v").isNotNull())
        .withColumn("items", _get(F.col("_v"), "$.items", "array<variant>"))
        .withColumn("checked", F.transform("items", lambda x: F.struct(x.alias("item"), item_reason(x).alias("reason"))))
        .drop("_v")
    )


def _n_items() -> Column:
    return F.when(F.col("items").isNotNull(), F.size("items"))


def read_responses(parsed: DataFrame) -> DataFrame:
    """One row per poll: typed collection time, body, item count and JSON validity."""
    return parsed.select(
        "listener_id", parse_zoneless_utc("collection_timestamp").alias("collection_timestamp"),
        "body", _n_items().cast("int").alias("n_items"), "valid_json",
    )


def explode_items(parsed: DataFrame) -> DataFrame:
    """One row per element of items with its 0-based position, before flattening."""
    artists = _get(F.col("item"), "$.track.artists", "array<variant>")
    return parsed.select("listener_id", "collection_timestamp", F.posexplode("items").alias("position", "item")).select(
        "listener_id", "collection_timestamp", F.col("position").cast("int").alias("position"),
        _get(F.col("item"), "$.played_at", "string").alias("played_at"),
        _get(F.col("item"), "$.track.id", "string").alias("track_id"),
        F.when(artists.isNotNull(), F.size(artists)).cast("int").alias("n_artists"),
    )


def first_artists(parsed: DataFrame) -> DataFrame:
    """Per item: its position and the name and id of its first-listed artist.

    The collector keeps only the first artist of a track; an item without
    artists gets nulls.
    """
    first = primary_artist(_get(F.col("item"), "$.track.artists", "array<variant>"))
    return parsed.select("listener_id", "collection_timestamp", F.posexplode("items").alias("position", "item")).select(
        "listener_id", "collection_timestamp", F.col("position").cast("int").alias("position"),
        _get(F.col("item"), "$.track.id", "string").alias("track_id"),
        _get(first, "$.name", "string").alias("artist"),
        _get(first, "$.id", "string").alias("artist_id"),
    )


def stamp_polls(plays: DataFrame, at: datetime | None = None) -> DataFrame:
    """Give rows without a collection time one stamp for the whole poll.

    Rows that carry a collection time keep it; the others get ``at`` (or
    the query's current time) as zoneless ISO text, the same for every row.
    """
    return plays.withColumn(
        "collection_timestamp", F.coalesce(F.col("collection_timestamp"), stamp_collection(at))
    )


def validate_items(parsed: DataFrame) -> DataFrame:
    """Every item with its reason, validity and whether its whole response is valid."""
    response_valid = F.forall("checked", lambda c: c["reason"].isNull())
    return parsed.select(
        "listener_id", "collection_timestamp", response_valid.alias("response_valid"),
        F.posexplode("checked").alias("position", "c"),
    ).select(
        "listener_id", "collection_timestamp", F.col("position").cast("int").alias("position"),
        F.col("c.reason").isNull().alias("valid"), F.col("c.reason").alias("reason"), "response_valid",
    )


def whole_polls(parsed: DataFrame) -> DataFrame:
    """The responses without a malformed item."""
    return parsed.where(F.forall(F.coalesce(F.col("checked"), F.array()), lambda c: c["reason"].isNull()))


def poll_summary(parsed: DataFrame) -> DataFrame:
    """Per response: item count and status ok, empty or malformed."""
    n = F.when(F.col("valid_json"), F.coalesce(_n_items(), F.lit(0)))
    bad_item = F.exists(F.coalesce(F.col("checked"), F.array()), lambda c: c["reason"].isNotNull())
    status = (
        F.when(~F.col("valid_json") | bad_item, F.lit(STATUS_MALFORMED))
        .when(n == 0, F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_OK))
    )
    return parsed.select("listener_id", "collection_timestamp", n.cast("int").alias("n_items"), status.alias("status"))


def _flat_struct(item: Column, collection_timestamp: Column, listener_id: Column) -> Column:
    values = {name: _get(item, path, kind) for name, path, kind in ITEM_FIELDS}
    values["listener_id"] = listener_id
    values["played_date"] = played_date_text(values["played_at"])
    values["played_hour"] = played_hour_text(values["played_at"])
    values["collection_timestamp"] = collection_timestamp
    return F.struct(*[values[c].alias(c) for c in RAW_PLAY_COLUMNS])


def good_items_array(parsed: DataFrame) -> Column:
    """The response's valid items as flat raw-play structs, newest first."""
    good = F.filter("checked", lambda c: c["reason"].isNull())
    return F.transform(good, lambda c: _flat_struct(c["item"], F.col("collection_timestamp"), F.col("listener_id")))


def flatten_items(parsed: DataFrame) -> DataFrame:
    """One flat raw play per valid item (guests never appear; the first artist is kept)."""
    return parsed.select(F.explode(good_items_array(parsed)).alias("p")).select("p.*")


def rejected_items(parsed: DataFrame) -> DataFrame:
    """Malformed items: listener, collection time, position and reason."""
    return validate_items(parsed).where(~F.col("valid")).select(
        "listener_id", "collection_timestamp", "position", "reason"
    )


def snapshot_documents(parsed: DataFrame, indented: bool = False) -> DataFrame:
    """Per response with a valid item: its flat records as one JSON array.

    Nulls are written out and non-ASCII text is kept as it is. ``indented``
    documents have a line per field.
    """
    good = good_items_array(parsed)
    return parsed.where(F.exists("checked", lambda c: c["reason"].isNull())).select(
        "listener_id", "collection_timestamp",
        batch_id(parse_zoneless_utc("collection_timestamp")).alias("batch_id"),
        F.to_json(good, {"ignoreNullFields": "false", "pretty": str(indented).lower()}).alias("snapshot"),
    )
