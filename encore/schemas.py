"""Schemas of the shapes a play passes through."""

from pyspark.sql import types as T

# Flat play as the collector writes it to JSON Lines, plus the listener.
RAW_PLAY_FIELDS = [
    ("listener_id", T.LongType()),
    ("track_id", T.StringType()),
    ("name", T.StringType()),
    ("artist", T.StringType()),
    ("played_at", T.StringType()),
    ("album", T.StringType()),
    ("duration_ms", T.LongType()),
    ("popularity", T.IntegerType()),
    ("explicit", T.BooleanType()),
    ("artist_id", T.StringType()),
    ("album_id", T.StringType()),
    ("release_date", T.StringType()),
    ("total_tracks", T.IntegerType()),
    ("played_date", T.StringType()),
    ("played_hour", T.StringType()),
    ("collection_timestamp", T.StringType()),
]
RAW_PLAY_COLUMNS = [name for name, _ in RAW_PLAY_FIELDS]
RAW_PLAY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RAW_PLAY_FIELDS])

# Collection-date folders of the raw zone, zero-padded text.
PARTITION_COLUMNS = ["year", "month", "day"]
RAW_ZONE_SCHEMA = T.StructType(
    RAW_PLAY_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS]
)
RAW_ZONE_COLUMNS = RAW_PLAY_COLUMNS + PARTITION_COLUMNS

# Typed, deduplicated play.
CLEAN_PLAY_FIELDS = [
    ("listener_id", T.LongType()),
    ("track_id", T.StringType()),
    ("name", T.StringType()),
    ("artist", T.StringType()),
    ("played_at", T.TimestampType()),
    ("album", T.StringType()),
    ("duration_ms", T.LongType()),
    ("popularity", T.IntegerType()),
    ("explicit", T.BooleanType()),
    ("artist_id", T.StringType()),
    ("album_id", T.StringType()),
    ("release_date", T.DateType()),
    ("total_tracks", T.IntegerType()),
    ("played_date", T.DateType()),
    ("played_hour", T.IntegerType()),
    ("collection_timestamp", T.TimestampType()),
]
CLEAN_PLAY_COLUMNS = [name for name, _ in CLEAN_PLAY_FIELDS]
CLEAN_PLAY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CLEAN_PLAY_FIELDS])

# The seven columns of the documented processed table.
PROCESSED_COLUMNS = [
    "track_id", "name", "artist", "played_at", "duration_ms", "popularity", "release_date",
]

# A play is identified by its listener and the instant it started.
PLAY_KEY = ["listener_id", "played_at"]

# One line of a landed JSON Lines file, with the file it came from.
LANDED_LINE_SCHEMA = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
LANDED_SOURCE_COLUMNS = ["year", "month", "day", "file_name", "line_no"]

# A landed API response: one row per poll, the body as JSON text.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("collection_timestamp", T.StringType()),
    T.StructField("body", T.StringType()),
])
RESPONSE_KEY = ["listener_id", "collection_timestamp"]
