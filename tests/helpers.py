"""Building small DataFrames and comparing results in tests."""

from __future__ import annotations

import datetime
import decimal
import math

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import CLEAN_PLAY_SCHEMA, RAW_ZONE_COLUMNS, RAW_ZONE_SCHEMA

UTC = datetime.timezone.utc


def ts(text: str | None) -> datetime.datetime | None:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``; null from null."""
    return None if text is None else datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw-zone rows; missing fields are null, folders default to the collection date."""
    full = []
    for r in rows:
        r = dict(r)
        ct = r.get("collection_timestamp")
        if ct and "year" not in r:
            r["year"], r["month"], r["day"] = ct[0:4], ct[5:7], ct[8:10]
        full.append(tuple(r.get(c) for c in RAW_ZONE_COLUMNS))
    return spark.createDataFrame(full, RAW_ZONE_SCHEMA)


def play(listener_id: int, played_at: str, track_id: str | None = "t1", **extra) -> dict:
    """A raw play with sensible defaults."""
    base = {
        "listener_id": listener_id, "track_id": track_id, "name": f"name-{track_id}", "artist": "a",
        "played_at": played_at, "album": "al", "duration_ms": 180000, "popularity": 50, "explicit": False,
        "artist_id": "ar1", "album_id": "alb1", "release_date": "2020-01-01", "total_tracks": 10,
        "played_date": played_at[:10] if played_at else None,
        "played_hour": played_at[11:13] if played_at else None,
        "collection_timestamp": "2025-09-07T06:00:00",
    }
    base.update(extra)
    return base


def clean_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Clean plays; ``played_at`` and ``collection_timestamp`` given as text in UTC."""
    out = []
    for r in rows:
        at = ts(r["played_at"])
        values = {
            "listener_id": 1, "track_id": "t1", "name": "n", "artist": "a", "album": "al",
            "duration_ms": 60000, "popularity": 50, "explicit": False, "artist_id": "ar1", "album_id": "alb1",
            "release_date": datetime.date(2020, 1, 1), "total_tracks": 10,
            "played_date": at.date(), "played_hour": at.hour,
            "collection_timestamp": ts(r.get("collection_timestamp", "2025-12-31 00:00:00")),
        }
        values.update({k: v for k, v in r.items() if k not in ("played_at", "collection_timestamp")})
        values["played_at"] = at
        out.append(tuple(values[f.name] for f in CLEAN_PLAY_SCHEMA.fields))
    return spark.createDataFrame(out, CLEAN_PLAY_SCHEMA)


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def canonical_rows(records) -> list[tuple]:
    """Rows as sorted tuples of comparable values (floats to 9 digits, UTC times)."""
    return sorted((tuple(canon(x) for x in r) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))
