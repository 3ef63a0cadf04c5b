"""Column expressions shared by the operators."""

from encore.functions.columns import (
    batch_id,
    collection_partitions,
    iso_weekday,
    month_start,
    parse_instant,
    parse_release_date,
    parse_zoneless_utc,
    played_date_text,
    played_hour_text,
    primary_artist,
    report_week_start,
    stamp_collection,
    to_json_line,
    week_start,
)

__all__ = [
    "batch_id",
    "collection_partitions",
    "iso_weekday",
    "month_start",
    "parse_instant",
    "parse_release_date",
    "parse_zoneless_utc",
    "played_date_text",
    "played_hour_text",
    "primary_artist",
    "report_week_start",
    "stamp_collection",
    "to_json_line",
    "week_start",
]
