"""Scalar column functions: parsing, time buckets and JSON serialisation.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time functions assume the session time zone is UTC (see
``encore.session.use_utc``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with an optional fraction (1 to 9 digits) and a zone
# (``Z`` or an offset such as ``+02:00``).
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Release dates come as year, year-month or full date.
RELEASE_DATE_REGEX = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"

# Second-resolution stamp that names a poll's files.
BATCH_ID_PATTERN = "yyyyMMdd_HHmmss"

# Zoneless ISO text the collector writes for its own clock.
ZONELESS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text such as ``2025-09-04T12:33:44.534Z`` as a timestamp.

    ``...05Z`` and ``...05.000Z`` give the same instant. Anything that is not
    a complete ISO-8601 instant with a zone, including empty text, is null.
    """
    return F.try_to_timestamp(_col(c), F.lit(ISO_INSTANT_PATTERN))


def parse_zoneless_utc(c: Column | str) -> Column:
    """Zoneless ISO text (the collector's clock) read as a UTC timestamp.

    Text that already carries a zone is honoured.
    """
    c = _col(c)
    return F.coalesce(
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(ISO_INSTANT_PATTERN)),
        parse_instant(c),
    )


def parse_release_date(c: Column | str) -> Column:
    """Album release date as a date.

    ``yyyy-MM-dd`` is kept, ``yyyy-MM`` and ``yyyy`` are padded with ``01``.
    Anything else, an impossible date, or year ``0000`` gives null.
    """
    c = _col(c)
    padded = (
        F.when(F.length(c) == 4, F.concat(c, F.lit("-01-01")))
        .when(F.length(c) == 7, F.concat(c, F.lit("-01")))
        .otherwise(c)
    )
    valid_shape = c.rlike(RELEASE_DATE_REGEX) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(valid_shape, F.try_to_date(padded, "yyyy-MM-dd"))


def primary_artist(artists: Column | str) -> Column:
    """First element of an artists array; null for a null or empty array."""
    return F.get(_col(artists), 0)


def played_date_text(played_at: Column | str) -> Column:
    """Characters 1-10 of the played_at text, as the collector derives them."""
    return F.substring(_col(played_at), 1, 10)


def played_hour_text(played_at: Column | str) -> Column:
    """Characters 12-13 of the played_at text, such as ``"09"``."""
    return F.substring(_col(played_at), 12, 2)


def stamp_collection(at: datetime | None = None) -> Column:
    """The collection time as zoneless ISO text (microseconds).

    One instant per poll: pass ``at`` to fix it, otherwise the query's
    current time is used (the same for every row of the query).
    """
    ts = F.lit(at) if at is not None else F.current_timestamp()
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def collection_partitions(ts: Column | str) -> list[Column]:
    """Zero-padded ``year``, ``month`` and ``day`` text of a timestamp."""
    ts = _col(ts)
    return [
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"),
    ]


def batch_id(ts: Column | str) -> Column:
    """The poll's second-resolution stamp, ``yyyyMMdd_HHmmss``."""
    return F.date_format(_col(ts), BATCH_ID_PATTERN)


def to_json_line(*cols: str) -> Column:
    """One JSON object per row: nulls written out, non-ASCII unescaped."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def week_start(ts: Column | str) -> Column:
    """Monday of the ISO week holding the instant, as a date."""
    return F.to_date(F.date_trunc("week", _col(ts)))


def month_start(ts: Column | str) -> Column:
    """First day of the month holding the instant, as a date."""
    return F.to_date(F.date_trunc("month", _col(ts)))


def report_week_start(ts: Column | str) -> Column:
    """Start of the report week holding the instant.

    Report weeks start on Sunday at 06:00 UTC, when the weekly poll runs,
    and last seven days; Sunday 05:59:59.999 belongs to the week before.
    """
    shifted = _col(ts) - F.expr("INTERVAL 6 HOURS") + F.expr("INTERVAL 1 DAY")
    return F.date_trunc("week", shifted) - F.expr("INTERVAL 1 DAY") + F.expr("INTERVAL 6 HOURS")
