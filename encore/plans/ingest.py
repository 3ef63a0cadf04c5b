"""Ingest jobs: landed responses and JSON Lines into the raw zone."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from encore.functions import columns
from encore.operators import ingest, landed
from encore.plans.inputs import LANDED, RAW, RESPONSES, raw_rows
from encore.schemas import RAW_PLAY_COLUMNS, RESPONSE_KEY
from encore.session import new_version, use_utc, work_dir
from encore.sinks.documents import write_snapshot_files
from encore.sinks.raw_zone import append_missing, read_raw_zone, write_raw_jsonl
from encore.sinks.tables import append_new, write_version
from encore.sources.tables import read_table


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return ingest.parse_responses(read_table(spark, folder, RESPONSES))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, LANDED)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses, one row per poll, with item counts and JSON validity."""
    return ingest.read_responses(_responses(spark, folder))


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every response's items array."""
    return ingest.explode_items(_responses(spark, folder))


def validate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every item checked against the collector's rules."""
    return ingest.validate_items(_responses(spark, folder))


def poll_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Item count and ok/empty/malformed status per landed response."""
    return ingest.poll_summary(_responses(spark, folder))


def flatten_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid response item as one flat raw play (the 15 collected
    fields, the listener and the poll's collection time)."""
    return ingest.flatten_items(_responses(spark, folder))


def primary_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Each response item's first-listed artist, the one the flat play keeps."""
    return ingest.first_artists(_responses(spark, folder))


def stamp_collection(spark: SparkSession, folder: str, at: datetime | None = None) -> DataFrame:
    """The flat plays of the landed responses, each poll stamped once: rows
    keep the response's collection time and only rows without one get
    ``at`` (or the run's time)."""
    return ingest.stamp_polls(flatten_plays(spark, folder), at)


def batch_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed response, the second-resolution stamp naming its files."""
    parsed = _responses(spark, folder)
    return parsed.select(
        "listener_id", "collection_timestamp",
        columns.batch_id(columns.parse_zoneless_utc("collection_timestamp")).alias("batch_id"),
    )


def played_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw row, the play date as the collector derives it: the first ten
    characters of the played_at text."""
    return raw_rows(spark, folder).select(
        "listener_id", "played_at", columns.played_date_text("played_at").alias("played_date"),
    )


def played_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw row, the two-character play hour taken from the played_at text."""
    return raw_rows(spark, folder).select(
        "listener_id", "played_at", columns.played_hour_text("played_at").alias("played_hour"),
    )


def collection_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw row, the zero-padded year, month and day folders its
    collection time files it under."""
    rows = raw_rows(spark, folder)
    instant = columns.parse_zoneless_utc("collection_timestamp")
    return rows.select("listener_id", "played_at", "collection_timestamp", *columns.collection_partitions(instant))


def to_json_line(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw row, the JSON Lines text the collector writes for it (nulls
    written out, non-ASCII text kept)."""
    return raw_rows(spark, folder).select(
        "listener_id", "played_at", columns.to_json_line(*RAW_PLAY_COLUMNS).alias("line"),
    )


def ingest_responses(spark: SparkSession, responses: DataFrame, root: str, on_error: str = "drop_item",
                     snapshots: str | None = None) -> DataFrame:
    """Flatten landed responses into the raw zone under ``root``.

    Valid items are appended as JSON Lines under collection-date folders;
    malformed items go to ``root/quarantine`` with their reason and each
    response's status to ``root/polls``. Each of the three takes only rows it
    lacks, so a rerun adds nothing, and a run after a stop between or within
    the writes completes them. With ``on_error="drop_response"`` one malformed
    item keeps its whole response out of the raw zone. With ``snapshots`` the
    responses kept are also written there as indented JSON arrays. Returns the raw zone's
    rows of the given responses.
    """
    if on_error not in ("drop_item", "drop_response"):
        raise ValueError(f"on_error must be 'drop_item' or 'drop_response', not {on_error!r}")
    zone = f"{root}/raw"
    parsed = ingest.parse_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = parsed if on_error == "drop_item" else ingest.whole_polls(parsed)
        append_missing(ingest.flatten_items(kept), zone)
        append_new(ingest.rejected_items(parsed), f"{root}/quarantine", [*RESPONSE_KEY, "position"])
        append_new(ingest.poll_summary(parsed), f"{root}/polls", RESPONSE_KEY)
        if snapshots:
            write_snapshot_files(ingest.snapshot_documents(kept, indented=True), snapshots)
    finally:
        parsed.unpersist()
    keys = parsed.select(*RESPONSE_KEY)
    return read_raw_zone(spark, zone).join(keys, on=RESPONSE_KEY, how="left_semi").select(*RAW_PLAY_COLUMNS)


def ingest_poll_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed responses into the job's raw zone (see ``ingest_responses``)."""
    use_utc(spark)
    root = work_dir(spark, folder, "ingest_poll_responses")
    return ingest_responses(spark, read_table(spark, folder, RESPONSES), root)


def collect_polls_parity(spark: SparkSession, folder: str) -> DataFrame:
    """The original collector's run: a poll with a malformed item is discarded whole.

    Kept polls go to the job's raw zone and, as indented JSON arrays, to its
    ``snapshots``. Its ``polls`` table tells each poll's status, and
    ``quarantine`` why a poll was discarded.
    """
    use_utc(spark)
    root = work_dir(spark, folder, "collect_polls_parity")
    responses = read_table(spark, folder, RESPONSES)
    plays = ingest_responses(spark, responses, root, on_error="drop_response", snapshots=f"{root}/snapshots/{new_version()}")
    discarded = spark.read.parquet(f"{root}/quarantine").select(*RESPONSE_KEY).distinct().count()
    print(f"collect_polls_parity: {discarded} polls discarded, reasons in {root}/quarantine")
    return plays


def snapshot_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll's valid records as one JSON array document, written as files
    in ``batch_id=/listener_id=`` folders and returned with the poll's key.

    The documents are stored as a table first, so that responses are parsed once."""
    root = work_dir(spark, folder, "snapshot_polls")
    docs = spark.read.parquet(write_version(ingest.snapshot_documents(_responses(spark, folder)), root, "documents"))
    write_snapshot_files(docs, f"{root}/{new_version()}")
    return docs


def scan_raw_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines with the fixed raw schema; bad lines kept in corrupt_record."""
    return landed.scan_lines(_lines(spark, folder))


def infer_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types derived from the landed lines."""
    return landed.infer_schema(_lines(spark, folder))


def resolve_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines conformed to the raw schema, recovering quoted numbers."""
    return landed.resolve_drift(_lines(spark, folder))


def write_raw_jsonl_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw rows as a JSON Lines zone and read it back."""
    zone = f"{work_dir(spark, folder, 'write_raw_jsonl')}/{RAW}-{new_version()}"
    write_raw_jsonl(raw_rows(spark, folder), zone)
    return read_raw_zone(spark, zone)


