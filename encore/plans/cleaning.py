"""Cleaning jobs: the raw zone into the clean table, and the reports around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.operators import cleaning, quality
from encore.operators.approx import approx_clean_row_count as approx_rows
from encore.plans.inputs import RAW, cleaned_raw, raw_rows, stored_history
from encore.schemas import CLEAN_PLAY_COLUMNS, CLEAN_PLAY_SCHEMA, RAW_ZONE_COLUMNS
from encore.session import work_dir
from encore.sinks.tables import path_exists, publish, write_version
from encore.sources.catalog import DEFAULT_DATABASE, register_table
from encore.sources.tables import table_path


def clean_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw zone, quarantine what cannot be typed, keep the earliest
    copy of every play and store the result as the clean Parquet table.

    The counts are observed while the clean table is written, so cleaning
    is one pass over the raw rows; the quarantine is a second, narrow pass
    that reads only the few columns it keeps.
    Raw and clean tables are registered in the catalog and the clean schema
    is printed. Returns the stored table.
    """
    root = work_dir(spark, folder, "clean_raw_history")
    raw = raw_rows(spark, folder)
    rejected = cleaning.quarantine_plays(raw)
    quarantine_path = write_version(rejected, root, "quarantine")

    counts = Observation("clean_raw_history")
    observed = raw.observe(
        counts,
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(cleaning.reject_reason("played_at").isNotNull()).alias("rows_rejected"),
    )
    out = Observation("clean_raw_history_out")
    clean = cleaning.clean_plays(observed).observe(out, F.count(F.lit(1)).alias("rows_out"))
    clean_path = write_version(clean, root, "clean")
    stats = {**counts.get, **out.get}
    stats["rows_removed"] = stats["rows_in"] - stats["rows_rejected"] - stats["rows_out"]
    print(f"clean_raw_history: {stats}; quarantine at {quarantine_path}")

    register_table(spark, DEFAULT_DATABASE, "raw", table_path(folder, RAW))
    register_table(spark, DEFAULT_DATABASE, "clean", clean_path)
    stored = spark.read.parquet(clean_path)
    stored.printSchema()
    return stored


def clean_raw_history_parity(spark: SparkSession, folder: str) -> DataFrame:
    """The original single-listener cleaning: one arbitrary row per played_at
    text, untyped. Written as Parquet; row counts before and after are logged."""
    root = work_dir(spark, folder, "clean_raw_history_parity")
    raw = raw_rows(spark, folder)
    before = Observation("parity_in")
    after = Observation("parity_out")
    deduped = cleaning.dedup_by_text(raw.observe(before, F.count(F.lit(1)).alias("rows"))).observe(
        after, F.count(F.lit(1)).alias("rows")
    )
    path = write_version(deduped, root, "clean")
    print(f"clean_raw_history_parity: {before.get['rows']} rows in, {after.get['rows']} rows out")
    return spark.read.parquet(path).select(*RAW_ZONE_COLUMNS)


def type_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row that can be typed, cast to the clean schema, copies kept."""
    return cleaning.type_plays(raw_rows(spark, folder))


def dedup_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The typed raw rows with one whole row per play, the earliest collected."""
    return cleaned_raw(spark, folder)


def write_clean_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated raw plays as a clean Parquet table and read
    it back. Each run writes a new version and points the catalog table
    ``clean_raw_plays`` at it, replacing the previous output for readers by name;
    earlier versions are left in place."""
    root = work_dir(spark, folder, "write_clean_parquet")
    path, _ = publish(spark, cleaned_raw(spark, folder), root, DEFAULT_DATABASE, "clean_raw_plays")
    return spark.read.parquet(path)


def quarantine_bad_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose played_at is null or not an instant, with the reason."""
    return cleaning.quarantine_plays(raw_rows(spark, folder))


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, rejected, out and folded away by cleaning the raw zone."""
    return cleaning.dedup_audit(raw_rows(spark, folder))


MONTH = "played_month"


def _with_month(plays: DataFrame) -> DataFrame:
    return plays.select(*CLEAN_PLAY_COLUMNS, F.date_format("played_at", "yyyy-MM").alias(MONTH))


def merge_into_table(spark: SparkSession, candidates: DataFrame, clean_path: str,
                     initial: DataFrame | None = None) -> DataFrame:
    """Append to the clean Parquet table at ``clean_path`` every candidate play it lacks.

    ``candidates`` are typed plays; of several copies the earliest collected is taken. The table is stored
    in ``played_month=yyyy-MM`` folders; only the months the candidates fall
    in are read to find the plays already stored, so a weekly merge does not
    scan years of history. When the table does not exist yet it is created
    from ``initial`` (or empty). Stored rows are never rewritten; a rerun,
    also after a failed run, appends nothing new. Returns the table read back.
    """
    table = spark.read.schema(_with_month(spark.createDataFrame([], CLEAN_PLAY_SCHEMA)).schema)
    if not path_exists(spark, f"{clean_path}/_SUCCESS"):
        start = _with_month(initial if initial is not None else spark.createDataFrame([], CLEAN_PLAY_SCHEMA))
        if path_exists(spark, clean_path):  # a creation was stopped: add the rest
            start = cleaning.new_plays(start, table.parquet(clean_path))
        start.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(clean_path)
    fresh = _with_month(candidates)
    months = [r[0] for r in fresh.select(MONTH).distinct().collect()]
    existing = table.parquet(clean_path).where(F.col(MONTH).isin(months))
    added = _with_month(cleaning.missing_plays(fresh.drop(MONTH), existing))
    added.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(clean_path)
    return table.parquet(clean_path).select(*CLEAN_PLAY_COLUMNS)


def merge_raw_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append the raw zone's plays that the clean table lacks.

    The clean table lives in the job's folder; the first run creates it from
    the stored history. Every run appends only plays whose key the table does
    not hold, so reruns change nothing.
    """
    return merge_into_table(spark, type_plays(spark, folder), merged_table_path(spark, folder),
                            stored_history(spark, folder))


def merged_table_path(spark: SparkSession, folder: str) -> str:
    """Where ``merge_raw_into_history`` keeps the clean table of a table folder."""
    return f"{work_dir(spark, folder, 'merge_raw_into_history')}/clean"


def duplicate_copy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays delivered more than once and whether their copies disagree."""
    return quality.duplicate_copy_conflicts(raw_rows(spark, folder))


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and invalid values per raw column."""
    return quality.raw_quality_profile(raw_rows(spark, folder))


def track_metadata_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks whose descriptive fields disagree between raw rows."""
    return quality.track_metadata_conflicts(raw_rows(spark, folder))


def track_popularity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity of each track per collection date and its change."""
    return quality.track_popularity_history(raw_rows(spark, folder))


def poll_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """New plays per poll and polls that may have lost plays."""
    return quality.poll_coverage_gaps(raw_rows(spark, folder))


def estimate_lost_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays that each listener's polls probably missed."""
    return quality.lost_plays(raw_rows(spark, folder))


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How late plays reach the raw zone, per date of first collection."""
    return quality.arrival_lateness(raw_rows(spark, folder))


def reconcile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered plays the stored history lacks or holds differently."""
    return quality.reconcile_history(stored_history(spark, folder), cleaned_raw(spark, folder))


def approx_clean_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Typable raw rows and a sketched count of the distinct plays among them."""
    return approx_rows(raw_rows(spark, folder))


def describe_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table's columns and types as rows, in table order."""
    schema = stored_history(spark, folder).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")

