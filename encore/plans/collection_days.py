"""Cleaning as files arrive: only new files, and taking a faulty collection day back out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import parse_instant
from encore.operators import cleaning
from encore.operators.quality import collection_date
from encore.plans.cleaning import MONTH, merge_into_table
from encore.plans.inputs import RAW, raw_rows, stored_history
from encore.schemas import CLEAN_PLAY_COLUMNS, CLEAN_PLAY_SCHEMA, PLAY_KEY, RAW_ZONE_COLUMNS
from encore.session import use_utc, work_dir
from encore.sinks.tables import append_new, path_exists, versions, write_version
from encore.sources.tables import read_table

#: The collection day that ``retract_collection_day`` takes back.
FAULTY_DAY = date(2025, 10, 5)

LOG = ("collection_date date, rows_in bigint, rows_rejected bigint, plays_added bigint, rows_repeated bigint, "
       "clean_rows bigint")


def _days(spark: SparkSession, path: str) -> set[date]:
    """The collection dates a stored table lists; there are few."""
    if not path_exists(spark, path):
        return set()
    return {r[0] for r in spark.read.schema("collection_date date").parquet(path).distinct().collect()}


def _list_days(spark: SparkSession, days: set[date], path: str) -> None:
    append_new(spark.createDataFrame([(d,) for d in sorted(days)], "collection_date date"), path, ["collection_date"])


def _what_days_add(rows: DataFrame, clean_path: str) -> DataFrame:
    """Per collection day of ``rows``, the counts of a run that follows its arrival."""
    spark = rows.sparkSession
    typed = rows.select("listener_id", parse_instant("played_at").alias("played_at"), collection_date().alias("collection_date"))
    read = typed.groupBy("collection_date").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("played_at").isNull()).alias("rows_rejected"))
    first = typed.where(F.col("played_at").isNotNull()).groupBy(*PLAY_KEY).agg(F.min("collection_date").alias("collection_date"))
    months = [r[0] for r in first.select(F.date_format("played_at", "yyyy-MM")).distinct().collect()]
    clean = spark.read.schema(CLEAN_PLAY_SCHEMA.simpleString()[7:-1].replace(":", " ") + f", {MONTH} string").parquet(clean_path)
    added = cleaning.new_plays(first, clean.where(F.col(MONTH).isin(months))).groupBy("collection_date").agg(
        F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    same_day = read["collection_date"].eqNullSafe(added["collection_date"])
    return read.join(added, on=same_day, how="left").select(
        read["collection_date"], "rows_in", "rows_rejected", n.alias("plays_added"),
        (F.col("rows_in") - F.col("rows_rejected") - n).alias("rows_repeated"),
        (F.lit(clean.count()) + F.sum(n).over(Window.orderBy(read["collection_date"]))).alias("clean_rows"),  # a row a day
    )


def _runs(spark: SparkSession, path: str) -> set[str]:
    """The runs a stored table lists; there is one per delivery of files."""
    if not path_exists(spark, path):
        return set()
    return {r[0] for r in spark.read.schema("run string").parquet(path).distinct().collect()}


def clean_new_files(spark: SparkSession, raw: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """Clean the files of ``raw`` that no earlier run under ``root`` cleaned.

    ``raw`` holds raw rows with the file of each in ``source_file``. A file is
    known by its name and collection day, so one that lands late in a day
    already cleaned is read too, and a file without rows is never new. Files
    don't change once written.

    A run claims its files (``root/files``), logs what each of their days adds
    (``root/log``), appends the plays that ``root/clean`` lacks and the
    rejected rows (``root/quarantine``), and is then listed in ``root/done``.
    Several days are cleaned together but logged in date order, each as if a
    run had followed its arrival. After a stop, the next run first completes
    the claimed files; they are not counted again. Returns the log of all
    runs: a row for each day of a run.
    """
    clean_path, log, done, rejected_path = (f"{root}/{name}" for name in ("clean", "log", "done", "quarantine"))
    if not path_exists(spark, f"{clean_path}/_SUCCESS"):
        merge_into_table(spark, spark.createDataFrame([], CLEAN_PLAY_SCHEMA), clean_path, history)
    files = raw.select("source_file", collection_date().alias("collection_date"))

    def claimed(paths: list[str]) -> DataFrame:
        return spark.read.schema(files.schema).parquet(*paths) if paths else spark.createDataFrame([], files.schema)

    def complete(path: str) -> None:
        run = path.rsplit("/", 1)[-1]
        ours = claimed([path])
        days = [r[0] for r in ours.select("collection_date").distinct().collect()]
        in_days = collection_date().isin([d for d in days if d]) | (collection_date().isNull() if None in days else F.lit(False))
        rows = raw.where(in_days).join(
            ours.withColumnRenamed("source_file", "_file"),
            on=F.col("source_file").eqNullSafe(F.col("_file")) & collection_date().eqNullSafe(F.col("collection_date")),
            how="left_semi").drop("source_file")
        if run not in _runs(spark, log):
            counts = _what_days_add(rows, clean_path).withColumn("run", F.lit(run))
            counts.coalesce(1).write.mode("append").parquet(log)  # one file: all days of a run are logged or none
        merge_into_table(spark, cleaning.clean_plays(rows), clean_path)
        rejected = cleaning.quarantine_plays(rows).withColumn("run", F.lit(run))
        if path_exists(spark, rejected_path):
            rejected = rejected.exceptAll(spark.read.schema(rejected.schema).parquet(rejected_path).where(F.col("run") == run))
        rejected.write.mode("append").partitionBy("run").parquet(rejected_path)
        spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(done)

    claims = versions(spark, root, "files")
    finished = _runs(spark, done)
    for path in claims:
        if path.rsplit("/", 1)[-1] not in finished:
            complete(path)
    known = claimed(claims).toDF("_file", "_day")
    new = files.distinct().join(
        known, on=F.col("source_file").eqNullSafe(F.col("_file")) & F.col("collection_date").eqNullSafe(F.col("_day")),
        how="left_anti").persist()
    try:
        if not new.isEmpty():
            complete(write_version(new, root, "files"))
    finally:
        new.unpersist()
    return spark.read.schema(LOG).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], LOG)


def clean_new_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Clean only the raw files no earlier run has cleaned; one log row per collection day of a run."""
    use_utc(spark)
    raw = read_table(spark, folder, RAW).select(*RAW_ZONE_COLUMNS, F.col("_metadata.file_path").alias("source_file"))
    return clean_new_files(spark, raw, stored_history(spark, folder), work_dir(spark, folder, "clean_new_raw_files"))


def retract_day(spark: SparkSession, raw: DataFrame, history: DataFrame, root: str, day: date) -> DataFrame:
    """Take a collection day out of the clean table and keep it out.

    The day is listed in ``root/retracted``, and the clean table is stored as
    a new version under ``root/clean`` without all days listed there. Returns
    the plays whose clean row the day's retraction removed or replaced by
    another copy. Plays of the stored history never change.
    """
    _list_days(spark, {day}, f"{root}/retracted")
    others = _days(spark, f"{root}/retracted") - {day}
    before = raw.where(~collection_date().isin(sorted(others))) if others else raw
    in_day = collection_date() == F.lit(day)
    after = before.where(~in_day)
    stored = write_version(cleaning.merge_copies(history, cleaning.type_plays(after)), root, "clean")

    # the day's own earliest copies; what other days hold of these plays is in the table just stored
    rest = F.struct("collection_timestamp", *[c for c in CLEAN_PLAY_COLUMNS if c not in (*PLAY_KEY, "collection_timestamp")])
    old = cleaning.missing_plays(cleaning.type_plays(before.where(in_day)), history).dropna(subset=PLAY_KEY).select(*PLAY_KEY, rest.alias("old"))
    new = spark.read.parquet(stored).select(*PLAY_KEY, rest.alias("new"))
    changed = old.join(new, on=PLAY_KEY, how="left").where(F.col("new").isNull() | (F.col("old") < F.col("new")))
    return changed.select(
        *PLAY_KEY, F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("action"),
        F.col("old.collection_timestamp").alias("old_collected"), F.col("new.collection_timestamp").alias("new_collected"))


def retract_collection_day(spark: SparkSession, folder: str) -> DataFrame:
    """Take one faulty collection day back out of the clean table; the plays that changed."""
    return retract_day(spark, raw_rows(spark, folder), stored_history(spark, folder),
                       work_dir(spark, folder, "retract_collection_day"), FAULTY_DAY)
