"""Secrets in every version of every text, scanned once per content.

Contents are addressed by their SHA-256. A ledger records which contents were
scanned by which version of which rule; a run scans only pairs it lacks, so
copies, unchanged files and earlier runs cost nothing. Findings are joined back
to all rows that hold the content. Everything runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import work_dir
from encore.sinks.tables import path_exists
from encore.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value`` is the pattern's group that needs ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


#: In the order in which findings at one place are listed.
RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    # keys of well-known forms: signed web tokens, code hosting, chat and private key blocks
    Rule("issued", r"eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}"
                   r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
FINDING = "array<struct<rule:string,gap:int,size:int,value:int>>"


def blob_id(text: Column) -> Column:
    """The address of a content; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, rule: Rule, wanted: Column) -> Column:
    """A rule's matches in order, as the lengths of the gap before, the match and its value."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value)) if rule.value else found
    parts = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)).alias("gap"),
                         found.alias("hit"), values.alias("value"))
    lengths = F.transform(parts, lambda m: F.struct(
        F.lit(rule.key).alias("rule"), F.length(m["gap"]).alias("gap"),
        F.length(m["hit"]).alias("size"), F.length(m["value"]).alias("value")))
    return F.when(F.array_contains(wanted, rule.key) & text.rlike(rule.pattern), lengths).otherwise(
        F.array().cast(FINDING))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob, rule, start, end)`` of every secret in ``blobs(blob, text, wanted)``.

    Offsets count characters; the end is exclusive. ``wanted`` names the rule
    versions to apply to a row.
    """
    hits = F.concat(*(_matches(F.col("text"), r, F.col("wanted")) for r in rules))
    rows = (blobs.select(F.monotonically_increasing_id().alias("row"), "blob", hits.alias("hits"))
            .where(F.size("hits") > 0).select("row", "blob", F.posexplode("hits").alias("at", "m"))
            .select("row", "blob", "at", "m.*"))
    before = Window.partitionBy("row", "rule").orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    least = F.create_map(*(F.lit(x) for r in rules for x in (r.key, r.least)))
    return (rows.withColumn("end", end).where(F.col("value") >= least[F.col("rule")])
            .select("blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end"))


def update_ledger(spark: SparkSession, texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks of ``texts(id, text)`` and return all its findings for ``rules``.

    ``ledger`` is a folder. Findings are written before the record that a
    content was scanned: a run that stops in between is repeated in full, and
    the findings written twice are read once.
    """
    keys = [r.key for r in rules]
    named = texts.select("id", blob_id(F.col("text")).alias("blob"), "text")
    # one row stands for each content; the copies' texts are never gathered
    new = named.groupBy("blob").agg(F.min("id").alias("shown")).withColumn("wanted", F.array(*map(F.lit, keys)))
    if path_exists(spark, f"{ledger}/scanned/_SUCCESS"):
        scanned = spark.read.parquet(f"{ledger}/scanned").groupBy("blob").agg(
            F.array_distinct(F.flatten(F.collect_set("rules"))).alias("rules"))
        new = (new.join(scanned, "blob", "left")
               .withColumn("wanted", F.array_except("wanted", F.coalesce("rules", F.array().cast("array<string>"))))
               .drop("rules").where(F.size("wanted") > 0))
    unseen = named.join(new, "blob").where(F.col("id").eqNullSafe(F.col("shown"))).select("blob", "text", "wanted")
    scan_blobs(unseen, rules).write.mode("append").parquet(f"{ledger}/findings")
    new.select("blob", F.col("wanted").alias("rules")).write.mode("append").parquet(f"{ledger}/scanned")
    return spark.read.parquet(f"{ledger}/findings").where(F.col("rule").isin(keys)).distinct()


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the secrets of every document.

    One row per row of ``documents``: ``doc_id``, the number of findings of
    each base kind, a digest of the base findings, and all findings as
    ``kind:start:end``. Without findings the counts are 0 and the list is
    empty. The ledger is kept under the shared folder, one per table folder.
    """
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    findings = update_ledger(spark, docs, work_dir(spark, folder, "secret-ledger"))
    kinds = F.array(*(F.lit(r.kind) for r in RULES))
    kind = F.split("rule", "/")[0]
    spans = findings.select("blob", F.struct("start", F.array_position(kinds, kind).alias("rank"), "end",
                                             kind.alias("kind")).alias("s"))
    by_blob = spans.groupBy("blob").agg(F.array_sort(F.collect_list("s")).alias("s"))
    out = docs.select("id", blob_id(F.col("text")).alias("blob")).join(by_blob, "blob", "left")
    everything = F.coalesce("s", F.array().cast(by_blob.schema["s"].dataType))
    base = F.filter(everything, lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter(everything, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return out.select(F.col("id").alias("doc_id"), *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                      _listed(everything).alias("spans"))
