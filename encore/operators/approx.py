"""Cheap population-scale estimates with bounded memory per group.

* Distinct counts use theta sketches: exact while a group holds fewer
  distinct values than the sketch's nominal size, a small relative error
  above it, and insensitive to repeated values.
* Heavy hitters use a frequent-items sketch in one pass.
* Quantiles use Spark's streaming quantile summary, which returns actual
  values with a rank error of at most 1/accuracy of the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import parse_instant

# log2 of the theta sketch's nominal entries: exact below 16,384 distinct
# values, relative standard error about 0.8% above.
THETA_LG_NOMINAL = 14

# Items a frequent-items sketch tracks; its count error is at most a few
# times N divided by this.
TOP_ITEMS_TRACKED = 65_536


def approx_unique_tracks(plays: DataFrame) -> DataFrame:
    """Estimated distinct non-null tracks per listener."""
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(track_id, {THETA_LG_NOMINAL}))")
    return plays.groupBy("listener_id").agg(sketch.cast("double").alias("est_unique_tracks"))


def approx_top_tracks(plays: DataFrame, k: int = 100, floor_share: float = 0.001) -> DataFrame:
    """Service-wide heavy hitters: at most ``k`` tracks with estimated plays.

    Tracks whose estimate could still be below ``floor_share`` of all plays
    once the sketch's error is allowed for are left out.
    """
    rows = plays.where(F.col("track_id").isNotNull())
    summary = rows.agg(
        F.expr(f"approx_top_k(track_id, {int(k)}, {TOP_ITEMS_TRACKED})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    error = F.col("n") * F.lit(4.0 / TOP_ITEMS_TRACKED)
    return (
        summary.select(F.explode("top").alias("t"), "n", error.alias("err"))
        .where(F.col("t.count") >= F.col("n") * F.lit(floor_share) + F.col("err"))
        .select(F.col("t.item").alias("track_id"), F.col("t.count").cast("bigint").alias("est_plays"))
    )


def approx_duration_quantiles(plays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of played track lengths."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return plays.where(F.col("duration_ms").isNotNull()).agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_clean_row_count(raw: DataFrame) -> DataFrame:
    """Typable raw rows and an estimate of the distinct plays among them."""
    at = parse_instant("played_at")
    key = F.xxhash64("listener_id", at)
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(_key, {THETA_LG_NOMINAL + 2}))")
    return (
        raw.select(at.alias("_at"), key.alias("_key"))
        .where(F.col("_at").isNotNull())
        .agg(F.count(F.lit(1)).alias("raw_rows"), sketch.cast("double").alias("est_plays"))
    )
