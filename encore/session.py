"""Session settings and the shared working folder jobs write into."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every stored instant is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). In
    local mode an unset value is replaced by a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder to write into"
            )
        configured = tempfile.mkdtemp(prefix="encore-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, source: str, job: str) -> str:
    """A job's folder under the shared root, one per input folder.

    The input folder is folded into a short digest so that runs over
    different inputs never share outputs.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/encore/{digest}/{job}"


def new_version() -> str:
    """A sortable, unique name for one write of a table."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
