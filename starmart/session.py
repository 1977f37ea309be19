"""Session settings the jobs rely on, and the shared folder they may write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "starmart.output.dir"


def use_utc(spark: SparkSession) -> None:
    """Calendar fields are defined in UTC, so every job pins the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage is cut by writing there (never to a machine-local folder), so every executor and
    a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession, job: str) -> str:
    """Where a job that is only given an input folder writes its tables.

    ``starmart.output.dir`` wins when set; otherwise a fresh folder under the shared
    checkpoint folder, unique to this run.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base:
        return f"{base.rstrip('/')}/{job}"
    return f"{checkpoint_root(spark)}/starmart/{job}-{uuid.uuid4().hex[:12]}"
