"""Session-level settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """All dates are UTC dates: pin the session time zone before building plans."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    only a local-mode session may fall back to a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="issuemart-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint area for job-owned intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "issuemart-" + name + "-" + uuid.uuid4().hex)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (also the range count of dense keys)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
