"""Session settings every job relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar parts and time casts are resolved against the session zone when a
    plan is built, so jobs call this first and read and write UTC whatever the
    machines' zone is.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs keep their intermediate tables and stream checkpoints under it, so they
    survive the loss of any executor. Raises when no such folder is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for this session"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/cadence/{purpose}-{uuid.uuid4().hex[:12]}"
