"""Where jobs keep state that must survive a lost executor.

Intermediate tables, streaming checkpoints and merge progress go under the
cluster's shared checkpoint folder, which the caller names with
``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``). Only a
local-mode session without one gets a fresh temporary folder; on a cluster a
missing setting is an error, since a machine-local folder would not survive.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession


def _configured(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    Where none is configured, ``fallback`` (or a new temporary folder) is used,
    but only for a local-mode session.
    """
    sc = spark.sparkContext
    existing = _configured(spark)
    if existing:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(existing)
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError("no shared checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(fallback or tempfile.mkdtemp(prefix="loanbook-checkpoint-"))
    return sc.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    return ensure_checkpoint_dir(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "loanbook", *parts)


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path for outputs and progress that a later session has to find again.

    It lies below ``spark.loanbook.state.dir``, or below the folder that
    ``spark.checkpoint.dir`` names: not in the subfolder that Spark adds to it
    for each session.
    """
    base = spark.conf.get("spark.loanbook.state.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return posixpath.join(base or checkpoint_root(spark), "loanbook-state", *parts)


def job_path(spark: SparkSession, job: str, root: str) -> str:
    """The folder of a job's outputs and progress over the tables under ``root``."""
    return state_path(spark, job, hashlib.sha1(root.encode()).hexdigest()[:12])


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
